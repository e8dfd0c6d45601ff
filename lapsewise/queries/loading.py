"""Ingest and validate source data, and write it in layouts suited to downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.numbers import sum_or_zero
from lapsewise.operators.cleaning import summarize_date_validity
from lapsewise.operators.frames import create_literal_df, union_by_name
from lapsewise.plans.preparation import (
    convert_csv_tables,
    quarantine_path,
    store_clean_transactions,
)
from lapsewise.queries.inputs import load_dated_logs, write_csv_files
from lapsewise.sources.csv_by_header import convert_by_header, read_raw_csv_folder
from lapsewise.sources.csv_files import infer_columns, rejected_lines
from lapsewise.sources.csv_parts import folder_label, write_files
from lapsewise.sources.layouts import (
    MAX_KEYS_PER_FILE,
    KeyedLayout,
    write_globally_sorted,
)
from lapsewise.sources.schemas import (
    CSV_TABLE_SCHEMAS,
    INTEGER_DATE_COLUMNS,
    PLAY_COUNTS,
)
from lapsewise.sources.scratch import resolve_output_dir
from lapsewise.sources.tables import read_table, table_path, write_table

_CELL_SCHEMA = (
    "source_table string, file_name string, line_no bigint, column_name string, stored_type string, "
    "long_value bigint, double_value double, text_value string"
)


def csv_to_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert the source CSV files to typed Parquet tables and return their union, tagged with `source_table`."""
    output_dir = resolve_output_dir(spark, output_dir)
    tables = convert_csv_tables(
        spark, write_csv_files(spark, data_dir, output_dir), output_dir, strict
    )
    return union_by_name(
        table.select(F.lit(name).alias("source_table"), "*")
        for name, table in tables.items()
    )


def csv_convert_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files of arbitrary tables using their headers, and return each stored value with its lineage."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    write_files(lines, f"{output_dir}/delivery", table="source_table", file="file_name")

    partition_path = F.format_string(
        "table=%s/file=%s", folder_label("source_table"), folder_label("file_name")
    )
    file_manifest = (
        lines.select("source_table", "file_name")
        .distinct()
        .withColumn("path", partition_path)
    )
    records = read_raw_csv_folder(spark, f"{output_dir}/delivery", file_manifest)
    tables = convert_by_header(
        records, output_dir, quarantine_path(output_dir, "rejected_records")
    )
    return union_by_name(
        [
            create_literal_df(spark, [], _CELL_SCHEMA),
            *(table.cells() for table in tables),
        ]
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the CSV lines that cannot be loaded, each with its location and first error."""
    rejected_df = rejected_lines(
        read_table(spark, data_dir, "csv_lines"), CSV_TABLE_SCHEMAS
    )
    return write_table(
        rejected_df,
        quarantine_path(resolve_output_dir(spark, output_dir), "rejected_lines"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column names and types from all of its lines, to detect schema drift."""
    lines = read_table(spark, data_dir, "csv_lines")
    headers_by_file = lines.filter(F.col("line_no") == 1).groupBy("file_name")
    return infer_columns(
        lines, headers_by_file.agg(F.min_by("line_text", "line_id").alias("header"))
    )


def date_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and valid values per raw date column, to catch bad dates before they fail a strict run."""
    return union_by_name(
        summarize_date_validity(read_table(spark, data_dir, name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in INTEGER_DATE_COLUMNS.items()
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected transactions separately, and return all of them with their `verdict`."""
    return store_clean_transactions(
        read_table(spark, data_dir, "user_transactions"),
        resolve_output_dir(spark, output_dir),
    )


def keyed_log_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_users_per_file: int = MAX_KEYS_PER_FILE,
) -> DataFrame:
    """Write the raw logs with each user's full history in a single file, and return the user-to-file mapping."""
    path = table_path(resolve_output_dir(spark, output_dir), "logs_by_user")
    stored_df = KeyedLayout(max_users_per_file).write(
        read_table(spark, data_dir, "user_logs"), path, "msno", ["date"]
    )
    return (
        stored_df.groupBy("msno", "_metadata.file_name")
        .agg(F.count("*").alias("n_logs"), F.sum("num_unq").alias("num_unq"))
        .groupBy("msno")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            sum_or_zero("num_unq").alias("num_unq_sum"),
            F.count("*").alias("n_files"),
            F.min("file_name").alias("file_name"),
        )
    )


def chronological_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all logs with row numbers, globally sorted by date and user, for consumers that replay history."""
    path = table_path(resolve_output_dir(spark, output_dir), "logs_in_order")
    return write_globally_sorted(
        load_dated_logs(spark, data_dir), path, ["date", "msno", *PLAY_COUNTS]
    )
