"""CSV-to-Parquet conversion with schema inference: column names come from headers, and types from all values."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.csv_fields import (
    TYPES,
    quoting_fault,
    split_fields,
    type_number,
)
from lapsewise.functions.text import quoted
from lapsewise.runtime import run_concurrently
from lapsewise.sources.csv_parts import folder_label
from lapsewise.sources.csv_records import read_records
from lapsewise.sources.files import Location
from lapsewise.sources.record_cutting import MAX_RECORD_BYTES, RecordLimits
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import table_path, write_table

# Columns that hold the source file and line number of each record in a converted table.
LINEAGE_COLUMNS = ("_file_name", "_line_no")

_FILE_KEY = ["source_table", "file_name"]


class ConvertedColumn(NamedTuple):
    """A column's header name, stored name and inferred type. The names differ only to avoid a collision."""

    name: str
    stored_name: str
    stored_type: str


@dataclass(frozen=True)
class ConvertedTable:
    """A converted table, whose schema is `LINEAGE_COLUMNS` followed by `columns`."""

    name: str
    columns: list[ConvertedColumn]
    rows: DataFrame

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column, with the value in `long_value`, `double_value` or `text_value`."""

        def build_cell_struct(column: ConvertedColumn) -> Column:
            stored_col = F.col(quoted(column.stored_name))
            value_cols = (
                (
                    stored_col
                    if data_type == column.stored_type
                    else F.lit(None).cast(data_type)
                ).alias(name)
                for name, data_type in zip(
                    ("long_value", "double_value", "text_value"), TYPES
                )
            )
            metadata_cols = F.lit(column.name).alias("column_name"), F.lit(
                column.stored_type
            ).alias("stored_type")
            return F.struct(*metadata_cols, *value_cols)

        lineage_cols = (
            F.col(name).alias(name.removeprefix("_")) for name in LINEAGE_COLUMNS
        )
        cells = F.inline(F.array(*map(build_cell_struct, self.columns)))
        return self.rows.select(
            F.lit(self.name).alias("source_table"), *lineage_cols, cells
        )


def read_raw_csv_folder(
    spark: SparkSession,
    folder: str,
    manifest_df: DataFrame | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all files in a folder with `read_records`, setting `file_name` to each file's relative path.

    `source_table` is the name of the top-level file or subfolder, without `.csv`. To override both names, pass a
    `manifest_df` that maps each relative `path` to its `source_table` and `file_name`.
    """
    depth = len(list(filter(None, Location(spark, folder).qualified().split("/"))))
    relative_path = F.regexp_replace("file_name", f"^([^/]+/+){{{depth}}}", "")

    def add_source_names(files_df: DataFrame) -> DataFrame:
        files_df = files_df.withColumn(
            "file_name",
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))),
        )
        if manifest_df is not None:
            return (
                files_df.withColumnRenamed("file_name", "path")
                .join(manifest_df, "path")
                .drop("path")
            )
        return files_df.withColumn(
            "source_table", F.regexp_replace("file_name", r"(?s)(\.csv)?(/.*|$)", "")
        )

    return read_records(
        spark, folder, RecordLimits(max_bytes=max_record_bytes), add_source_names
    )


def convert_by_header(
    records_df: DataFrame, output_dir: str, quarantine_path: str
) -> list[ConvertedTable]:
    """Write a typed Parquet table for each `source_table` from `read_raw_csv_folder`, overwriting any existing one.

    Each file's first non-empty record is its header. Empty records and repeated headers are skipped. A table's schema
    is the union of its files' columns, and empty or missing fields become null. If a header has duplicate names, the
    first occurrence is used. Records with malformed quoting or the wrong field count are quarantined with their file
    name and first line number.
    """
    non_empty_df = records_df.filter("record != ''")
    headers_df = _extract_headers(non_empty_df)
    data_df = non_empty_df.join(headers_df, _FILE_KEY).filter("record != header")
    parsed_df = data_df.withColumn("fields", F.expr(split_fields("record")))
    reject_reason = F.expr(
        f"coalesce({quoting_fault('record')}, if(size(fields) = size(names), NULL, 'field_count'))"
    )
    write_table(
        parsed_df.select(
            *_FILE_KEY, "line_no", "record", reject_reason.alias("reason")
        ).dropna(),
        quarantine_path,
    )
    valid_df = parsed_df.filter(reject_reason.isNull())

    def convert_table(
        table_spec: tuple[tuple[str, str], list[ConvertedColumn]],
    ) -> ConvertedTable:
        (table, label), columns = table_spec
        fields = (
            F.get("fields", (F.array_position("names", column.name) - 1).cast("int"))
            for column in columns
        )
        values = (
            F.nullif(field, F.lit("")).try_cast(column.stored_type)
            for field, column in zip(fields, columns)
        )
        typed_df = valid_df.filter(F.col("source_table") == table).select(
            "file_name", "line_no", *values
        )
        renamed_df = typed_df.toDF(
            *LINEAGE_COLUMNS, *(column.stored_name for column in columns)
        )
        return ConvertedTable(
            table, columns, write_table(renamed_df, table_path(output_dir, label))
        )

    return run_concurrently(
        records_df.sparkSession,
        convert_table,
        _infer_table_columns(headers_df, valid_df).items(),
    )


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's first record as `header` and `names`. Only leading lines have their text aggregated."""
    (max_header_line,) = (
        records_df.groupBy(*_FILE_KEY)
        .agg(F.min("line_no").alias("line_no"))
        .agg(F.max("line_no"))
        .first()
    )
    candidates_by_file = records_df.filter(
        F.col("line_no") <= F.lit(max_header_line)
    ).groupBy(*_FILE_KEY)
    headers_df = candidates_by_file.agg(F.min_by("record", "line_no").alias("header"))
    return materialize(
        headers_df.withColumn("names", F.expr(split_fields("header"))), "headers"
    )


def _infer_table_columns(
    headers_df: DataFrame, valid_df: DataFrame
) -> dict[tuple[str, str], list[ConvertedColumn]]:
    """Infer each table's columns, sorted by name and keyed by (table name, folder label)."""
    names_df = headers_df.selectExpr(
        "source_table", "explode(names) AS name", "'' AS field"
    )
    values_df = valid_df.selectExpr(
        "source_table", "inline(arrays_zip(names, fields)) AS (name, field)"
    )
    widest_type = F.expr(f"coalesce(max({type_number('field')}), {len(TYPES) - 1})")
    types_df = (
        names_df.union(values_df)
        .groupBy("source_table", "name")
        .agg(widest_type)
        .select("*", folder_label("source_table"))
    )

    schemas = defaultdict(list)
    for table, name, type_index, label in sorted(types_df.collect()):
        stored_name = name
        used_names = {
            "",
            *LINEAGE_COLUMNS,
            *(column.stored_name.lower() for column in schemas[table, label]),
        }
        while stored_name.lower() in used_names:
            stored_name += "_"
        schemas[table, label].append(
            ConvertedColumn(name, stored_name, TYPES[type_index])
        )
    return schemas
