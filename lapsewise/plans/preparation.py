"""Data preparation jobs, from raw files to the training table. Each job overwrites its tables in `output_dir`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_date_columns
from lapsewise.operators.asof import tag_logs
from lapsewise.operators.cleaning import (
    VERDICT_KEPT,
    report_invalid_dates,
    filter_valid_transactions,
    with_validation_verdict,
)
from lapsewise.operators.cohorts import (
    sample_nested_cohorts,
    restrict_to,
    materialize_distinct_keys,
)
from lapsewise.operators.observations import monthly_observations
from lapsewise.operators.sessions import sessionize
from lapsewise.operators.training import build_churn_training_table
from lapsewise.rules import DEFAULT_RULES, StudyRules
from lapsewise.runtime import run_concurrently
from lapsewise.sources.csv_files import convert_lines, convert_records, read_lines
from lapsewise.sources.csv_parts import csv_path
from lapsewise.sources.csv_records import pin_file_splits
from lapsewise.sources.files import limit_listing_parallelism
from lapsewise.sources.layouts import DEFAULT_LAYOUT, KeyedLayout
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS, INTEGER_DATE_COLUMNS
from lapsewise.sources.tables import table_path, write_table

SESSIONS = "sessions"
TAGGED_LOGS = "tagged_logs"
TRAINING_TABLE = "training_table"

_TRANSACTION_DATES = INTEGER_DATE_COLUMNS["user_transactions"]


def quarantine_path(output_dir: str, name: str) -> str:
    """Return the path of a quarantine table, which holds rows that need manual review."""
    return table_path(f"{output_dir}/quarantine", name)


def convert_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    strict: bool = False,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Convert the CSV files of the four source tables to Parquet, and return the written tables by name.

    Each line is one record, unless `multi_line` allows quoted fields to span lines. Lines that do not match the
    schema are quarantined; with `strict` they fail the job.
    """

    def convert_table(name: str) -> DataFrame:
        path = csv_path(csv_dir, name)
        schema = CSV_TABLE_SCHEMAS[name]
        output_paths = table_path(output_dir, name), quarantine_path(
            output_dir, f"{name}_lines"
        )
        if multi_line:
            return convert_records(spark, path, schema, *output_paths, strict)
        return convert_lines(read_lines(spark, path), schema, *output_paths, strict)

    with pin_file_splits(spark), limit_listing_parallelism(spark):
        return dict(
            zip(
                CSV_TABLE_SCHEMAS,
                run_concurrently(spark, convert_table, CSV_TABLE_SCHEMAS),
            )
        )


def store_clean_transactions(
    transactions: DataFrame, output_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Write the valid transactions, and quarantine the invalid ones with their raw dates and `verdict`.

    Returns the union of both tables, with parsed dates and the `verdict` column.
    """
    valid_df = write_table(
        filter_valid_transactions(transactions, rules),
        table_path(output_dir, "clean_transactions"),
    )
    invalid_df = with_validation_verdict(transactions, rules).filter(
        F.col("verdict") != VERDICT_KEPT
    )
    quarantined_df = write_table(
        invalid_df, quarantine_path(output_dir, "unusable_transactions")
    )
    return valid_df.withColumn("verdict", F.lit(VERDICT_KEPT)).unionByName(
        parse_date_columns(quarantined_df, *_TRANSACTION_DATES)
    )


def store_sessions(
    transactions: DataFrame,
    output_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Write and return the sessions. Rows with invalid dates are reported; with `strict` they fail the job."""
    report_path = quarantine_path(output_dir, "misdated_transactions")
    report_invalid_dates(transactions, _TRANSACTION_DATES, report_path, strict)
    return write_table(
        sessionize(transactions, rules), table_path(output_dir, SESSIONS)
    )


def store_tagged_logs(
    logs: DataFrame,
    sessions: DataFrame,
    output_dir: str,
    layout: KeyedLayout = DEFAULT_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Write and return the logs tagged with their sessions, keeping each user's rows in one file.

    Rows with invalid dates are reported and left untagged; with `strict` they fail the job.
    """
    report_invalid_dates(
        logs,
        INTEGER_DATE_COLUMNS["user_logs"],
        quarantine_path(output_dir, "misdated_logs"),
        strict,
    )
    path = table_path(output_dir, TAGGED_LOGS)
    tag_with_sessions = partial(tag_logs, sessions=sessions)
    return layout.write(
        logs, path, "msno", ["date"], enrich=tag_with_sessions, keys=sessions
    )


def store_training_table(
    sessions: DataFrame,
    tagged_logs: DataFrame,
    members: DataFrame,
    output_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    cohort_size: int | None = None,
) -> DataFrame:
    """Write and return the labelled monthly observations with all their features.

    For a quick trial run, set `cohort_size` to randomly sample that many of the users that have an observation.
    """
    if cohort_size is not None:
        sampled_session_ids = materialize_distinct_keys(
            sample_nested_cohorts(monthly_observations(sessions), [cohort_size]),
            "session_id",
        )
        sessions, tagged_logs = (
            restrict_to(df, sampled_session_ids, "session_id")
            for df in (sessions, tagged_logs)
        )
    training_df = build_churn_training_table(
        sessions, tagged_logs, members, rules.horizon_days
    )
    return write_table(training_df, table_path(output_dir, TRAINING_TABLE))
