"""Loaders for the input tables shared by many queries.

If `data_dir` holds raw input tables, the shared tables are derived using the default rules. If it is the output
directory of a `Study`, they are read as persisted under that study's rules, without scanning any raw data.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.dates import parse_date_columns
from lapsewise.operators.observations import monthly_observations
from lapsewise.operators.sessions import sessionize
from lapsewise.operators.training import (
    build_churn_training_table,
    key_logs_by_session,
    get_active_sessions,
    build_training_and_scoring_tables,
    with_member_attributes,
    with_session_listening,
)
from lapsewise.plans.preparation import (
    SESSIONS,
    TAGGED_LOGS,
    TRAINING_TABLE,
    quarantine_path,
)
from lapsewise.plans.study import read_finished_table, read_stored_rules
from lapsewise.rules import DEFAULT_RULES, StudyRules
from lapsewise.sources.csv_files import lines_of_unknown_tables
from lapsewise.sources.csv_parts import write_delivery
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table, write_table


def write_csv_files(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write `csv_lines` as CSV files, quarantine lines from unknown tables, and return the CSV directory."""
    lines = read_table(spark, data_dir, "csv_lines")
    csv_dir = f"{output_dir}/delivery"
    write_delivery(lines, csv_dir, CSV_TABLE_SCHEMAS)
    write_table(
        lines_of_unknown_tables(lines, CSV_TABLE_SCHEMAS),
        quarantine_path(output_dir, "unknown_table_lines"),
    )
    return csv_dir


def load_rules(spark: SparkSession, data_dir: str) -> StudyRules:
    """Load the rules of the study stored in `data_dir`, falling back to the defaults."""
    return read_stored_rules(spark, data_dir) or DEFAULT_RULES


def _read_study_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    return read_stored_rules(spark, data_dir) and read_finished_table(
        spark, data_dir, table_name
    )


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions lazily, so Spark can prune whatever a query does not use."""
    return _read_study_table(spark, data_dir, SESSIONS) or sessionize(
        read_table(spark, data_dir, "user_transactions")
    )


def load_materialized_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions as a materialized table, for queries that read them more than once."""
    return _read_study_table(spark, data_dir, SESSIONS) or materialize(
        load_sessions(spark, data_dir), "sessions"
    )


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled monthly observations with all session columns."""
    return monthly_observations(
        load_sessions(spark, data_dir), load_rules(spark, data_dir).horizon_days
    )


def load_enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled monthly observations enriched with session and member attributes."""
    if stored_df := _read_study_table(spark, data_dir, TRAINING_TABLE):
        return stored_df
    members = read_table(spark, data_dir, "members")
    return monthly_observations(
        with_member_attributes(load_sessions(spark, data_dir), members)
    )


def load_dated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all logs and parse `date`, setting invalid values to null."""
    return parse_date_columns(read_table(spark, data_dir, "user_logs"), "date")


def load_subscriber_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs of every user with a session. The result may also include other users."""
    return _read_study_table(spark, data_dir, TAGGED_LOGS) or read_table(
        spark, data_dir, "user_logs"
    )


def load_materialized_tagged_logs(
    spark: SparkSession, data_dir: str, sessions: DataFrame
) -> DataFrame:
    """Load the logs keyed by `session_id`, materialized because feature computation reads them more than once."""
    if stored_df := _read_study_table(spark, data_dir, TAGGED_LOGS):
        return stored_df
    return materialize(
        key_logs_by_session(read_table(spark, data_dir, "user_logs"), sessions),
        "tagged-logs",
    )


def materialize_training_table(
    sessions: DataFrame, tagged_logs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the study's stored training table, or build and materialize one from the sessions and tagged logs."""
    if stored_df := _read_study_table(sessions.sparkSession, data_dir, TRAINING_TABLE):
        return stored_df
    members = read_table(sessions.sparkSession, data_dir, "members")
    return materialize(
        build_churn_training_table(sessions, tagged_logs, members), "training"
    )


def load_training_and_scoring_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the materialized training table, and the sessions active at the study end with their listening features."""
    sessions = load_materialized_sessions(spark, data_dir)
    rules = load_rules(spark, data_dir)
    tagged_logs = load_materialized_tagged_logs(spark, data_dir, sessions)
    if stored_df := _read_study_table(spark, data_dir, TRAINING_TABLE):
        return stored_df, with_session_listening(
            get_active_sessions(sessions, rules), tagged_logs
        )
    return build_training_and_scoring_tables(
        sessions, tagged_logs, read_table(spark, data_dir, "members"), rules
    )


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the materialized training table."""
    sessions = load_materialized_sessions(spark, data_dir)
    return materialize_training_table(
        sessions, load_materialized_tagged_logs(spark, data_dir, sessions), data_dir
    )
