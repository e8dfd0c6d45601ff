"""Data profiling queries: exact column profiles, and low-cost approximations for the largest table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.frames import union_by_name
from lapsewise.operators.profiling import (
    compute_all_associations,
    compute_associations,
    most_frequent_values,
    profile,
)
from lapsewise.operators.sketches import (
    estimate_active_users,
    find_heavy_hitters,
    approx_profile,
)
from lapsewise.queries.inputs import (
    load_dated_logs,
    load_sessions,
    load_materialized_sessions,
)
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.tables import read_table

DISCRETE_SESSION_COLUMNS = (
    "actual_amount_paid",
    "churn",
    "is_auto_renew",
    "is_cancel",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "session",
)


def profile_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every session column: type, null and distinct counts, mean, standard deviation and quartiles."""
    return profile(load_sessions(spark, data_dir))


def profile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every log column: type, null and distinct counts, mean, standard deviation and quartiles."""
    return profile(load_dated_logs(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent values of every session and log column."""
    tables = {
        "sessions": load_sessions(spark, data_dir),
        "logs": load_dated_logs(spark, data_dir),
    }
    return union_by_name(
        most_frequent_values(df, top).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of discrete session columns, including churn."""
    return compute_associations(
        load_sessions(spark, data_dir), DISCRETE_SESSION_COLUMNS
    )


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations for all session columns, binning amounts and dates and grouping rare values."""
    return compute_all_associations(load_materialized_sessions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active users per day, per month and overall."""
    return estimate_active_users(load_dated_logs(spark, data_dir))


def approx_profile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play counts in one pass, with approximate quantiles and distinct counts."""
    return approx_profile(read_table(spark, data_dir, "user_logs"), PLAY_COUNTS)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters, such as shared accounts, whose disproportionate share of the logs skews features."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "user_logs"), "msno", share
    )
    return heavy_hitters.withColumnsRenamed(
        {"n_rows": "approx_logs", "total_rows": "total_logs"}
    )
