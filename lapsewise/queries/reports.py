"""Sessionization audits and subscriber business reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import activity, audits
from lapsewise.operators.cohorts import restrict_to, sample_rows
from lapsewise.operators.profiling import profile
from lapsewise.operators.reports import (
    prevalence_by_segment,
    retention_by_cohort,
    returns_by_churn_month,
    subscriber_flow,
)
from lapsewise.queries.inputs import (
    load_dated_logs,
    load_enriched_observations,
    load_observations,
    load_rules,
    load_sessions,
    load_materialized_sessions,
    load_subscriber_logs,
)
from lapsewise.runtime import run_concurrently
from lapsewise.sources.scratch import materialize, resolve_output_dir
from lapsewise.sources.tables import read_table, table_path, write_table

SEGMENT_ATTRIBUTES = (
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "city",
    "gender",
    "registered_via",
)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's distinct track counts in three-day bins, starting from that user's first log."""
    return activity.binned_activity(read_table(spark, data_dir, "user_logs"))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List session date ranges and churn outcomes for users with enough listening logs to compare against."""
    return activity.get_active_user_sessions(
        load_sessions(spark, data_dir), load_subscriber_logs(spark, data_dir)
    )


def session_activity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_sessions: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the sessions and binned listening activity of sampled users, to spot-check sessionization.

    Also writes column profiles of all sessions and of the sampled users' logs to `output_dir`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sessions = load_materialized_sessions(spark, data_dir)
    sampled_sessions = sample_rows(sessions, n_sessions, "session_id", seed)
    logs = materialize(
        restrict_to(load_dated_logs(spark, data_dir), sampled_sessions), "chosen-logs"
    )

    profile_inputs = {"sessions_profile": sessions, "chosen_logs_profile": logs}
    run_concurrently(
        spark,
        lambda name: write_table(
            profile(profile_inputs[name]), table_path(output_dir, name)
        ),
        profile_inputs,
    )
    return activity.build_activity_timeline(
        restrict_to(sessions, sampled_sessions), logs
    )


def log_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs by month and session coverage: dropped, untagged, within a session, or after session end."""
    return activity.log_coverage(
        read_table(spark, data_dir, "user_logs"),
        load_materialized_sessions(spark, data_dir),
    )


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping sessions per user (e.g. after a cancelled long plan), which cause duplicate observations."""
    return audits.find_session_overlaps(load_sessions(spark, data_dir))


def missed_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List churned sessions with no positive monthly observation, whose churn is missing from the training data."""
    return audits.find_unlabelled_churn(
        load_sessions(spark, data_dir), load_rules(spark, data_dir).horizon_days
    )


def churn_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (7, 15, 30, 60, 90)
) -> DataFrame:
    """Compare session and churn counts across churn thresholds, given in days without membership."""
    return audits.threshold_sweep(
        read_table(spark, data_dir, "user_transactions"), thresholds
    )


def label_horizon_sweep(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 30, 60, 90)
) -> DataFrame:
    """Compare monthly label prevalence across horizons, flagging horizons that extend past the study end."""
    return audits.horizon_sweep(
        load_observations(spark, data_dir), horizons, load_rules(spark, data_dir)
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the churn rate down by member and plan attributes."""
    return prevalence_by_segment(
        load_enriched_observations(spark, data_dir), SEGMENT_ATTRIBUTES
    )


def monthly_subscriber_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning, churned and open subscriptions for each month."""
    return subscriber_flow(load_sessions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention by start-month cohort: users still subscribed, and how many of those are active."""
    logs = load_subscriber_logs(spark, data_dir)
    return retention_by_cohort(
        load_sessions(spark, data_dir), logs, load_rules(spark, data_dir)
    )


def return_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reactivation rate and time to reactivation of churned subscribers, by churn month."""
    return returns_by_churn_month(load_sessions(spark, data_dir))
