"""Queries that generate labelled session observations and select user cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.cleaning import filter_valid_transactions
from lapsewise.operators.cohorts import (
    key_membership,
    sample_nested_cohorts,
    restrict_to,
    sample_rows,
)
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.observations import (
    STRATEGIES,
    filter_observable_sessions,
    observe_sessions,
    with_horizon_label,
)
from lapsewise.operators.reports import prevalence_by_date
from lapsewise.operators.training import MEMBER_ATTRIBUTES, SESSION_ATTRIBUTES
from lapsewise.queries.inputs import (
    load_enriched_observations,
    load_observations,
    load_rules,
    load_sessions,
)
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table


def observe_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observe every session on the first of each month, and label whether it churns within 30 days."""
    return load_observations(spark, data_dir).select(
        "msno",
        "session_id",
        "observation_date",
        "session_start_date",
        "session_end_date",
        "churn_session",
        "churn",
        "age_days_at_obs",
    )


def observe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observe each session once, on its first day, for models that predict at subscription start."""
    return observe_sessions(
        filter_observable_sessions(load_sessions(spark, data_dir)), "first"
    ).select(
        "msno",
        "session_id",
        "observation_date",
        "session_end_date",
        "duration",
        "sampled_duration",
        F.col("churn").alias("churn_session"),
    )


def observe_uniform(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample and label up to three random observation dates per session, with more for longer sessions."""
    observations = observe_sessions(
        filter_observable_sessions(load_sessions(spark, data_dir)), "uniform", seed=seed
    )
    return with_horizon_label(
        observations, load_rules(spark, data_dir).horizon_days
    ).select(
        "session_id",
        "draw_no",
        "msno",
        "session_start_date",
        "duration",
        "n_draw",
        "churn_session",
        "sampled_duration",
        "observation_date",
        "churn",
    )


def union_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled observations of all three strategies, for models that must work at any session age."""
    sessions = filter_observable_sessions(load_sessions(spark, data_dir))
    observations = union_by_name(
        observe_sessions(sessions, strategy).withColumn("strategy", F.lit(strategy))
        for strategy in STRATEGIES
    )
    labelled = with_horizon_label(
        observations, load_rules(spark, data_dir).horizon_days
    )
    return labelled.select(
        "strategy", "session_id", "observation_date", "age_days_at_obs", "churn"
    )


def enrich_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each labelled monthly observation with session and member attributes."""
    enriched = load_enriched_observations(spark, data_dir)
    return enriched.select(
        "msno",
        "session_id",
        "observation_date",
        *SESSION_ATTRIBUTES,
        *MEMBER_ATTRIBUTES,
        "churn",
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate per observation date and overall."""
    return prevalence_by_date(load_observations(spark, data_dir))


def cohort_limit(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (50_000, 500),
    seed: int = 0,
) -> DataFrame:
    """Sample fixed-size user cohorts, keeping all observations of each sampled user."""
    columns = ["session_id", "observation_date", "msno", "churn"]
    observations = materialize(
        load_observations(spark, data_dir).select(*columns), "observations"
    )
    return sample_nested_cohorts(observations, sizes, seed=seed).select(
        "cohort_size", *columns
    )


def sample_users(
    spark: SparkSession, data_dir: str, n_sessions: int = 20, seed: int = 0
) -> DataFrame:
    """Select users to inspect by sampling sessions, so users with more sessions are more likely to be selected."""
    sampled_sessions = sample_rows(
        load_sessions(spark, data_dir), n_sessions, "session_id", seed
    )
    return sampled_sessions.select("draw_no", "session_id", "msno")


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the logs to users present in the `churn_labels` table."""
    return restrict_to(
        read_table(spark, data_dir, "user_logs"),
        read_table(spark, data_dir, "churn_labels"),
    )


def users_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in `feature_requests` who have at least one listening log."""
    requests = read_table(spark, data_dir, "feature_requests").withColumnRenamed(
        "user_key", "msno"
    )
    users = key_membership(
        {"requested": requests, "listens": read_table(spark, data_dir, "user_logs")}
    )
    return users.filter("requested AND listens").select("msno")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by whether they have a session, have logs and appear in the `members` table."""
    transactions = read_table(spark, data_dir, "user_transactions")
    tables = {
        "has_session": filter_valid_transactions(transactions),
        "has_logs": read_table(spark, data_dir, "user_logs"),
        "is_member": read_table(spark, data_dir, "members"),
    }
    users = key_membership({**tables, "has_transactions": transactions})
    return users.groupBy(*tables).agg(F.count("*").alias("n_users"))
