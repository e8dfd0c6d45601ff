"""Point-in-time features, computed from a user's history before a given as-of date."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.dates import days_between
from lapsewise.operators.asof import asof_join
from lapsewise.operators.cleaning import filter_valid_transactions
from lapsewise.operators.history import (
    ByValue,
    Feature,
    History,
    Mergeable,
    attach_history,
    backfill,
    features,
    unroll_history,
)
from lapsewise.operators.history.sequences import longest_gap, longest_streak, max_drop
from lapsewise.operators.sessions import get_closing_transactions
from lapsewise.operators.training import (
    LISTENING_FEATURES,
    OBSERVATION_KEY,
    build_listening_history,
)
from lapsewise.queries.inputs import load_observations, load_subscriber_logs
from lapsewise.rules import DEFAULT_COLUMNS
from lapsewise.sources.layouts import ensure_min_parallelism
from lapsewise.sources.scratch import materialize, resolve_output_dir
from lapsewise.sources.tables import read_table, table_path, write_table

_PLAN_COLUMNS = (
    "session_id",
    "transaction_date",
    "membership_expire_date",
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
)


def _load_listening_history(spark: SparkSession, data_dir: str) -> History:
    logs = read_table(spark, data_dir, "user_logs").withColumn(
        "finished", F.col("num_100") > 0
    )
    return build_listening_history(logs, "msno", mostly_unasked=True, long_keys=True)


def _load_payment_history(spark: SparkSession, data_dir: str) -> History:
    valid_df = filter_valid_transactions(
        read_table(spark, data_dir, "user_transactions")
    )
    return History(
        valid_df,
        "msno",
        "transaction_date",
        DEFAULT_COLUMNS.same_day_order(valid_df.columns),
        long_keys=True,
    )


def _compute_request_features(
    data_dir: str, history: History, wanted: Sequence[Feature]
) -> DataFrame:
    requests = read_table(history.rows.sparkSession, data_dir, "feature_requests")
    features_df = attach_history(
        requests, history, wanted, key="user_key", date="as_of_date"
    )
    return features_df.select("request_id", *(feature.name for feature in wanted))


def temporal_agg_join(
    spark: SparkSession, data_dir: str, wanted: Sequence[Feature] = LISTENING_FEATURES
) -> DataFrame:
    """Join sums, means and exponentially weighted means of prior listening logs to each requested user and date."""
    requests = read_table(spark, data_dir, "feature_requests")
    return attach_history(
        requests,
        _load_listening_history(spark, data_dir),
        wanted,
        key="user_key",
        date="as_of_date",
    )


def history_counts_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min and max of prior logs per request, and whether any or all days had a completed play."""
    feature_specs = [
        *features(["num_unq"], ["len", "count", "null_count", "min", "max"]),
        *features(["finished"], ["any", "all"]),
    ]
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation, variance, skewness and kurtosis of prior daily completed plays per request."""
    feature_specs = features(["num_100"], ["std", "var", "skew", "kurtosis"])
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_median_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and distinct counts of prior listening logs per request."""
    feature_specs = [
        Feature("num_unq", "median"),
        *features(["num_unq", "date"], ["n_unique"]),
    ]
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of prior logs and approximate distinct counts of `date` and `num_unq` per request."""
    feature_specs = [
        Feature("date", "len", alias="n_logs"),
        *features(["date", "num_unq"], ["approx_n_unique"]),
    ]
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last prior log per request, to measure tenure and recency."""
    feature_specs = features(["date", "num_100", "num_unq"], ["first", "last"])
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_ewm(
    spark: SparkSession, data_dir: str, half_lives: Sequence[float] = (1, 7, 30)
) -> DataFrame:
    """Compute exponentially weighted means of distinct tracks at several half-lives, to detect declining usage."""
    feature_specs = [
        Feature("num_unq", "ewm_mean", half_life) for half_life in half_lives
    ]
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def _finished_share_feature() -> Feature:
    total_plays = F.expr("num_25 + num_50 + num_75 + num_985 + num_100")
    non_null_counts = F.when(
        total_plays.isNotNull(),
        F.struct(F.col("num_100").alias("finished"), total_plays.alias("begun")),
    )
    share_agg = Mergeable(
        F.sum, lambda totals: F.try_divide(totals["finished"], totals["begun"])
    )
    return Feature(non_null_counts, share_agg, alias="finished_share")


def _listening_habit_features() -> list[Feature]:
    return [Feature("num_unq", "mode"), _finished_share_feature(), longest_gap("date")]


def history_custom_aggregate(
    spark: SparkSession, data_dir: str, wanted: Sequence[Feature] = ()
) -> DataFrame:
    """Compute custom aggregates of prior listening logs per request.

    Defaults to the mode of distinct tracks, the play completion rate, and the longest gap between listening days.
    """
    return _compute_request_features(
        data_dir,
        _load_listening_history(spark, data_dir),
        wanted or _listening_habit_features(),
    )


def daily_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wanted: Sequence[Feature] = (),
) -> DataFrame:
    """Backfill and write a running median and custom aggregates of all prior logs for every user and listening day.

    The median is taken over completed plays per distinct track. The aggregates default to the longest streak of
    listening days and the maximum drop in distinct tracks.
    """
    median_feature = Feature(
        F.expr("if(num_unq > 0, num_100 / num_unq, NULL)"),
        "median",
        alias="finished_ratio_median",
    )
    history = build_listening_history(
        ensure_min_parallelism(read_table(spark, data_dir, "user_logs")), "msno"
    )
    features_df = backfill(
        history,
        [median_feature, *(wanted or (longest_streak("date"), max_drop("num_unq")))],
    )
    return write_table(
        features_df, table_path(resolve_output_dir(spark, output_dir), "daily_features")
    )


def recent_listening_features(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute trailing-window listening features and a usage trend for each monthly observation.

    Each window (7, 30 and 90 days by default) yields the sum and median of distinct tracks and the number of active
    days, all null if it has no logs. The longest gap is computed over the longest window. `trend` is the ratio of
    tracks per day in the shortest window to tracks per day in the longest.
    """
    min_window = min(windows)
    max_window = max(windows)
    window_aggs = (("num_unq", "sum"), ("num_unq", "median"), ("date", "n_unique"))
    feature_specs = [
        Feature(column, operation, last_days=days)
        for days in windows
        for column, operation in window_aggs
    ]
    feature_specs.append(replace(longest_gap("date"), last_days=max_window))

    observations = materialize(
        load_observations(spark, data_dir).select(*OBSERVATION_KEY, "churn", "msno")
    )
    history = build_listening_history(
        ensure_min_parallelism(load_subscriber_logs(spark, data_dir)), "msno"
    )
    features_df = attach_history(
        observations, history, feature_specs, key="msno", date="observation_date"
    )
    recent_rate, baseline_rate = (
        F.zeroifnull(f"num_unq_sum_last_{days}d") / days
        for days in (min_window, max_window)
    )
    trend = F.try_divide(recent_rate, baseline_rate).alias("trend")
    return features_df.select(
        *OBSERVATION_KEY, "churn", *(feature.name for feature in feature_specs), trend
    )


def recent_listening_habits(
    spark: SparkSession, data_dir: str, last_days: int = 28
) -> DataFrame:
    """Compute listening consistency features per request over the trailing `last_days` days, to detect disengagement.

    The features are the longest streak of listening days, the longest gap between them, the maximum drop and standard
    deviation of distinct tracks, and the play completion rate. All are null if the window has no logs.
    """
    base_specs = (
        longest_streak("date"),
        longest_gap("date"),
        max_drop("num_unq"),
        Feature("num_unq", "std"),
    )
    feature_specs = [
        replace(feature.of_whole_history(), last_days=last_days)
        for feature in (*base_specs, _finished_share_feature())
    ]
    return _compute_request_features(
        data_dir, _load_listening_history(spark, data_dir), feature_specs
    )


def history_list_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's full prior listening history into one row per log, numbered by `position`."""
    requests = read_table(spark, data_dir, "feature_requests")
    columns = ["num_100", "num_unq"]
    exploded_df = unroll_history(
        requests,
        _load_listening_history(spark, data_dir),
        columns,
        key="user_key",
        date="as_of_date",
    )
    return exploded_df.select(
        "request_id", "position", *(F.col(name).cast("double") for name in columns)
    )


def history_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct payment methods and plan lengths from the user's prior transactions, per request."""
    feature_specs = features(["payment_method_id", "payment_plan_days"], ["unique"])
    return _compute_request_features(
        data_dir, _load_payment_history(spark, data_dir), feature_specs
    )


def _compute_observation_payment_features(
    spark: SparkSession, data_dir: str, wanted: Sequence[Feature]
) -> DataFrame:
    observations = materialize(
        load_observations(spark, data_dir).select(*OBSERVATION_KEY, "churn", "msno")
    )
    features_df = attach_history(
        observations,
        _load_payment_history(spark, data_dir),
        wanted,
        key="msno",
        date="observation_date",
    )
    return features_df.select(
        *OBSERVATION_KEY, "churn", *(feature.name for feature in wanted)
    )


def payment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the user's prior payments across all sessions for each monthly observation."""
    feature_specs = [
        Feature("transaction_date", "len", alias="n_transactions"),
        Feature("transaction_date", "max"),
        *features(["actual_amount_paid", "is_cancel"], ["sum"]),
        Feature("actual_amount_paid", "mean"),
        Feature("is_auto_renew", "product"),
    ]
    return _compute_observation_payment_features(spark, data_dir, feature_specs)


def recent_payment_habits(
    spark: SparkSession, data_dir: str, last_days: int = 180
) -> DataFrame:
    """Compute payment features per monthly observation over the trailing `last_days` days, to detect plan changes.

    The features are the most frequent payment method and plan length (ties go to the smallest value), that method's
    share of transactions with a non-null method, and the median amount. All are null if the window has no transactions.
    """
    mode_share_agg = ByValue(lambda _, n_rows: F.max(n_rows) / F.sum(n_rows))
    base_specs = (
        Feature("payment_method_id", "mode", alias="usual_payment_method_id"),
        Feature("payment_plan_days", "mode", alias="usual_plan_days"),
        Feature("payment_method_id", mode_share_agg, alias="usual_method_share"),
        Feature("actual_amount_paid", "median", alias="median_amount_paid"),
    )
    return _compute_observation_payment_features(
        spark,
        data_dir,
        [replace(feature, last_days=last_days) for feature in base_specs],
    )


def latest_plan_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's plan and expiry date as of each request's date."""
    joined_df = asof_join(
        read_table(spark, data_dir, "feature_requests"),
        get_closing_transactions(read_table(spark, data_dir, "user_transactions")),
        _PLAN_COLUMNS,
        key="user_key",
        date="as_of_date",
        changes_key="msno",
        changes_date="transaction_date",
    )
    days_to_expiry = days_between("as_of_date", "membership_expire_date")
    return joined_df.select(
        "request_id", *_PLAN_COLUMNS, days_to_expiry.alias("days_to_expiry")
    )
