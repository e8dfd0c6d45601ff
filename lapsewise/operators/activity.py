"""Consistency checks between listening logs and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start, parse_date_columns
from lapsewise.functions.numbers import sum_or_zero
from lapsewise.operators.asof import with_sessions
from lapsewise.operators.cohorts import restrict_to
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.skew import hot_keys, split_hot_keys, clear_partitioning

BIN_DAYS = 3
MIN_LOGS = 2


def binned_activity(
    logs: DataFrame, bin_days: int = BIN_DAYS, min_logs: int = MIN_LOGS
) -> DataFrame:
    """Count logs and sum distinct-track counts per user and time bin, starting from the user's first dated log.

    Users with fewer than `min_logs` rows (counting those with a null date) are excluded. Empty bins are omitted.
    """
    parsed_logs = parse_date_columns(
        logs.filter("msno IS NOT NULL"), "date"
    ).selectExpr("msno", "date", "num_unq", "1L AS n_logs")
    non_hot_logs, hot_logs = split_hot_keys(
        parsed_logs, "msno", hot_keys(parsed_logs, "msno")
    )
    hot_daily_totals = hot_logs.groupBy("msno", "date").agg(
        F.sum("num_unq").alias("num_unq"), F.sum("n_logs").alias("n_logs")
    )
    user_window = Window.partitionBy("msno")
    activity = (
        union_by_name([non_hot_logs, hot_daily_totals])
        .withColumns(
            {
                "first_date": F.min("date").over(user_window),
                "user_logs": F.sum("n_logs").over(user_window),
            }
        )
        .filter(F.col("date").isNotNull() & (F.col("user_logs") >= min_logs))
    )
    bin_no = F.floor(F.datediff("date", "first_date") / bin_days)
    bin_start = F.date_add("first_date", (bin_no * bin_days).cast("int"))
    return activity.groupBy(
        "msno", bin_no.alias("bin_no"), bin_start.alias("bin_start")
    ).agg(F.sum("n_logs").alias("n_logs"), sum_or_zero("num_unq").alias("num_unq_sum"))


def get_active_user_sessions(
    sessions: DataFrame, logs: DataFrame, min_logs: int = MIN_LOGS
) -> DataFrame:
    """Return the date range and churn flag of every session of users with at least `min_logs` log rows."""
    active_users = logs.groupBy("msno").count().filter(F.col("count") >= min_logs)
    session_ranges = sessions.select(
        "session_id", "msno", "session_start_date", "session_end_date", "churn"
    )
    return restrict_to(session_ranges, active_users)


def build_activity_timeline(
    sessions: DataFrame, logs: DataFrame, bin_days: int = BIN_DAYS
) -> DataFrame:
    """Union `get_active_user_sessions` and `binned_activity` into one table of date ranges for plotting."""
    session_ranges = get_active_user_sessions(sessions, logs).select(
        "msno",
        F.lit("session").alias("kind"),
        F.col("session_start_date").alias("from_date"),
        F.col("session_end_date").alias("to_date"),
        "churn",
    )
    activity_ranges = binned_activity(logs, bin_days).select(
        "msno",
        F.lit("activity").alias("kind"),
        F.col("bin_start").alias("from_date"),
        F.date_add("bin_start", bin_days).alias("to_date"),
        "num_unq_sum",
    )
    return union_by_name([session_ranges, activity_ranges])


def log_coverage(logs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count logs and users per `month` and `placement` relative to sessions. Every log is counted once."""
    placement = (
        F.when(~F.col("has_session"), "no_session_user")
        .when(F.col("date").isNull(), "no_date")
        .when(F.col("session_end_date").isNull(), "before_first_session")
        .when(F.col("date") > F.col("session_end_date"), "after_session_end")
        .otherwise("in_session")
    )
    return (
        clear_partitioning(with_sessions(logs, sessions, ["session_end_date"]))
        .groupBy(month_start("date").alias("month"), placement.alias("placement"))
        .agg(F.count("*").alias("n_logs"), F.count_distinct("msno").alias("n_users"))
    )


def listening_within_sessions(sessions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the log count, active days, track total and last log date within each session that has a non-null user.

    A log counts toward every session whose date range includes it. Logs are pre-aggregated per user and day, and every
    step groups or joins by user, so tables bucketed by user need no shuffle.
    """
    by_user_day = parse_date_columns(logs, "date").groupBy(
        F.col("msno").alias("listener"), "date"
    )
    daily_totals = by_user_day.agg(
        F.count("*").alias("n_logs"), F.sum("num_unq").alias("num_unq")
    )
    join_condition = F.expr(
        "msno = listener AND date BETWEEN session_start_date AND session_end_date"
    )
    joined = sessions.filter("msno IS NOT NULL").join(
        daily_totals.hint("merge"), join_condition, "left"
    )
    return joined.groupBy("session_id", "msno", "churn").agg(
        sum_or_zero("n_logs").alias("n_logs"),
        F.count("date").alias("n_days"),
        sum_or_zero("num_unq").alias("num_unq_sum"),
        F.max("date").alias("last_log_date"),
    )
