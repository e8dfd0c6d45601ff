"""Business reports on sessions and labelled observations.

The unpartitioned windows in this module only run over one row per month or date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start, parse_date_columns, with_each_month
from lapsewise.functions.numbers import round_half_even, sum_or_zero
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.observations import filter_observable_sessions, on_month_starts
from lapsewise.rules import DEFAULT_RULES, StudyRules


def _label_counts() -> list[Column]:
    return [
        F.count("*").alias("n_observations"),
        F.count_if("churn").alias("n_positive"),
    ]


def prevalence_by_date(observations: DataFrame) -> DataFrame:
    """Return the positive label rate and sequence number of each observation date, plus a total row with a null date."""
    date_counts = observations.groupBy("observation_date").agg(*_label_counts())
    total_counts = date_counts.agg(
        *(sum_or_zero(name).alias(name) for name in ("n_observations", "n_positive"))
    )
    numbered_dates = date_counts.withColumn(
        "date_no", F.row_number().over(Window.orderBy("observation_date")).cast("long")
    )
    return union_by_name([numbered_dates, total_counts]).select(
        "observation_date",
        "date_no",
        "n_observations",
        "n_positive",
        round_half_even(F.try_divide("n_positive", "n_observations")).alias(
            "prevalence"
        ),
    )


def prevalence_by_segment(
    observations: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the observation count, user count and positive label rate for each attribute value, including null."""
    user_counts = observations.groupBy("msno", *attributes).agg(*_label_counts())
    stringified_df = user_counts.withColumns(
        {name: F.col(name).cast("string") for name in attributes}
    )
    return (
        stringified_df.unpivot(
            ["msno", "n_observations", "n_positive"],
            list(attributes),
            "attribute",
            "value",
        )
        .groupBy("attribute", "value")
        .agg(
            F.sum("n_observations").alias("n_observations"),
            F.count_distinct("msno").alias("n_users"),
            F.sum("n_positive").alias("n_positive"),
        )
        .withColumn("prevalence", F.col("n_positive") / F.col("n_observations"))
    )


def subscriber_flow(sessions: DataFrame) -> DataFrame:
    """Count new, returning and churned sessions per month, and those open at month end. Includes months with no events."""
    flow_cols = ("n_new", "n_returned", "n_churned")

    def build_event(flow: Column, date_col: str) -> Column:
        return F.struct(flow.alias("flow"), month_start(date_col).alias("busy_month"))

    events = F.array(
        build_event(
            F.when(F.col("session") == 0, "n_new").otherwise("n_returned"),
            "session_start_date",
        ),
        build_event(F.when(F.col("churn"), "n_churned"), "session_end_date"),
    )
    monthly_counts = (
        filter_observable_sessions(sessions)
        .select(F.inline(events))
        .groupBy("busy_month")
        .agg(*(F.count_if(F.col("flow") == flow).alias(flow) for flow in flow_cols))
    )
    event_month = F.col("busy_month")
    month_window = Window.orderBy("busy_month")
    month_intervals = monthly_counts.withColumns(
        {
            "n_open": F.sum(
                F.col("n_new") + F.col("n_returned") - F.col("n_churned")
            ).over(month_window),
            "next_busy_month": F.coalesce(
                F.lead(event_month).over(month_window), F.add_months(event_month, 1)
            ),
        }
    )
    return with_each_month(
        month_intervals,
        "month",
        after=F.date_sub(event_month, 1),
        before="next_busy_month",
    ).select(
        "month",
        *(
            F.when(F.col("month") == event_month, F.col(flow)).otherwise(0).alias(flow)
            for flow in flow_cols
        ),
        "n_open"
    )


def retention_by_cohort(
    sessions: DataFrame, logs: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention in every later month of the study for cohorts defined by first subscription month.

    `n_subscribed` counts the users with an active session on the first day of the month, and `n_listening`
    counts those subscribers who also have a log entry in that month.
    """
    first_start_date = F.date_sub(
        "session_start_date", F.col("days_from_initial_start").cast("int")
    )
    cohort_sessions = sessions.filter(F.col("msno").isNotNull()).withColumn(
        "cohort_month", month_start(first_start_date)
    )

    cohort_spine = (
        cohort_sessions.filter(F.col("session") == 0)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .transform(
            with_each_month,
            "observation_date",
            after="cohort_month",
            before=F.lit(rules.study_end),
        )
    )

    subscribed_months = on_month_starts(cohort_sessions).select(
        "msno", "observation_date", "cohort_month"
    )
    listening_months = parse_date_columns(logs, "date").select(
        "msno",
        month_start("date").alias("observation_date"),
        F.lit(True).alias("listened"),
    )
    counts = (
        union_by_name([subscribed_months, listening_months])
        .groupBy("msno", "observation_date")
        .agg(
            F.max("cohort_month").alias("cohort_month"),
            F.max("listened").alias("listened"),
        )
        .groupBy("cohort_month", "observation_date")
        .agg(
            F.count("*").alias("n_subscribed"), F.count("listened").alias("n_listening")
        )
    )
    return (
        cohort_spine.join(counts, ["cohort_month", "observation_date"], "left")
        .fillna(0, ["n_subscribed", "n_listening"])
        .select(
            "cohort_month",
            F.months_between("observation_date", "cohort_month")
            .cast("long")
            .alias("months_since"),
            "cohort_size",
            "n_subscribed",
            "n_listening",
            (F.col("n_subscribed") / F.col("cohort_size")).alias("retention"),
        )
    )


def returns_by_churn_month(sessions: DataFrame) -> DataFrame:
    """Compute the resubscription rate and the mean and median days to resubscribe for each churn month.

    Gaps are whole days, so the exact median keeps at most one counter per calendar day.
    """
    gap_days = F.lead("days_between_subs").over(
        Window.partitionBy("msno").orderBy("session")
    )
    churned_sessions = (
        sessions.filter(F.col("msno").isNotNull())
        .withColumn("gap", gap_days)
        .filter("churn")
    )
    return churned_sessions.groupBy(
        month_start("session_end_date").alias("churn_month")
    ).agg(
        F.count("*").alias("n_churned"),
        F.count("gap").alias("n_returned"),
        (F.count("gap") / F.count("*")).alias("return_rate"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
    )
