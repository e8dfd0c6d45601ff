"""Audits of the churn definitions: double counting, missed churn, and parameter sensitivity."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import days_between, month_start, with_each_month
from lapsewise.operators.frames import explode_literals, union_by_name
from lapsewise.operators.observations import filter_observable_sessions
from lapsewise.operators.sessions import summarize_payment_days, sessionize_payment_days
from lapsewise.rules import DEFAULT_RULES, StudyRules


def find_session_overlaps(sessions: DataFrame) -> DataFrame:
    """Return each user's overlapping session pairs, consecutive or not, with the date range and length of the overlap.

    Only a session that ends after the next one starts can be the earlier of a pair. It is joined by user and
    month to the sessions that start in that interval, so the cost scales with the number of overlaps.
    """
    start = F.col("session_start_date")
    end = F.col("session_end_date")
    next_start = F.lead(start).over(Window.partitionBy("msno").orderBy("session"))
    earlier = (
        sessions.withColumn("next_start", next_start)
        .filter(F.col("next_start") < end)
        .select(
            "msno",
            F.col("session_id").alias("earlier_session_id"),
            "next_start",
            end.alias("earlier_end"),
        )
        .transform(
            with_each_month,
            "month",
            after=F.date_sub(month_start("next_start"), 1),
            before="earlier_end",
        )
    )
    later = filter_observable_sessions(sessions).withColumn("month", month_start(start))
    overlap_end = F.least(end, F.col("earlier_end"))
    return (
        earlier.join(later, ["msno", "month"])
        .filter((F.col("next_start") <= start) & (start < F.col("earlier_end")))
        .select(
            "earlier_session_id",
            F.col("session_id").alias("later_session_id"),
            "msno",
            start.alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            days_between(start, overlap_end).alias("overlap_days"),
        )
    )


def find_unlabelled_churn(
    sessions: DataFrame, horizon_days: int = DEFAULT_RULES.horizon_days
) -> DataFrame:
    """Return churned sessions that have no positive monthly observation, with the reason.

    Only the last observation matters, since it is closest to the session end. Its date is computed directly,
    without generating the observation grid.
    """
    last_month = month_start(F.date_sub("session_end_date", 1))
    n_observations = F.greatest(
        F.months_between(last_month, month_start("session_start_date")), F.lit(0)
    )
    last_observation = F.when(n_observations > 0, last_month)
    churned = sessions.filter(F.col("session_id").isNotNull() & F.col("churn")).select(
        "session_id",
        "session_end_date",
        n_observations.cast("long").alias("n_observations"),
        last_observation.alias("last_observation_date"),
        days_between(last_observation, "session_end_date").alias("days_to_end"),
        F.when(n_observations > 0, "beyond_horizon")
        .otherwise("never_observed")
        .alias("reason"),
    )
    return churned.filter(
        F.col("days_to_end").isNull() | (F.col("days_to_end") >= horizon_days)
    )


def threshold_sweep(
    transactions: DataFrame,
    thresholds: Sequence[int],
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize sessions, churn and returning users for each churn threshold.

    Payment days do not depend on the threshold, so Spark reuses one scan and shuffle across all thresholds.
    """
    payment_days = summarize_payment_days(
        transactions.filter(F.col("msno").isNotNull()), rules
    )

    def summarize_threshold(threshold: int) -> DataFrame:
        return sessionize_payment_days(
            payment_days, replace(rules, churn_threshold_days=threshold)
        ).agg(
            F.lit(threshold).cast("long").alias("threshold_days"),
            F.count("*").alias("n_sessions"),
            F.count_if("churn").alias("n_churned"),
            F.count_if(F.col("session") == 1).alias("n_returning_users"),
            F.avg("duration").alias("mean_duration"),
        )

    return union_by_name(map(summarize_threshold, thresholds))


def horizon_sweep(
    observations: DataFrame, horizons: Sequence[int], rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the positive rate per observation date for each horizon.

    `past_study_end` flags right-censored rows, whose rate is underestimated because the study ends within the horizon.
    """
    days_to_churn = F.when(
        F.col("churn_session"), F.datediff("session_end_date", "observation_date")
    )
    counts = observations.groupBy(
        "observation_date", days_to_churn.alias("days_to_churn")
    ).count()
    positive_count = F.when(
        F.col("days_to_churn") < F.col("horizon_days"), F.col("count")
    ).otherwise(0)
    days_to_study_end = F.datediff(F.lit(rules.study_end), "observation_date")
    return (
        counts.withColumn("horizon_days", explode_literals(horizons, "bigint"))
        .groupBy("observation_date", "horizon_days")
        .agg(
            F.sum("count").alias("n_observations"),
            F.sum(positive_count).alias("n_positive"),
        )
        .withColumn("prevalence", F.col("n_positive") / F.col("n_observations"))
        .withColumn("past_study_end", F.col("horizon_days") > days_to_study_end)
    )
