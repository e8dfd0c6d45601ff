"""Build observations. An observation is a snapshot of a session on one date and forms one training example."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import days_between, with_each_month
from lapsewise.functions.draws import random_int_below
from lapsewise.rules import DEFAULT_RULES

_START = "session_start_date"
_END = "session_end_date"


def filter_observable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions that belong to a known user and last at least one day."""
    return sessions.filter(F.col("session_id").isNotNull() & (F.col("duration") > 0))


def on_month_starts(
    sessions: DataFrame, start: str = _START, end: str = _END
) -> DataFrame:
    """Return one row for each month start strictly inside a session, with that date as `observation_date`."""
    return with_each_month(sessions, "observation_date", after=start, before=end)


def on_first_day(
    sessions: DataFrame, start: str = _START, end: str = _END
) -> DataFrame:
    """Return one observation per session, on its start date. `sampled_duration` is the full `duration`."""
    duration = days_between(start, end)
    return sessions.withColumns(
        {
            "duration": duration,
            "observation_date": F.col(start),
            "sampled_duration": duration,
        }
    )


def on_random_days(
    sessions: DataFrame,
    start: str = _START,
    end: str = _END,
    *,
    key: str = "session_id",
    max_draws: int = 3,
    period_days: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Sample observation dates uniformly from each session: one, plus one per full period, up to `max_draws`.

    Adds `draw_no`, `n_draw` (the number of full periods, capped at `max_draws`), `sampled_duration` (days since
    the start) and `observation_date`. Sampling is with replacement, so dates can repeat.
    """
    if max_draws < 1 or period_days < 1:
        raise ValueError("max_draws and period_days must be positive")
    last_draw = F.least("n_draw", F.lit(max_draws - 1))
    return (
        sessions.withColumn("duration", days_between(start, end))
        .filter(F.col("duration") > 0)
        .withColumn(
            "n_draw",
            F.least(F.floor(F.col("duration") / period_days), F.lit(max_draws)),
        )
        .withColumn("draw_no", F.explode(F.sequence(F.lit(0), last_draw)))
        .withColumn(
            "sampled_duration",
            random_int_below(F.col("duration"), seed, key, "draw_no"),
        )
        .withColumn(
            "observation_date", F.date_add(start, F.col("sampled_duration").cast("int"))
        )
    )


def observe_active_sessions(sessions: DataFrame, study_end: date) -> DataFrame:
    """Return an observation on `study_end` for each known user's session that started before it and has not churned."""
    is_active = (
        F.col("session_id").isNotNull()
        & ~F.col("churn")
        & (F.col(_START) < F.lit(study_end))
    )
    return sessions.filter(is_active).withColumn("observation_date", F.lit(study_end))


STRATEGIES = {"uniform": on_random_days, "first": on_first_day, "grid": on_month_starts}


def observe_sessions(
    sessions: DataFrame, strategy: str = "uniform", **options
) -> DataFrame:
    """Build observations with the named strategy ('uniform', 'first' or 'grid'), forwarding `options` to it."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose from {sorted(STRATEGIES)}"
        )
    return STRATEGIES[strategy](sessions, **options)


def with_horizon_label(
    observations: DataFrame, horizon_days: int = DEFAULT_RULES.horizon_days
) -> DataFrame:
    """Replace `churn` with the label: whether the session churns strictly within the horizon.

    Keeps the session-level flag as `churn_session` and adds the session's age as `age_days_at_obs`. With
    31-day months and a 30-day horizon, a churned session may have no positive monthly observation.
    """
    ends_within_horizon = F.col(_END) < F.date_add("observation_date", horizon_days)
    return observations.withColumns(
        {
            "churn_session": F.col("churn"),
            "churn": F.col("churn") & ends_within_horizon,
            "age_days_at_obs": days_between(_START, "observation_date"),
        }
    )


def monthly_observations(
    sessions: DataFrame, horizon_days: int = DEFAULT_RULES.horizon_days
) -> DataFrame:
    """Return a labelled observation for each month start inside each observable session."""
    return with_horizon_label(
        on_month_starts(filter_observable_sessions(sessions)), horizon_days
    )
