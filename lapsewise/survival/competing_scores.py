"""Exact evaluation metrics for competing-risks incidence predictions, against censored spells of any duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import explode_literals, with_sql_columns
from lapsewise.operators.ordering import sort_into_slices, with_preceding_totals
from lapsewise.sources.scratch import materialize
from lapsewise.survival.spells import CENSORED, has_ended, usable_spells

_GROUP_COLUMNS = ["event", "horizon_days"]


def compute_incidence_scores(
    predictions: DataFrame, spells: DataFrame, key: str = "spell_id"
) -> DataFrame:
    """Compute `n_spells`, `n_cases`, `n_pairs`, `concordance` and `brier_score` per `event` and `horizon_days`.

    `predictions` has one row per spell, `event` and `horizon_days`, with the predicted `incidence`. A case is a valid
    spell that ends with the event within the horizon. It is paired with every spell that lasts longer or ends with a
    competing event, and a pair is concordant if the case has the higher incidence, rounded to ten decimals (Wolbers et
    al., 2014). The Brier score uses inverse probability of censoring weighting (IPCW): each known outcome is weighted
    by the inverse probability of remaining uncensored until it was observed.
    """
    outcomes = usable_spells(spells).select(
        key, F.col("event").alias("outcome"), "duration"
    )
    status_exprs = {
        "outlasts": "duration > horizon_days",
        "is_case": "outcome = event AND duration <= horizon_days",
        "never_a_case": f"duration > horizon_days OR outcome NOT IN ({CENSORED}, event)",
    }
    outcome_counts = (
        predictions.join(outcomes, key)
        .groupBy(*_GROUP_COLUMNS, "incidence", "outcome", "duration")
        .count()
    )
    censoring_curve = materialize(
        _build_censoring_curve(usable_spells(spells)), "exits"
    )
    labeled_df = materialize(
        with_sql_columns(
            outcome_counts.withColumnRenamed("count", "n").join(
                censoring_curve, "duration"
            ),
            status_exprs,
        ),
        "outcomes",
    )

    squared_error_sql = "n * pow(incidence - int(is_case), 2)"
    event_loss_sql = f"sum(if(outlasts OR outcome = {CENSORED}, 0, {squared_error_sql} / uncensored))"
    survivor_loss_sql = f"coalesce(sum({squared_error_sql}) FILTER (WHERE outlasts) / max(uncensored) FILTER (WHERE outlasts), 0)"
    totals = labeled_df.groupBy(*_GROUP_COLUMNS).agg(
        F.expr("sum(n) AS n_spells"),
        F.expr("sum(if(is_case, n, 0)) AS n_cases"),
        F.expr(f"({event_loss_sql} + {survivor_loss_sql}) / sum(n) AS brier_score"),
    )
    scores = totals.join(
        _compute_concordance(labeled_df, censoring_curve.count()),
        _GROUP_COLUMNS,
        "left",
    ).fillna(0, ["n_pairs"])
    return scores.select(
        *_GROUP_COLUMNS, "n_spells", "n_cases", "n_pairs", "concordance", "brier_score"
    )


def _build_censoring_curve(spells: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier probability of being `uncensored` just before each distinct `duration`.

    `exit_no` is the zero-based rank of the duration.
    """
    duration_counts = spells.groupBy("duration").agg(
        F.count("*").alias("n_exits"), F.count_if(has_ended()).alias("n_ended")
    )
    cumulative_counts = with_preceding_totals(
        sort_into_slices(duration_counts, ["duration"]),
        [],
        {"exit_no": "1", "n_gone": "n_exits"},
    )
    log_factor_sql = (
        f"log1p(-try_divide(n_exits - n_ended, {spells.count()} - n_gone - n_ended))"
    )
    log_survival_df = with_preceding_totals(
        cumulative_counts, [], {"log_uncensored": log_factor_sql}
    )
    return log_survival_df.selectExpr(
        "duration", "exit_no", "exp(log_uncensored) AS uncensored"
    )


def _compute_concordance(labeled_df: DataFrame, n_durations: int) -> DataFrame:
    """Compute `n_pairs` and `concordance` without a pairwise self-join.

    Two distinct `exit_no` values share a binary prefix and then differ in the next bit, where the earlier one has a 0.
    The pairs therefore split into one ranking problem per prefix: cases whose next bit is 0 against all spells whose
    next bit is 1.
    """
    exit_no_sql = f"if(never_a_case, {n_durations}L, exit_no)"
    split_exprs = {
        "prefix": f"shiftright({exit_no_sql}, bit + 1)",
        "is_later": f"bit_get({exit_no_sql}, bit) = 1",
    }
    exploded_df = with_sql_columns(
        labeled_df.withColumn(
            "bit", explode_literals(range(n_durations.bit_length()), "int")
        ),
        split_exprs,
    )
    partition_cols = [*_GROUP_COLUMNS, "bit", "prefix"]
    counts_by_risk = (
        exploded_df.filter("is_later OR is_case")
        .groupBy(*partition_cols, F.round("incidence", 10).alias("risk"))
        .agg(
            F.expr("sum(if(is_later, 0, n)) AS cases"),
            F.expr("sum(if(is_later, n, 0)) AS others"),
        )
    )
    running_sum_exprs = {"lower_cases": "cases", "lower_others": "others"}
    ranked_df = with_preceding_totals(
        sort_into_slices(counts_by_risk, [*partition_cols, "risk"]),
        partition_cols,
        running_sum_exprs,
    )
    n_pairs_sql = "sum(cases * (lower_others + others) + others * lower_cases)"
    return ranked_df.groupBy(*_GROUP_COLUMNS).agg(
        F.expr(f"{n_pairs_sql} AS n_pairs"),
        F.expr(
            f"try_divide(sum(cases * (lower_others + others / 2)), {n_pairs_sql}) AS concordance"
        ),
    )
