"""Per-group evaluation metrics for predicted probabilities, computed from the columns `p` and `label`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.numbers import round_half_even
from lapsewise.operators.frames import join_null_safe
from lapsewise.operators.ordering import sort_into_slices, with_preceding_totals
from lapsewise.sources.scratch import materialize

METRICS = ("brier_score", "auc", "avg_precision")

_BINS_PER_LOGIT = 256
_ODDS_FLOOR = 1e-9


def is_valid_score() -> Column:
    """Return whether a row has a probability between 0 and 1 and a label of 0 or 1. Never null."""
    return F.coalesce(
        F.col("p").between(0.0, 1.0) & F.col("label").isin(0, 1), F.lit(False)
    )


def squared_error() -> Column:
    """Return a row's squared error, its contribution to the Brier score."""
    error = F.col("p") - F.col("label")
    return error * error


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows that satisfy `is_valid_score`, using a predicate that can be pushed down to a Parquet scan."""
    return scores.filter(F.col("p").between(0.0, 1.0) & F.col("label").isin(0, 1))


def brier_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positive` and `brier_score` (mean squared error) over each group's valid rows."""
    return (
        filter_valid_scores(scores)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("n_positive"),
            F.avg(squared_error()).alias("brier_score"),
        )
    )


def _class_counts() -> list[Column]:
    return [F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")]


def _group_sizes() -> list[Column]:
    return [
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
        F.sum("pos").alias("n_positive"),
    ]


def _pair_fraction(n_pairs: Column) -> Column:
    """Aggregate `n_pairs` as a fraction of all positive-negative pairs, or null if there are none."""
    return F.try_divide(F.sum(n_pairs), F.sum("pos").cast("double") * F.sum("neg"))


def _mean_over_positives(value: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.sum(F.col("pos") * value), F.sum("pos")), F.lit(0.0)
    )


def _precision(pos: Column | int, neg: Column | int) -> Column:
    """Return the precision over all higher-scored rows plus `pos` more positives and `neg` more negatives."""
    true_positives = F.col("pos_above") + pos
    return true_positives / (true_positives + F.col("neg_above") + neg)


def _auc() -> Column:
    return _pair_fraction(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2))


def exact_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positive` and the unrounded `METRICS` over each group's valid rows.

    `auc` counts a tied pair as half and is null if either class is absent. `avg_precision` treats tied scores
    as one threshold, without interpolation, and is 0 if there are no positives. Scores are never binned.
    """
    p = F.col("p")
    pos = F.col("pos")
    neg = F.col("neg")
    counts_by_score = (
        filter_valid_scores(scores).groupBy(*group_cols, "p").agg(*_class_counts())
    )
    sorted_df = sort_into_slices(counts_by_score, [*group_cols, p.desc()])
    ranked_df = with_preceding_totals(
        sorted_df, group_cols, {"pos_above": "pos", "neg_above": "neg"}
    )
    return ranked_df.groupBy(*group_cols).agg(
        *_group_sizes(),
        (F.sum(pos * (1 - p) * (1 - p) + neg * p * p) / F.sum(pos + neg)).alias(
            "brier_score"
        ),
        _auc().alias("auc"),
        _mean_over_positives(_precision(pos, neg)).alias("avg_precision"),
    )


def binned_ranking_metrics(
    scores: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate `auc` and `avg_precision` to within `tolerance` of `exact_metrics`, without sorting the scores.

    Scores are counted in about 10,000 log-odds bins per group, and only those counts are shuffled. The
    counts also bound the error from ignoring the order within each bin. Groups whose scores are too
    tightly clustered for that bound to meet the tolerance fall back to the exact computation.
    """
    p = F.col("p")
    pos = F.col("pos")
    neg = F.col("neg")
    log_odds = F.log((p + _ODDS_FLOOR) / (1 - p + _ODDS_FLOOR))
    higher_bins_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = (
        filter_valid_scores(scores)
        .groupBy(*group_cols, F.floor(log_odds * _BINS_PER_LOGIT).alias("bin"))
        .agg(*_class_counts(), (F.min(p) < F.max(p)).alias("mixed"))
        .withColumns(
            {
                f"{count_col}_above": F.coalesce(
                    F.sum(count_col).over(higher_bins_window), F.lit(0)
                )
                for count_col in ("pos", "neg")
            }
        )
    )

    is_order_ambiguous = F.col("mixed") & (pos > 0)
    max_precision = F.when(is_order_ambiguous, _precision(pos, 0)).otherwise(
        _precision(pos, neg)
    )
    min_precision = F.when(is_order_ambiguous, _precision(1, neg)).otherwise(
        _precision(pos, neg)
    )
    auc_error = _pair_fraction(F.when(is_order_ambiguous, pos / 2 * neg))
    estimates = materialize(
        bins.groupBy(*group_cols).agg(
            *_group_sizes(),
            _auc().alias("auc"),
            _mean_over_positives((max_precision + min_precision) / 2).alias(
                "avg_precision"
            ),
            F.greatest(
                auc_error, _mean_over_positives((max_precision - min_precision) / 2)
            ).alias("max_error"),
        )
    )

    within_tolerance_df = estimates.filter(F.col("max_error") <= tolerance).drop(
        "max_error"
    )
    fallback_groups = estimates.filter(F.col("max_error") > tolerance).select(
        *group_cols
    )
    if fallback_groups.isEmpty():
        return within_tolerance_df
    exact_df = exact_metrics(
        join_null_safe(scores, fallback_groups, group_cols, "left_semi"), group_cols
    )
    return within_tolerance_df.unionByName(
        exact_df.select(*within_tolerance_df.columns)
    )


def round_metrics(
    metrics: DataFrame, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Round the given metrics to four decimal places for reporting."""
    return metrics.withColumns(
        {name: round_half_even(F.col(name)) for name in metric_names}
    )


def summarize_folds(
    folds: DataFrame,
    group_cols: Sequence[str] = (),
    metric_names: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute the mean and population standard deviation of the rounded, non-null fold values per group and `metric`.

    `summary` formats the two as, for example, '0.2000 ± 0.0816'.
    """
    unpivoted_df = round_metrics(folds, metric_names).unpivot(
        list(group_cols), list(metric_names), "metric", "value"
    )
    stats_df = unpivoted_df.groupBy(*group_cols, "metric").agg(
        F.count("value").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )
    summary = F.format_string(
        "%.4f ± %.4f", round_half_even(F.col("mean")), round_half_even(F.col("std"))
    )
    return stats_df.withColumn("summary", F.when(F.col("n_folds") > 0, summary))
