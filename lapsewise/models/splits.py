"""Find the best single split of each feature for a binary label, including the best side for missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import (
    create_literal_df,
    explode_literals,
    union_by_name,
    with_sql_columns,
)
from lapsewise.operators.ordering import sort_into_slices, with_preceding_totals
from lapsewise.sources.scratch import materialize

# Log-scale bins, each 0.2% wide away from zero. The full range of doubles maps to fewer than a million bins.
_BIN_SQL = "rint(signum(value) * log1p(abs(value)) * 512)"


def _flag_candidate_bins(bins: DataFrame) -> DataFrame:
    """Add `is_contested`: whether a threshold inside the bin could match or beat the best threshold between bins.

    The gain is convex in the positive and negative counts on the low side. The gain of any threshold inside a bin is
    therefore bounded by the extreme cases: all or none of its positives, and all or none of its negatives, go low.
    """
    feature_window = "OVER (PARTITION BY number)"
    running_window = "OVER (PARTITION BY number ORDER BY bin)"
    totals = {}
    for count_col in ("n", "positive"):
        totals[f"{count_col}_rows"] = f"double(sum({count_col}) {feature_window})"
        totals[f"{count_col}_null"] = f"sum(nvl2(bin, 0, {count_col})) {feature_window}"
        totals[f"{count_col}_below"] = (
            f"sum(nvl2(bin, {count_col}, 0)) {running_window} - {count_col}"
        )

    def gain_sql(n: str, positive: str, nulls_go_low: int) -> str:
        n_low = f"(n_below + {n} + {nulls_go_low} * n_null)"
        excess = f"positive_below + {positive} + {nulls_go_low} * positive_null - {n_low} * positive_rows / n_rows"
        return (
            f"coalesce(try_divide(pow({excess}, 2), {n_low} * (n_rows - {n_low})), 0)"
        )

    def max_gain_sql(*splits: tuple[str, str]) -> str:
        return f"greatest({', '.join(gain_sql(*split, nulls_go_low) for split in splits for nulls_go_low in (0, 1))})"

    best_edge_gain = (
        f"max(nvl2(bin, {max_gain_sql(('n', 'positive'))}, 0)) {feature_window}"
    )
    upper_bound = max_gain_sql(
        ("0", "0"), ("positive", "positive"), ("n - positive", "0"), ("n", "positive")
    )
    # The tolerance is far larger than any rounding error, so ties are always evaluated.
    is_contested = f"bin IS NOT NULL AND lowest < value AND {upper_bound} * 1.000001 + 1e-12 >= {best_edge_gain}"
    return with_sql_columns(
        with_sql_columns(bins, totals), {"is_contested": is_contested}
    ).drop(*totals)


def _build_histogram(values_df: DataFrame) -> DataFrame:
    """Count all rows (`n`) and `positive` rows per feature `number` and value range, from `lowest` to `value`.

    Bins that could contain the best threshold are expanded to one row per distinct value. Only those bins are
    shuffled at that granularity.
    """
    binned = with_sql_columns(values_df, {"bin": _BIN_SQL})
    count_aggs = (F.expr("count(*) n"), F.expr("count_if(label) positive"))
    bins = binned.groupBy("number", "bin").agg(
        F.min("value").alias("lowest"), F.max("value").alias("value"), *count_aggs
    )
    bins = materialize(_flag_candidate_bins(bins), "bins")
    candidate_rows = binned.join(
        F.broadcast(bins.filter("is_contested")), ["number", "bin"], "left_semi"
    )
    value_counts = (
        candidate_rows.groupBy("number", "value")
        .agg(*count_aggs)
        .withColumn("lowest", F.col("value"))
    )
    return union_by_name(
        [value_counts, bins.filter("NOT is_contested").select(*value_counts.columns)]
    )


def find_best_splits(
    df: DataFrame, columns: Sequence[str], label: str = "churn"
) -> DataFrame:
    """Return the exact `threshold` and `null_side` that maximize the Brier score `gain` for each `feature`.

    Values up to and including the threshold go to the low side. The threshold is the midpoint between adjacent values.
    Nulls and NaNs all go to one side, which may contain nothing else. Ties are broken by the lowest threshold, then by
    `null_side` 'low'. Rows with a null label are ignored.

    The result also includes `n_rows`, `n_null`, and each side's row count (`n_low`, `n_high`) and positive rate
    (`p_low`, `p_high`). For a feature that cannot be split, only `n_rows` and `n_null` are populated.
    """
    values_sql = ", ".join(
        f"nanvl(double({quoted(name)}), NULL) + 0" for name in columns
    )
    values_df = df.selectExpr(
        f"boolean({quoted(label)}) AS label",
        f"posexplode(array({values_sql})) AS (number, value)",
    )
    histogram = sort_into_slices(
        _build_histogram(values_df.filter("label IS NOT NULL")), ["number", "value"]
    )
    totals = histogram.groupBy("number").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(positive) AS positive_rows"),
        F.expr("sum(nvl2(value, 0, n)) AS n_null"),
        F.expr("sum(nvl2(value, 0, positive)) AS positive_null"),
    )

    non_null = histogram.filter("value IS NOT NULL")
    cumulative = with_preceding_totals(
        non_null, ["number"], {"n_below": "n", "positive_below": "positive"}
    )
    splits = cumulative.join(F.broadcast(totals), "number").withColumn(
        "null_side", explode_literals(["low", "high"], "string")
    )
    low_count_sql = "{0}_below + {0} + if(null_side = 'low', {0}_null, 0)".format
    counts = {
        "n_low": low_count_sql("n"),
        "positive_low": low_count_sql("positive"),
        "n_high": f"n_rows - ({low_count_sql('n')})",
    }
    rates = {
        "p_low": "positive_low / n_low",
        "p_high": "(positive_rows - positive_low) / n_high",
    }
    candidates = with_sql_columns(
        with_sql_columns(splits, counts).filter("n_high > 0"), rates
    )
    gain_sql = "(n_low / n_rows) * (n_high / n_rows) * pow(p_low - p_high, 2) AS gain"
    split_sql = f"struct({gain_sql}, -value, null_side, value AS last_low, n_low, n_high, p_low, p_high)"
    best_splits = candidates.groupBy("number").agg(F.expr(f"max({split_sql}) AS best"))

    first_high = F.expr(
        "coalesce(min(if(value > best.last_low, lowest, NULL)), best.last_low + 1) AS first_high"
    )
    thresholds = (
        non_null.join(F.broadcast(best_splits), "number")
        .groupBy("number", "best")
        .agg(first_high)
    )
    # Adjacent floats have no representable midpoint, so fall back to the lower value.
    threshold_sql = "coalesce(nullif(best.last_low / 2 + first_high / 2, first_high), best.last_low)"
    return (
        create_literal_df(
            df.sparkSession, enumerate(columns), "number int, feature string"
        )
        .join(totals, "number", "left")
        .join(thresholds, "number", "left")
        .fillna(0, ["n_rows", "n_null"])
        .selectExpr(
            "feature", "n_rows", "n_null", f"{threshold_sql} AS threshold", "best.*"
        )
        .select(
            "feature",
            "n_rows",
            "n_null",
            "threshold",
            "null_side",
            "n_low",
            "n_high",
            "p_low",
            "p_high",
            "gain",
        )
    )
