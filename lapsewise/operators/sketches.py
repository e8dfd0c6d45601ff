"""Approximate statistics for very large tables, shuffling fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start
from lapsewise.operators.frames import union_by_name

# 16,384 entries: exact up to that many distinct values, with a 0.8% standard error beyond. A theta sketch
# depends only on the set of values, so duplicates and row order do not affect its estimate.
_SKETCH_LOG2_ENTRIES = 14

# A KLL sketch of this size has a rank error below 0.03% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 12_000
_SPLITS_PER_MERGE = 512
_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def estimate_active_users(
    logs: DataFrame, user_col: str = "msno", date_col: str = "date"
) -> DataFrame:
    """Count rows and approximate distinct users per day, per month and overall, in a single pass over dated logs."""

    def period_struct(name: str, start: Column) -> Column:
        return F.struct(
            F.lit(name).alias("period"), start.cast("date").alias("period_start")
        )

    daily_sketches = (
        logs.filter(F.col(user_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(
            F.count("*").alias("n_logs"),
            F.theta_sketch_agg(F.xxhash64(user_col), _SKETCH_LOG2_ENTRIES).alias(
                "users"
            ),
        )
    )
    periods = F.array(
        period_struct("day", F.col(date_col)),
        period_struct("month", month_start(date_col)),
        period_struct("all", F.lit(None)),
    )
    return (
        daily_sketches.select(F.inline(periods), "n_logs", "users")
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            F.theta_sketch_estimate(
                F.theta_union_agg("users", _SKETCH_LOG2_ENTRIES)
            ).alias("approx_users"),
        )
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile integer columns: exact count, min and max, and approximate distinct count and quantiles.

    Per-partition sketches are merged in two stages so that no single task has to merge all of them.
    """

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
            F.theta_sketch_agg(name, _SKETCH_LOG2_ENTRIES).alias("distinct"),
            F.kll_sketch_agg_bigint(name, _QUANTILE_SKETCH_SIZE).alias("ranks"),
        )

    merged_kll_sketch = F.kll_merge_agg_bigint("ranks", _QUANTILE_SKETCH_SIZE)
    probabilities = F.lit(list(_QUANTILES.values()))
    profile_df = (
        # Append an all-null row so that an empty table still gets a profile. The aggregates ignore nulls.
        union_by_name(
            [df.select(*columns), df.sparkSession.range(1, numPartitions=1).select()]
        )
        .withColumn("_merge_no", F.floor(F.spark_partition_id() / _SPLITS_PER_MERGE))
        .groupBy("_merge_no")
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.theta_sketch_estimate(
                F.theta_union_agg("distinct", _SKETCH_LOG2_ENTRIES)
            ).alias("approx_distinct"),
            F.when(
                F.sum("n_values") > 0,
                F.kll_sketch_get_quantile_bigint(merged_kll_sketch, probabilities),
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return profile_df.withColumns(quantile_cols).drop("quantiles")


def find_heavy_hitters(
    df: DataFrame, key: str, min_fraction: float = 0.01
) -> DataFrame:
    """Return the keys that make up at least `min_fraction` of non-null-key rows, with `n_rows` and `total_rows`.

    The first pass (Misra-Gries) keeps 2 / `min_fraction` counters and has no false negatives. The second
    pass counts only those candidates. Neither pass shuffles one row per distinct key.
    """
    keys_df = df.select(key).filter(F.col(key).isNotNull())
    candidates = keys_df.stat.freqItems([key], support=min_fraction / 2).first()[0]
    counts = keys_df.groupBy(
        F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    ).agg(F.count("*").alias("n_rows"))
    with_total = counts.withColumn(
        "total_rows", F.sum("n_rows").over(Window.partitionBy())
    )
    return with_total.filter(
        F.col(key).isNotNull() & (F.col("n_rows") / F.col("total_rows") >= min_fraction)
    )
