"""Handle data skew caused by hot keys, such as shared accounts, that have too many rows for one task.

Adaptive query execution (AQE) splits skewed join partitions, but detects them by compressed size, and rows with the
same key compress well. The hottest keys are therefore salted before a join. A window partition cannot be split, so
for windows the hot keys are isolated and pre-aggregated.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.lapsewise.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 5_000
_HOT_KEY_SAMPLE_HITS = 50

# A join only sorts a key's rows, so it tolerates more rows per key than a window does.
_JOIN_HOT_KEY_MULTIPLIER = 10
_NUM_SALT_BUCKETS = 64

# A non-hot key has at most 0.1% of the rows, so it cannot cause skew with up to this many tasks.
_MAX_BALANCED_TASKS = 1_000

# Sorting this many narrow rows for a join takes about 50 MB.
_ROWS_PER_TASK = 500_000

# Broadcasting this many keys takes about 30 MB.
_MOST_LISTED_KEYS = 200_000

_PARTITION_COUNT_UPPER_BOUND = 2**24


class KeySplit(NamedTuple):
    """A DataFrame split into non-hot and hot rows. All rows of a key are on the same side."""

    ordinary: DataFrame
    hot: DataFrame


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return `spark.lapsewise.hotKeyRows`, the number of rows per key that is always allowed in a single task."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


def hot_keys(
    df: DataFrame, key: str, one_in: int = 1_000, least_rows: int | None = None
) -> list:
    """Return the values of `key`, including null, with more than 1 / `one_in` of the rows (fewer than `one_in` values).

    A key with fewer than `least_rows` rows (default: `get_hot_key_threshold`) is never hot. The result only selects
    between two equivalent plans, so counts are estimated from a sample, as Spark does for range partitioning. Exact
    counts would shuffle every distinct key of every input partition.
    """
    least_rows = least_rows or get_hot_key_threshold(df)
    sample_fraction = min(_HOT_KEY_SAMPLE_HITS / least_rows, 1.0)
    sample_rollup = df.select(key).sample(sample_fraction, seed=0).rollup(key)
    counts_df = sample_rollup.agg(
        F.count("*").alias("_seen"), F.grouping(key).alias("_is_total")
    )
    total_and_top_keys = counts_df.orderBy(F.desc("_is_total"), F.desc("_seen")).take(
        one_in
    )
    threshold = max(
        [
            least_rows * sample_fraction,
            *(count / one_in for _, count, _ in total_and_top_keys[:1]),
        ]
    )
    return [value for value, count, _ in total_and_top_keys[1:] if count > threshold]


def find_hot_join_keys(df: DataFrame, key: str) -> list:
    """Return the non-null `hot_keys` that have too many rows even for a single join task."""
    return hot_keys(
        df.filter(F.isnotnull(key)),
        key,
        least_rows=_JOIN_HOT_KEY_MULTIPLIER * get_hot_key_threshold(df),
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Column,
    how: str,
    *,
    keys: tuple[str, str],
    hot: Sequence,
    by: str,
    n_rows: int = 0,
) -> DataFrame:
    """Run an inner or left join with the `hot` keys salted. `on` must require the two join `keys` to be equal.

    Hot keys in `rows` are salted with a hash of the `by` column, and their rows in `other` are replicated per salt.
    This balances the partitions, and AQE is prevented from coalescing them: it uses their compressed size, which for
    narrow rows is a tenth of the memory needed to sort them. If `n_rows`, the row count of `rows`, is given, there are
    enough partitions for each to fit in memory, with or without hot keys. Large inputs then never use a broadcast
    join, where every task would hold all of `other` and a downstream aggregation would hold nearly all keys.
    """
    prevent_coalescing = _get_shuffle_partition_count(rows) <= _MAX_BALANCED_TASKS
    is_large = n_rows > _ROWS_PER_TASK
    if is_large:
        other = other.hint("merge")
    if not hot:
        return rows.join(
            (
                repartition_without_coalescing(other, keys[1], n_rows=n_rows)
                if prevent_coalescing and is_large
                else other
            ),
            on,
            how,
        )
    is_hot_left, is_hot_right = (F.col(key).isin(list(hot)) for key in keys)
    salted_df = rows.withColumn(
        "_part",
        F.when(is_hot_left, F.pmod(F.hash(by), F.lit(_NUM_SALT_BUCKETS))).otherwise(0),
    )
    salts = F.sequence(
        F.lit(0), F.when(is_hot_right, _NUM_SALT_BUCKETS - 1).otherwise(0)
    )
    replicated_df = other.withColumn("_for_part", F.explode(salts))
    if prevent_coalescing:
        replicated_df = repartition_without_coalescing(
            replicated_df, keys[1], "_for_part", n_rows=n_rows
        )
    return salted_df.join(replicated_df, on & F.expr("_part = _for_part"), how).drop(
        "_part", "_for_part"
    )


def split_hot_keys(df: DataFrame, key: str, hot: list) -> KeySplit:
    """Split the rows of the `hot` keys from the rest, using filters that are pushed down to the scan.

    Non-hot keys can then use a cheap plan that processes each key in one task, and only hot keys pay
    for a plan that distributes them. If there are no hot keys, Spark prunes that plan.
    """
    in_hot_list = F.col(key).isin([value for value in hot if value is not None])
    is_hot = (
        (F.col(key).isNull() | in_hot_list)
        if None in hot
        else (F.col(key).isNotNull() & in_hot_list)
    )
    return KeySplit(df.filter(~is_hot), df.filter(is_hot))


def find_large_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all values of `key` with more than `get_hot_key_threshold` rows, estimated by sampling as in `hot_keys`."""
    min_rows = get_hot_key_threshold(df)
    sample_fraction = min(_HOT_KEY_SAMPLE_HITS / min_rows, 1.0)
    sample_df = df.select(key).filter(F.isnotnull(key)).sample(sample_fraction, seed=0)
    return (
        sample_df.groupBy(key)
        .agg(F.count("*").alias("_seen"))
        .filter(f"_seen > {min_rows * sample_fraction}")
        .select(key)
    )


def materialize_broadcast_keys(keys: DataFrame) -> DataFrame | None:
    """Materialize a column of distinct keys for `split_by_broadcast_keys`. Return None if too large to broadcast."""
    distinct_keys = materialize(keys.toDF("_listed").distinct(), "keys")
    return distinct_keys if distinct_keys.count() <= _MOST_LISTED_KEYS else None


def split_by_broadcast_keys(
    df: DataFrame, key: str, broadcast_keys: DataFrame
) -> KeySplit:
    """Split like `split_hot_keys`, using the keys from `materialize_broadcast_keys`. Neither side is shuffled."""
    join_condition = F.col(key) == F.col("_listed")
    return KeySplit(
        *(
            df.join(F.broadcast(broadcast_keys), join_condition, how)
            for how in ("left_anti", "left_semi")
        )
    )


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of `df` from the planner without moving any rows.

    AQE splits a skewed join only if both sides come directly from a shuffle and the next operator does not
    depend on the join's partitioning. Apply this to a join input that was just grouped by the join key, and
    to a join result that is about to be grouped by that key.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def repartition_without_coalescing(
    df: DataFrame, *key: str, n_rows: int = 0
) -> DataFrame:
    """Repartition by `key` into partitions that AQE will not coalesce, for rows that are small but costly to process.

    `n_rows` is the total number of rows to sort. The partition count scales with it, beyond the configured default.
    """
    return df.repartition(
        max(_get_shuffle_partition_count(df), math.ceil(n_rows / _ROWS_PER_TASK)), *key
    )


def _get_shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
