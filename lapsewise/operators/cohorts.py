"""Select user cohorts and filter tables by them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_sort_key
from lapsewise.operators.frames import explode_literals, join_null_safe, union_by_name
from lapsewise.operators.ordering import number_rows
from lapsewise.operators.skew import (
    find_hot_join_keys,
    split_hot_keys,
    clear_partitioning,
)
from lapsewise.sources.scratch import materialize

_MAX_IN_LIST_KEYS = 1_000


def restrict_to(frame: DataFrame, cohort: DataFrame, key: str = "msno") -> DataFrame:
    """Return the rows of `frame` whose key is in `cohort`. Null keys never match."""
    matched = _semi_join(
        frame,
        cohort,
        key,
        find_hot_join_keys(frame, key),
        lambda df, *args: df.join(*args),
    )
    return matched.select(*frame.columns)


def look_up(df: DataFrame, keys: DataFrame, key: str, hot: Sequence = ()) -> DataFrame:
    """Return the rows of a materialized table whose key is in `keys`, using null-safe equality.

    A small key set is pushed down to the scan as an IN filter, so most files are skipped if they are sorted by key.
    A large one would skip little, so it uses a semi join that avoids shuffling the rows with `hot` keys.
    """
    if (filtered := try_filter_by_in_list(df, keys, key)) is not None:
        return filtered
    return _semi_join(df, keys, key, hot, join_null_safe)


def _semi_join(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    hot: Sequence,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Semi-join `df` with `keys`, broadcasting only the `hot` keys so that no task has to sort a hot key's rows."""
    distinct_keys = keys.select(key).distinct()
    if not hot:
        return clear_partitioning(
            join_fn(df, clear_partitioning(distinct_keys), [key], "left_semi")
        )
    df_split = split_hot_keys(df, key, list(hot))
    keys_split = split_hot_keys(distinct_keys, key, list(hot))
    hot_matches = join_fn(df_split.hot, F.broadcast(keys_split.hot), [key], "left_semi")
    return _semi_join(df_split.ordinary, keys, key, (), join_fn).unionByName(
        hot_matches
    )


def try_filter_by_in_list(df: DataFrame, keys: DataFrame, key: str) -> DataFrame | None:
    """Perform `look_up` with an IN filter, or return None if there are too many keys."""
    key_values = [
        value for (value,) in keys.select(key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    return (
        split_hot_keys(df, key, key_values).hot
        if len(key_values) <= _MAX_IN_LIST_KEYS
        else None
    )


def materialize_distinct_keys(frame: DataFrame, key: str) -> DataFrame:
    """Write the distinct keys to a scratch table, so that Spark knows its size and can broadcast it if it is small."""
    return materialize(frame.select(key).distinct(), "keys")


def sample_nested_cohorts(
    frame: DataFrame, sizes: Sequence[int], key: str = "msno", seed: int = 0
) -> DataFrame:
    """For each `cohort_size` in `sizes`, randomly sample that many keys and return all of their rows.

    Smaller cohorts are subsets of larger ones. Keys are ranked with a distributed sort, because a `limit`
    would send up to a full cohort of candidates from every partition to a single task.
    """
    keys = frame.select(key).filter(F.col(key).isNotNull()).distinct()
    sampled_keys = (
        number_rows(keys, [random_sort_key(seed, key), key], "_rank")
        .withColumn("cohort_size", explode_literals(sizes, "bigint"))
        .filter(F.col("_rank") <= F.col("cohort_size"))
    )
    return frame.join(sampled_keys.drop("_rank"), key)


def sample_rows(frame: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Sample `n` rows without replacement by their unique key, numbered by `draw_no`. Intended for small `n`."""
    sort_keys = [random_sort_key(seed, key), F.col(key)]
    sampled = frame.filter(F.col(key).isNotNull()).orderBy(*sort_keys).limit(n)
    return sampled.withColumn(
        "draw_no", F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
    )


def key_membership(tables: Mapping[str, DataFrame], key: str = "msno") -> DataFrame:
    """Return one row per distinct non-null key, with a boolean column per table indicating whether it contains the key."""
    tagged_keys = union_by_name(
        df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    flags = [F.bool_or(F.col("_table") == name).alias(name) for name in tables]
    return tagged_keys.filter(F.col(key).isNotNull()).groupBy(key).agg(*flags)
