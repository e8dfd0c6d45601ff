"""Hash long string keys to integers. Random ids do not compress, so they dominate the shuffle size of the logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lapsewise.operators.frames import union_by_name


def hash_key(col_name: str) -> Column:
    """Return the 64-bit hash of a key column, preserving nulls."""
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name))


def can_hash_keys(*key_dfs: DataFrame) -> bool:
    """Check that the single-column DataFrames hold strings and that `hash_key` has no collisions across all of them."""
    if any(df.schema[0].dataType != StringType() for df in key_dfs):
        return False
    distinct_keys = union_by_name(df.toDF("value") for df in key_dfs).distinct()
    return (
        distinct_keys.groupBy(hash_key("value"))
        .count()
        .filter(F.col("count") > 1)
        .count()
        == 0
    )
