"""Row helpers that assume neither unique, non-null ids nor particular names for the caller's other columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a compact composite key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def filter_rows_by_key(docs: DataFrame, overrides: DataFrame) -> DataFrame:
    """For each `key` in `overrides`, keep one row of `docs` if `stays` is true and none otherwise.

    Rows with other keys pass through, and the non-text columns break ties. Only the overrides are joined, so the
    join shuffles no text as long as they are small enough for Spark to broadcast.
    """
    key_col = unused_column_name(docs, "key")
    row_number_col = unused_column_name(docs, "place")
    keyed = docs.withColumn(key_col, F.to_json(row_key()))
    overrides = materialize(
        overrides.select(F.to_json("key").alias(key_col), "stays"), "exceptions"
    )
    result_dfs = [keyed.join(overrides, key_col, "left_anti")]
    retained_keys = overrides.filter("stays")
    if not retained_keys.isEmpty():
        tiebreaker = F.to_json(
            F.struct(*(quoted(name) for name in docs.columns if name != "text"))
        )
        duplicates = clear_partitioning(keyed.join(retained_keys, key_col, "left_semi"))
        ranked = duplicates.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        result_dfs.append(
            ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
        )
    return union_by_name(result_dfs).drop(key_col)
