"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but for SQL expressions. Parsing takes one JVM call, versus a dozen per `Column` operator."""
    expressions = {name: quoted(name) for name in df.columns} | dict(columns)
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def explode_literals(values: Iterable, data_type: str) -> Column:
    """Return a generator expression that emits one row per literal in `values`."""
    return F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so Spark knows its size and needs no Python worker."""
    records = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from `left`."""
    if not on:
        raise ValueError("a join needs at least one key column")
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())
