"""Exact column profiles, computed from value counts that are partially aggregated before the shuffle."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
)

from lapsewise.functions.text import quoted
from lapsewise.operators.binning import discretize_columns
from lapsewise.operators.frames import join_null_safe, with_sql_columns
from lapsewise.operators.ordering import value_at_rank, with_rank_spans
from lapsewise.sources.scratch import materialize

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_HAS_VALUE = "(whole IS NOT NULL OR text IS NOT NULL)"


def _encode_value_sql(field: StructField) -> str:
    """Return SQL encoding a value as `whole, text`: a bigint if lossless (dates as epoch days), otherwise a string."""
    name = quoted(field.name)
    if isinstance(field.dataType, DateType):
        return f"bigint(unix_date({name})), string(NULL)"
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        return f"bigint({name}), string(NULL)"
    return f"bigint(NULL), string({name})"


def _is_column_of_type(df: DataFrame, data_type: type) -> Column:
    column_indices = [
        index
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, data_type)
    ]
    return F.col("column_no").isin(column_indices)


def _lookup_by_index(values: Sequence[str], index_col: str) -> Column:
    return F.get(F.lit(list(values)), F.col(index_col))


def _value_counts(df: DataFrame) -> DataFrame:
    """Count `n_rows` per `column_no` and value in a single scan. Each value is stored in either `whole` or `text`."""
    stack_args = ", ".join(
        f"{index}, {_encode_value_sql(field)}" for index, field in enumerate(df.schema)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_no, whole, text)"
    )
    return stacked_df.groupBy("column_no", "whole", "text").agg(
        F.count("*").alias("n_rows")
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column: type, null and distinct counts, mean, sample standard deviation, range and quartiles.

    Dates are treated as days since 1970-01-01 and booleans as 0 or 1; strings get counts only. A quartile is the
    smallest value with at least that fraction of the non-null values at or below it.
    """
    fractional_value = F.when(
        _is_column_of_type(df, NumericType), F.col("text").try_cast("double")
    )
    counts = materialize(
        _value_counts(df).withColumn("value", F.coalesce("whole", fractional_value)),
        "value-counts",
    )
    basic_stats = counts.groupBy("column_no").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"sum(if({_HAS_VALUE}, 0, n_rows)) AS n_null"),
        F.expr(f"count_if({_HAS_VALUE}) AS n_distinct"),
        F.expr("sum(value * n_rows) / sum(nvl2(value, n_rows, NULL)) AS mean"),
    )
    distribution_stats = (
        with_rank_spans(
            counts.select("column_no", "value", "n_rows").filter("value IS NOT NULL"),
            ["column_no"],
        )
        .join(F.broadcast(basic_stats.select("column_no", "mean")), "column_no")
        .groupBy("column_no")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(n_rows * (value - mean) * (value - mean)), sum(n_rows) - 1)) AS std"
            ),
            F.expr("min(value) AS min"),
            *(
                value_at_rank(f"n_total * {quantile}").alias(name)
                for name, quantile in _QUARTILES.items()
            ),
            F.expr("max(value) AS max"),
        )
    )
    names, types = zip(*df.dtypes)
    return (
        df.sparkSession.range(len(names), numPartitions=1)
        .selectExpr("int(id) AS column_no")
        .withColumns(
            {
                "column_name": _lookup_by_index(names, "column_no"),
                "data_type": _lookup_by_index(types, "column_no"),
            }
        )
        .join(basic_stats, "column_no", "left")
        .join(distribution_stats, "column_no", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .drop("column_no")
    )


def most_frequent_values(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each column's `top_n` most frequent non-null values as strings, ranked by count and then lexicographically."""
    string_value = (
        F.when(
            _is_column_of_type(df, DateType),
            F.expr("string(date_from_unix_date(int(whole)))"),
        )
        .when(_is_column_of_type(df, BooleanType), F.expr("string(whole = 1)"))
        .otherwise(F.expr("coalesce(text, string(whole))"))
    )
    counts = _value_counts(df).filter(_HAS_VALUE).withColumn("value", string_value)
    rank = F.row_number().over(
        Window.partitionBy("column_no").orderBy(F.desc("n_rows"), "value")
    )
    # Filtering on the uncast row number lets Spark keep only each partition's top rows before the shuffle.
    top_values = counts.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    column_name = _lookup_by_index(df.columns, "column_no")
    return top_values.select(
        column_name.alias("column_name"), F.col("rank").cast("long"), "value", "n_rows"
    )


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uncorrected chi-square and Cramér's V for each pair of `columns`. Null is treated as a category.

    Chi-square is n * (sum(observed ** 2 / (n_a * n_b)) - 1). Empty cells of the contingency table contribute
    nothing to that sum, so only observed combinations are counted.
    """
    pair_cols = ["no_a", "no_b"]
    index_pairs = list(combinations(range(len(columns)), 2))
    pair_structs_sql = ", ".join(
        f"struct({a} AS no_a, {b} AS no_b)" for a, b in index_pairs
    )
    explode_pairs_sql = f"inline(array({pair_structs_sql}))"
    contingency_df = observed_df = materialize(
        df.groupBy(*columns)
        .agg(F.count("*").alias("_rows"))
        .selectExpr(
            f"array({', '.join(f'string({quoted(name)})' for name in columns)}) AS texts",
            "_rows",
        )
        .selectExpr("*", explode_pairs_sql)
        .groupBy(*pair_cols, F.expr("texts[no_a] AS a"), F.expr("texts[no_b] AS b"))
        .agg(F.sum("_rows").alias("observed")),
        "contingency",
    )
    for side in ("a", "b"):
        marginals = observed_df.groupBy(*pair_cols, side).agg(
            F.sum("observed").alias(f"n_{side}")
        )
        contingency_df = join_null_safe(contingency_df, marginals, [*pair_cols, side])

    pair_stats = contingency_df.groupBy(*pair_cols).agg(
        F.expr("count(DISTINCT struct(a)) AS n_categories_a"),
        F.expr("count(DISTINCT struct(b)) AS n_categories_b"),
        F.expr("sum(observed) AS n"),
        F.expr(
            "greatest(sum((observed / n_a) * (observed / n_b)) - 1, 0) AS phi_square"
        ),
    )
    association_exprs = {
        "chi_square": "n * phi_square",
        "cramers_v": "sqrt(try_divide(phi_square, least(n_categories_a, n_categories_b) - 1))",
    }
    return (
        df.sparkSession.range(1, numPartitions=1)
        .selectExpr(explode_pairs_sql)
        .withColumns(
            {
                "column_a": _lookup_by_index(columns, "no_a"),
                "column_b": _lookup_by_index(columns, "no_b"),
            }
        )
        .join(with_sql_columns(pair_stats, association_exprs), pair_cols, "left")
        .fillna(0, ["n_categories_a", "n_categories_b", "chi_square"])
        .drop(*pair_cols, "n", "phi_square")
    )


def compute_all_associations(df: DataFrame, **binning_options) -> DataFrame:
    """Run `compute_associations` on all columns of a stored table, of any type, after applying `discretize_columns`.

    Without binning, an ID or amount that is unique per row would appear perfectly associated with every other column.
    """
    return compute_associations(discretize_columns(df, **binning_options), df.columns)
