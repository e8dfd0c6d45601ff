"""Discretize every column into a few categories, so that amounts, dates and IDs can be compared with categorical data."""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lapsewise.functions.text import quoted
from lapsewise.sources.scratch import materialize

MAX_CATEGORIES = 10
MIN_VALUES_TO_BIN = 30

# After unpivoting, each value is stored in the column for its type and the other two columns are null.
_VALUE_COLUMN_BY_TYPE = {"bigint": "whole", "double": "fraction", "string": "text"}


def _normalize_type_sql(field: StructField) -> str:
    """Return SQL that casts a column to a type in `_VALUE_COLUMN_BY_TYPE`, preserving numeric and temporal order."""
    name = quoted(field.name)
    if isinstance(field.dataType, DateType):
        return f"bigint(unix_date({name}))"
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return f"unix_micros(timestamp({name}))"
    if isinstance(field.dataType, IntegralType):
        return f"bigint({name})"
    if isinstance(field.dataType, NumericType):
        return f"if(abs(double({name})) < double('inf'), double({name}) + 0, NULL)"
    return f"string({name})"


def discretize_columns(
    table: DataFrame,
    max_categories: int = MAX_CATEGORIES,
    min_values_to_bin: int = MIN_VALUES_TO_BIN,
) -> DataFrame:
    """Replace each value of a materialized table with its category index, which is less than `max_categories`.

    Numeric, date and timestamp columns with at least `min_values_to_bin` distinct values are split into equal-width
    bins, with the last category reserved for nulls and non-finite numbers. In all other columns, the most frequent
    values (including null) each get their own category and the rest share the last one. Frequency ties are broken by
    ascending value, nulls first.
    """
    if max_categories < 2 or min_values_to_bin < 2:
        raise ValueError("max_categories and min_values_to_bin must be at least 2")
    normalized = table.selectExpr(
        *(
            f"{_normalize_type_sql(field)} AS _{index}"
            for index, field in enumerate(table.schema)
        )
    )
    stack_args = (
        f"{index}, "
        + ", ".join(
            name if dtype == value_type else f"{value_type}(NULL)"
            for value_type in _VALUE_COLUMN_BY_TYPE
        )
        for index, (name, dtype) in enumerate(normalized.dtypes)
    )
    value_cols = list(_VALUE_COLUMN_BY_TYPE.values())
    last_category = max_categories - 1
    stacked = normalized.selectExpr(
        f"stack({len(normalized.columns)}, {', '.join(stack_args)})"
    ).toDF("number", *value_cols)
    counts = materialize(stacked.groupBy("number", *value_cols).count(), "value-counts")

    numeric = counts.filter("whole IS NOT NULL OR fraction IS NOT NULL").groupBy(
        "number"
    )
    ranges = numeric.agg(
        F.count("*").alias("n_values"),
        *(F.array(F.min(c), F.max(c)).alias(c) for c in value_cols[:2]),
    )
    bounds = {
        row.number: row
        for row in ranges.filter(F.col("n_values") >= min_values_to_bin).collect()
    }
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("count"), *value_cols)
    )
    top_values = defaultdict(list)
    for row in sorted(
        counts.select(rank.alias("rank"), "*")
        .filter(F.col("rank") <= last_category)
        .collect()
    ):
        top_values[row.number].append(row)

    def encode_column(index: int, name: str, dtype: str) -> Column:
        if index in bounds:
            conditions = [
                F.col(name) < edge
                for edge in _compute_bin_edges(
                    *bounds[index][_VALUE_COLUMN_BY_TYPE[dtype]], last_category
                )
            ]
            conditions.append(F.col(name).isNotNull())
        else:
            conditions = [
                F.col(name).eqNullSafe(row[_VALUE_COLUMN_BY_TYPE[dtype]])
                for row in top_values[index]
            ]
        return F.coalesce(
            *(
                F.when(condition, category)
                for category, condition in enumerate(conditions)
            ),
            F.lit(last_category),
        )

    return normalized.select(
        *(
            encode_column(index, *column)
            for index, column in enumerate(normalized.dtypes)
        )
    ).toDF(*table.columns)


def _compute_bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return the inclusive lower edge of every bin but the first. Exact fractions prevent misbinning due to rounding."""
    exact_edges = [
        Fraction(low) + (Fraction(high) - Fraction(low)) * i / n_bins
        for i in range(1, n_bins)
    ]
    if isinstance(low, int):
        return list(map(math.ceil, exact_edges))
    return [
        float(edge) if float(edge) >= edge else math.nextafter(float(edge), math.inf)
        for edge in exact_edges
    ]
