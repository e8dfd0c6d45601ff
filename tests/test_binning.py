"""Test discretization of columns of any type, and association measures between the discretized columns."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from lapsewise.operators.binning import discretize_columns
from lapsewise.operators.profiling import compute_all_associations, compute_associations
from lapsewise.sources.scratch import materialize
from tests.support import assert_rows_equal, day, make_df, collect_tuples


def _binned(numbers):
    finite_values = [
        Fraction(number)
        for number in numbers
        if number is not None and math.isfinite(number)
    ]
    min_value = min(finite_values)
    value_range = max(finite_values) - min(finite_values)
    return [
        (
            min(9 * (Fraction(number) - min_value) // value_range, 8)
            if number in finite_values
            else 9
        )
        for number in numbers
    ]


def _pooled(values):
    counts = Counter(values)
    ranked_values = sorted(
        counts, key=lambda value: (-counts[value], value is not None, value)
    )
    return [min(ranked_values.index(value), 9) for value in values]


def test_discretizes_each_type_into_exact_bins_or_top_k_categories(spark, as_if_large):
    rng = random.Random(0)
    steps = [*range(91), None, None, 45, 45, 45]
    boundary_values = [
        -(2**63) + (2**64 - 1) * n // 9 + offset
        for n in range(1, 9)
        for offset in (-1, 0, 1, 2)
    ]
    large_ints = [*boundary_values, -(2**63), 2**63 - 1, *[None] * 62]
    tenths = [n / 10 for n in range(91)] + [
        None,
        math.nan,
        math.inf,
        -0.0,
        1.0 - 2**-53,
    ]
    low_cardinality_ints = [n % 29 - 3 for n in range(96)]
    strings = rng.choices([None, "", *"aAbcdeéｚ🎵", " a"], k=96)
    flags = rng.choices([None, True, False], k=96)

    def map_steps(convert):
        return [None if step is None else convert(step) for step in steps]

    columns = {
        "huge long": (large_ints, _binned(large_ints)),
        "`a.b` double": (tenths, _binned(tenths)),
        "price decimal(9, 2)": (map_steps(lambda n: Decimal(n) / 4), _binned(steps)),
        "day date": (map_steps(day), _binned(steps)),
        "time timestamp": (
            map_steps(lambda n: datetime(2016, 1, 1) + timedelta(seconds=n)),
            _binned(steps),
        ),
        "number int": (low_cardinality_ints, _pooled(low_cardinality_ints)),
        "text string": (strings, _pooled(strings)),
        "count boolean": (flags, _pooled(flags)),
    }
    input_rows, expected_rows = (
        list(zip(*column_values)) for column_values in zip(*columns.values())
    )
    assert_rows_equal(
        discretize_columns(make_df(spark, input_rows, ", ".join(columns))),
        expected_rows,
    )


def test_discretization_removes_spurious_associations_with_id_column(spark):
    df = spark.range(2_000).selectExpr(
        "md5(string(id)) AS user", "id * 1.5D AS amount", "id >= 1111 AS large"
    )
    df = materialize(df)
    assert {
        round(row[-1], 9)
        for row in collect_tuples(compute_associations(df, df.columns))
    } == {1}
    strengths = {
        (a, b): strength
        for a, b, *_, strength in collect_tuples(compute_all_associations(df))
    }
    assert (
        strengths["amount", "large"] > 0.99
        and max(strengths["user", name] for name in ("amount", "large")) < 0.1
    )
