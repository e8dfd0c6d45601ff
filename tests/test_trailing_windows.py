"""Test that trailing-window features match a Python reference and that cost does not grow with window size."""

import random
import statistics
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.history import (
    ByValue,
    Feature,
    History,
    Mergeable,
    Ordered,
    Quantile,
    attach_history,
    backfill,
    features,
    quantiles,
    segments,
)
from lapsewise.operators.history.sequences import max_drop
from lapsewise.sources.scratch import materialize
from tests.support import assert_rows_equal, day, make_df, measuring
from tests.test_running_statistics import LOGS, REQUESTS, SCHEMA


def _get_window_values(key, as_of, last_days):
    """Return the values in the trailing window in row order, including nulls."""
    window_rows = [
        row
        for row in LOGS
        if key
        and as_of
        and row[0] == key
        and row[1]
        and 0 < (as_of - row[1]).days <= last_days
    ]
    return [
        row[-1]
        for row in sorted(
            window_rows, key=lambda row: [(value is not None, value) for value in row]
        )
    ]


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _make_non_null_aggregator(agg_fn, at_least=1):
    return lambda values: (
        agg_fn(_drop_nulls(values)) if len(_drop_nulls(values)) >= at_least else None
    )


def _mode(known):
    return min(Counter(known).items(), key=lambda item: (-item[1], item[0]))[0]


def _assert_matches_reference(spark, reference_fns):
    """Assert that each feature matches its function in `reference_fns`, applied to a non-empty window's values."""

    def build_expected_row(key, as_of):
        windows = (
            _get_window_values(key, as_of, feature.last_days or 10**9)
            for feature in reference_fns
        )
        return (
            key,
            as_of,
            *(
                agg_fn(values) if values else None
                for agg_fn, values in zip(reference_fns.values(), windows)
            ),
        )

    history = History(make_df(spark, LOGS, SCHEMA).repartition(4), "owner", "logged")
    requests = make_df(spark, REQUESTS, "key string, asked date")
    result_df = attach_history(
        requests, history, list(reference_fns), key="key", date="asked"
    )
    assert_rows_equal(result_df, [build_expected_row(*request) for request in REQUESTS])


def test_basic_aggregates_over_multiple_windows_and_full_history(spark, as_if_large):
    agg_fns = {
        "sum": lambda values: sum(_drop_nulls(values)),
        "mean": _make_non_null_aggregator(statistics.fmean),
        "max": _make_non_null_aggregator(max),
        "len": len,
        "null_count": lambda values: values.count(None),
        "first": lambda values: values[0],
    }
    _assert_matches_reference(
        spark,
        {
            Feature("x", op, last_days=n): agg_fns[op]
            for n in (1, 3, 20, None)
            for op in agg_fns
        },
    )


def test_quantiles_and_distinct_counts_exclude_expired_values(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(quantiles, "_COUNTS_PER_PAGE", 16)
    agg_fns = {
        "median": _make_non_null_aggregator(lambda known: float(np.median(known))),
        "n_unique": lambda values: len(set(values)),
    }
    reference_fns = {
        Feature("x", op, last_days=n): agg_fns[op] for n in (2, 11) for op in agg_fns
    }
    reference_fns[Feature("x", Quantile(0.9), alias="high", last_days=4)] = (
        _make_non_null_aggregator(lambda x: float(np.quantile(x, 0.9)))
    )
    _assert_matches_reference(spark, reference_fns)


def test_modes_and_by_value_aggregates_exclude_expired_values(spark, as_if_large):
    distinct_count_agg = ByValue(lambda value, _: F.count(value))
    sum_agg = ByValue(lambda value, n_rows: F.sum(value * n_rows))
    reference_fns = {
        Feature("x", "mode", last_days=n): _make_non_null_aggregator(_mode)
        for n in (1, 4, 30, None)
    }
    reference_fns[
        Feature(F.expr("string(pmod(x, 3))"), "mode", alias="text", last_days=9)
    ] = _make_non_null_aggregator(lambda known: _mode([str(x % 3) for x in known]))
    reference_fns[Feature("x", distinct_count_agg, alias="n_values", last_days=1)] = (
        lambda values: len(set(_drop_nulls(values)))
    )
    reference_fns[Feature("x", sum_agg, alias="total", last_days=30)] = (
        _make_non_null_aggregator(sum)
    )
    reference_fns[Feature("x", "approx_n_unique", last_days=4)] = lambda values: len(
        set(values)
    )
    _assert_matches_reference(spark, reference_fns)


def test_other_aggregates_respect_window_bounds(spark):
    def reference_max_drop(known):
        return max(value - min(known[i:]) for i, value in enumerate(known))

    reference_fns = {
        Feature("x", "std", last_days=3): _make_non_null_aggregator(
            statistics.stdev, at_least=2
        ),
        Feature("x", "mode", last_days=10): _make_non_null_aggregator(_mode),
        replace(max_drop("x"), last_days=10): _make_non_null_aggregator(
            reference_max_drop
        ),
        Feature("x", F.sum_distinct, last_days=3): _make_non_null_aggregator(
            lambda known: sum(set(known))
        ),
    }
    _assert_matches_reference(spark, reference_fns)


def test_ordered_and_mergeable_aggregates_respect_window_bounds(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(segments, "_SUMMARIES_PER_RUN", 60)
    concat_agg = Ordered(lambda earlier, later: F.concat_ws(" ", earlier, later))
    reference_fns = {
        Feature(
            F.col("x").cast("string"), concat_agg, alias=f"all_{n}", last_days=n
        ): _make_non_null_aggregator(lambda known: " ".join(map(str, known)))
        for n in (1, 7)
    }
    extremes = F.expr("struct(x AS high, -x AS low)")
    range_agg = Mergeable(F.max, lambda maxima: maxima.high + maxima.low)
    reference_fns[Feature(extremes, range_agg, alias="range", last_days=7)] = (
        _make_non_null_aggregator(lambda known: max(known) - min(known))
    )
    _assert_matches_reference(spark, reference_fns)


def test_moments_and_ewm_mean_are_unaffected_by_expired_outlier(spark):
    values = [3, 2**60, None, 5, 5, 5, 5, 5, 8, 1, None, 40, 2, 7]
    history = History(
        make_df(spark, [("u", day(n), 0, x) for n, x in enumerate(values)], SCHEMA),
        "owner",
        "logged",
    )

    def build_expected_row(day_idx):
        days = [n for n in range(max(day_idx - 4, 0), day_idx) if values[n] is not None]
        window_values = [values[n] for n in days]
        m2, m3, m4 = (
            sum(
                (x - statistics.fmean(window_values)) ** power / len(window_values)
                for x in window_values
            )
            for power in (2, 3, 4)
        )
        ewm_mean = prev_day = None
        for n in days:
            decay = 0.5 ** (n - prev_day) if ewm_mean else 0
            ewm_mean = decay * (ewm_mean or 0.0) + (1 - decay) * values[n]
            prev_day = n
        variance = (
            float(statistics.variance(window_values))
            if len(window_values) > 1
            else None
        )
        skew_and_kurtosis = (m3 / m2**1.5, m4 / m2**2 - 3) if m2 else (None, None)
        return (
            "u",
            day(day_idx),
            variance,
            *skew_and_kurtosis,
            ewm_mean if prev_day == day_idx - 1 else None,
        )

    result_df = backfill(
        history,
        features(
            ["x"], ["var", "skew", "kurtosis", "ewm_mean"], half_life=1, last_days=4
        ),
    )
    assert_rows_equal(
        result_df, [build_expected_row(day_idx) for day_idx in range(len(values))]
    )


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_timestamp_window_includes_start_and_excludes_end(spark, time_type):
    noon = datetime(2016, 1, 5, 12)
    microsecond = timedelta(microseconds=1)
    start = noon - timedelta(days=2)
    logs = [
        (7, start - microsecond, 1_000),
        (7, start, 8),
        (7, start + timedelta(days=1), 16),
        (7, noon, 2_000),
    ]
    result_df = attach_history(
        make_df(
            spark,
            [(7, noon), (7, noon + timedelta(days=3))],
            f"key int, asked {time_type}",
        ),
        History(
            make_df(spark, logs, f"key int, logged {time_type}, x int"), "key", "logged"
        ),
        features(["x"], ["sum", "ewm_mean"], half_life=1, last_days=2),
        key="key",
        date="asked",
    )
    assert result_df.columns[2:] == ["x_sum_last_2d", "x_1d_last_2d"]
    assert_rows_equal(result_df.drop("key", "asked"), [(24, 12.0), (None, None)])


def test_rows_processed_do_not_scale_with_window_size_for_distinct_values(spark):
    values = random.Random(0).sample(range(10**6), 500)
    rows_processed = []
    history = History(
        make_df(spark, [("u", day(n), 0, x) for n, x in enumerate(values)], SCHEMA),
        "owner",
        "logged",
    )
    for last_days in (5, 200):
        with measuring(spark) as metrics:
            result_df = materialize(
                backfill(
                    history,
                    features(["x"], ["median", "n_unique", "min"], last_days=last_days),
                )
            )
        rows_processed.append(metrics.total())
        windows = {n: values[max(n - last_days, 0) : n] for n in range(1, 500)}
        expected = [
            ("u", day(n), float(statistics.median(window)), len(window), min(window))
            for n, window in windows.items()
        ]
        assert_rows_equal(result_df, [("u", day(0), None, None, None), *expected])
    assert 500 < rows_processed[1] < 1.1 * rows_processed[0]


def test_rows_processed_do_not_scale_with_window_size_for_ordered_aggregates(spark):
    values = random.Random(0).sample(range(10**6), 500)
    rows_processed = []
    history = History(
        make_df(spark, [("u", day(n), 0, x) for n, x in enumerate(values)], SCHEMA),
        "owner",
        "logged",
    )
    for last_days in (5, 200):
        with measuring(spark) as metrics:
            result_df = materialize(
                backfill(history, [replace(max_drop("x"), last_days=last_days)])
            )
        rows_processed.append(metrics.total())
        windows = {n: values[max(n - last_days, 0) : n] for n in range(1, 500)}
        expected = [
            ("u", day(n), int(max(np.maximum.accumulate(window) - window)))
            for n, window in windows.items()
        ]
        assert_rows_equal(result_df, [("u", day(0), None), *expected])
    assert 500 < rows_processed[1] < 1.3 * rows_processed[0]


@pytest.mark.parametrize("last_days", [0, -7, 1.5, "7d"])
def test_last_days_must_be_positive_integer(last_days):
    with pytest.raises(ValueError, match="whole number of days"):
        Feature("x", "sum", last_days=last_days)
