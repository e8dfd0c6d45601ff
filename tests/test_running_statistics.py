"""History quantiles and order-dependent aggregates match a Python reference, at a cost linear in the row count."""

import math
import random
import statistics
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.history import (
    Feature,
    History,
    Mergeable,
    Ordered,
    Quantile,
    attach_history,
    quantiles,
    rank_search,
    segments,
)
from lapsewise.operators.history.sequences import longest_gap, longest_streak, max_drop
from lapsewise.runtime import settings
from tests.support import assert_rows_equal, day, make_df

SCHEMA = "owner string, logged date, tie int, x long"
QUANTILES = (0, 0.1, 0.75, 1)


def _generate_logs():
    rng = random.Random(5)

    def make_log(key, day_offset):
        return (
            key,
            day(day_offset),
            rng.randrange(50),
            rng.choice([None, 7, *rng.sample(range(-999, 999), 5)]),
        )

    logs = [
        make_log("hot", rng.choice([0, 0, 0, 1, 2, 9, 10, 11, 12, 30]))
        for _ in range(400)
    ]
    logs += [
        make_log(rng.choice([*"abcdef", None]), rng.randrange(40)) for _ in range(200)
    ]
    return [
        *logs,
        *logs[:30],
        ("silent", day(0), None, None),
        ("once", day(3), 0, 5),
        ("a", None, 1, 1),
    ]


LOGS = _generate_logs()
REQUESTS = [
    (key, as_of)
    for key in ["hot", *"abcde", "silent", "once", "stranger", None]
    for as_of in [
        None,
        date.max,
        *map(day, (-5, 0, 1, 3, 4, 5, 5, 6, 10, 12, 13, 25, 39)),
    ]
]


def _history(key, before, logs=LOGS):
    key_logs = [
        row
        for row in logs
        if key and before and row[0] == key and row[1] and row[1] < before
    ]
    key_logs.sort(key=lambda row: [(value is not None, value) for value in row])
    return sorted({row[1].toordinal() for row in key_logs}), [
        row[-1] for row in key_logs if row[-1] is not None
    ]


def _reference_sequence_stats(days, values):
    streaks = groupby(day - i for i, day in enumerate(days))
    return (
        max((later - earlier for earlier, later in pairwise(days)), default=None),
        max((len(list(streak)) for _, streak in streaks), default=None),
        max((value - min(values[i:]) for i, value in enumerate(values)), default=None),
    )


def _attach_features(spark, feature_specs):
    history = History(make_df(spark, LOGS, SCHEMA).repartition(4), "owner", "logged")
    return attach_history(
        make_df(spark, REQUESTS, "key string, asked date"),
        history,
        feature_specs,
        key="key",
        date="asked",
    )


@pytest.mark.parametrize(
    ("children", "page"),
    [(16, 4096), (4, 4)],
    ids=["one page", "a deep tree beside lone pages"],
)
def test_quantiles_match_numpy_reference(
    spark, as_if_large, monkeypatch, children, page
):
    monkeypatch.setattr(quantiles, "_CHILDREN", children)
    monkeypatch.setattr(quantiles, "_COUNTS_PER_PAGE", page)
    feature_specs = [
        Feature("x", Quantile(q), alias=f"q{i}") for i, q in enumerate(QUANTILES)
    ]
    feature_specs += [
        Feature("x", "median"),
        Feature(F.when(F.col("x") > 500, -F.col("x")), "median", alias="other"),
    ]

    def compute_expected_row(key, as_of):
        _, values = _history(key, as_of)
        quantile_inputs = [
            *((values, q) for q in (*QUANTILES, 0.5)),
            ([-x for x in values if x > 500], 0.5),
        ]
        return (
            key,
            as_of,
            *(
                float(np.quantile(sample, q)) if sample else None
                for sample, q in quantile_inputs
            ),
        )

    assert_rows_equal(
        _attach_features(spark, feature_specs),
        [compute_expected_row(*request) for request in REQUESTS],
    )


def test_page_search_handles_multiple_blocks_and_non_finite_values(spark, monkeypatch):
    monkeypatch.setattr(rank_search, "_ROWS_PER_BLOCK", 4)
    rng, inf = random.Random(3), math.inf
    series = {
        key: [rng.choice([1.5, rng.random()]) for _ in range(rng.randrange(1, 30))]
        for key in "abcdefghij"
    }
    series |= {
        "odd": [inf, inf, -inf, -inf, 0.0, -0.0, math.nan, 2.0, *[math.nan] * 7],
        "silent": [None] * 9,
    }

    def median(values):
        non_null = sorted(
            (x for x in values if x is not None), key=lambda x: (math.isnan(x), x)
        )
        return (
            (non_null[(len(non_null) - 1) // 2] + non_null[len(non_null) // 2]) / 2
            if non_null
            else None
        )

    logs = [
        (key, day(n), x) for key, values in series.items() for n, x in enumerate(values)
    ]
    requests = [(key, n) for key in series for n in range(-9, 40)]
    history = History(
        make_df(spark, logs, "owner string, logged date, x double"), "owner", "logged"
    )
    requests_df = make_df(
        spark, [(key, day(n)) for key, n in requests], "key string, asked date"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result_df = attach_history(
            requests_df, history, [Feature("x", "median")], key="key", date="asked"
        )
        assert_rows_equal(
            result_df,
            [(key, day(n), median(series[key][: max(n, 0)])) for key, n in requests],
        )


@pytest.mark.parametrize(
    "run_length", [512, 5], ids=["short periods", "crowded periods"]
)
def test_ordered_aggregates_process_every_row_in_order(
    spark, as_if_large, monkeypatch, run_length
):
    monkeypatch.setattr(segments, "_SUMMARIES_PER_RUN", run_length)
    concat_feature = Feature(
        F.col("x").cast("string"),
        Ordered(lambda a, b: F.concat_ws(" ", a, b)),
        alias="all",
    )

    def compute_expected_row(key, as_of):
        days, values = _history(key, as_of)
        return (
            key,
            as_of,
            *_reference_sequence_stats(days, values),
            " ".join(map(str, values)) or None,
        )

    with patch.object(segments, "_folded", wraps=segments._folded) as fold_spy:
        result_df = _attach_features(
            spark,
            [
                longest_gap("logged"),
                longest_streak("logged"),
                max_drop("x"),
                concat_feature,
            ],
        )
    assert_rows_equal(
        result_df, [compute_expected_row(*request) for request in REQUESTS]
    )
    for df, _, *run_columns in (call.args for call in fold_spy.call_args_list):
        assert (
            df.groupBy("_key", "_day", *run_columns)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= run_length
        )


def test_ewm_mean_over_timestamps_matches_recurrence_with_bounded_run_length(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(segments, "_SUMMARIES_PER_RUN", 7)
    rng = random.Random(2)
    start = datetime(2016, 1, 1)
    timestamps = [start + timedelta(minutes=rng.randrange(3_000)) for _ in range(500)]
    logs = [
        (rng.choice("hhhhab"), ts, n, rng.choice([None, 3, 40, 2**40]))
        for n, ts in enumerate(timestamps)
    ]
    logs += [
        ("h", timestamps[0], -1, 9),
        ("h", start + timedelta(days=9_000), 0, 5),
        ("silent", start, 0, None),
    ]
    requests = [
        (key, start + timedelta(hours=n))
        for key in ["h", "a", "b", "silent"]
        for n in (0, 1, 20, 49, 10**6)
    ]

    def compute_expected_row(key, as_of):
        mean = prev_ts = x = None
        for _, ts, _, x in sorted(
            row for row in logs if row[0] == key and row[1] < as_of
        ):
            if x is not None:
                decay = 0.5 ** ((ts - prev_ts) / timedelta(hours=2)) if prev_ts else 0
                mean = decay * (mean or 0.0) + (1 - decay) * x
                prev_ts = ts
        return key, as_of, None if x is None else mean

    history = History(
        make_df(spark, logs, "owner string, logged timestamp_ntz, tie int, x long"),
        "owner",
        "logged",
    )
    requests_df = make_df(spark, requests, "key string, asked timestamp_ntz")
    with patch.object(segments, "_folded", wraps=segments._folded) as fold_spy:
        result_df = attach_history(
            requests_df,
            history,
            [Feature("x", "ewm_mean", "2h")],
            key="key",
            date="asked",
        )
    assert_rows_equal(
        result_df, [compute_expected_row(*request) for request in requests]
    )
    assert fold_spy.call_count > 2
    for df, _, *run_columns in (call.args for call in fold_spy.call_args_list):
        assert (
            df.groupBy("_key", "_day", *run_columns)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 7
        )


@pytest.mark.parametrize("companion", ["ewm_mean", "approx_n_unique"])
def test_mergeable_aggregate_is_unchanged_when_sharing_a_pass_with_another_feature(
    spark, as_if_large, companion
):
    mean = Mergeable(F.sum, lambda totals: F.try_divide(totals.x, totals.n))
    feature_specs = [
        Feature(F.expr("struct(x, int(x IS NOT NULL) AS n)"), mean, alias="mean"),
        Feature("x", companion, 3),
    ]

    def compute_expected_row(key, as_of):
        _, values = _history(key, as_of)
        return key, as_of, statistics.fmean(values) if values else None

    assert_rows_equal(
        _attach_features(spark, feature_specs).select("key", "asked", "mean"),
        [compute_expected_row(*request) for request in REQUESTS],
    )


@pytest.mark.parametrize("share", [-0.1, 50, float("nan")])
def test_quantile_rejects_values_outside_unit_interval(share):
    with pytest.raises(ValueError, match="share"):
        Quantile(share)
