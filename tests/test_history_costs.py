"""For most keys, features shuffle the history once and match the results of the skew-tolerant plans."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import skew
from lapsewise.operators.history import (
    ByValue,
    Feature,
    History,
    Quantile,
    attach_history,
    backfill,
    features,
    pairs,
    rank_search,
)
from lapsewise.operators.history.sequences import longest_gap, longest_streak, max_drop
from lapsewise.runtime import settings
from lapsewise.sources.scratch import materialize
from tests.support import assert_rows_equal, day, make_df, measuring
from tests.test_running_statistics import LOGS, REQUESTS, SCHEMA

N_LOGS = 6_000


@pytest.fixture(scope="module")
def daily_logs(spark):
    columns = (
        "string(id % 20) AS owner",
        "DATE '2016-01-01' + int(id div 20) AS logged",
        "hash(id) AS x",
    )
    return History(
        materialize(spark.range(N_LOGS, numPartitions=2).selectExpr(*columns)),
        "owner",
        "logged",
    )


def test_backfill_shuffles_each_row_once(spark, daily_logs):
    with measuring(spark) as metrics:
        result_df = materialize(
            backfill(daily_logs, [Feature("x", "median"), longest_streak("logged")])
        )
    assert result_df.count() == N_LOGS
    assert metrics["shuffled"] < 1.1 * N_LOGS and metrics["written"] == N_LOGS


def test_backfill_matches_for_small_and_large_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(rank_search, "_ROWS_PER_BLOCK", 4)
    history = History(make_df(spark, LOGS, SCHEMA), "owner", "logged")
    feature_specs = [
        max_drop("x"),
        Feature("x", "median"),
        Feature("x", "sum"),
        Feature("tie", Quantile(0.1), alias="low"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        default_plan_df = materialize(backfill(history, feature_specs))
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", -1)
    large_key_plan_df = backfill(history, feature_specs)
    assert default_plan_df.dtypes == large_key_plan_df.dtypes
    assert_rows_equal(default_plan_df, large_key_plan_df)


def _assert_one_shuffle(spark, history, feature_specs):
    requests_df = make_df(
        spark,
        [(str(n), day(30 * m)) for n in range(20) for m in (3, 6, 9)],
        "key string, asked date",
    )
    with measuring(spark) as metrics:
        result_df = materialize(
            attach_history(requests_df, history, feature_specs, key="key", date="asked")
        )
    assert result_df.dropna().count() == 60
    assert metrics["shuffled"] + metrics["written"] < 1.2 * N_LOGS


def test_multiple_window_lengths_shuffle_each_row_once(spark, daily_logs):
    feature_specs = [
        Feature("x", operation, last_days=n)
        for n in (7, 30, 90)
        for operation in ("sum", "median", "n_unique")
    ]
    _assert_one_shuffle(
        spark,
        daily_logs,
        [*feature_specs, replace(longest_gap("logged"), last_days=90)],
    )


def test_features_match_for_hot_and_regular_keys_including_non_finite_values(
    spark, monkeypatch
):
    monkeypatch.setattr(rank_search, "_ROWS_PER_BLOCK", 4)
    edge_case_expr = "CASE tie % 9 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') WHEN 2 THEN 0D * x ELSE x % 3 END"
    history = History(
        make_df(spark, LOGS, SCHEMA).withColumn("odd", F.expr(edge_case_expr)),
        "owner",
        "logged",
    )
    requests_df = make_df(spark, REQUESTS, "key string, asked date")
    feature_specs = features(["odd"], ["median", "n_unique"], last_days=4) + features(
        ["x"], ["last", "var"], last_days=9
    )
    default_plan_df = materialize(
        attach_history(requests_df, history, feature_specs, key="key", date="asked")
    )

    monkeypatch.setattr(pairs, "_MOST_PROBES_PER_ROW", 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        hot_key_plan_df = attach_history(
            requests_df, history, feature_specs, key="key", date="asked"
        )
        assert default_plan_df.dtypes == hot_key_plan_df.dtypes
        assert_rows_equal(default_plan_df, hot_key_plan_df)


def test_windowed_mode_and_by_value_aggregates_shuffle_each_row_once(spark, daily_logs):
    max_frequency = Feature(
        "x", ByValue(lambda _, n_rows: F.max(n_rows)), alias="most_rows", last_days=180
    )
    _assert_one_shuffle(
        spark,
        daily_logs,
        [max_frequency, *features(["x"], ["mode", "median"], last_days=180)],
    )


def test_windowed_streak_std_and_sum_shuffle_each_row_once(spark, daily_logs):
    feature_specs = [longest_streak("logged"), *features(["x"], ["std", "sum"])]
    _assert_one_shuffle(
        spark, daily_logs, [replace(feature, last_days=90) for feature in feature_specs]
    )


def test_mixed_full_history_aggregates_shuffle_each_row_once(spark, daily_logs):
    _assert_one_shuffle(
        spark, daily_logs, [longest_gap("logged"), *features(["x"], ["mode", "sum"])]
    )
