"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from lapsewise.operators.asof import tag_logs
from lapsewise.operators.cohorts import look_up, restrict_to
from lapsewise.operators.history import Feature, History, attach_history
from lapsewise.queries import features, observations, profiles, reports
from lapsewise.queries.inputs import load_sessions
from lapsewise.runtime import settings
from lapsewise.sources.scratch import materialize
from tests.support import get_executed_plan


def _parse_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_grid_prunes_columns_and_pushes_down_expiry_filter(
    spark, sample_dir, whole_plans
):
    plan = get_executed_plan(observations.observe_grid(spark, sample_dir))
    assert _parse_scanned_columns(plan) == [
        {"msno", "transaction_date", "membership_expire_date"}
    ]
    assert "GreaterThan(membership_expire_date,20150101)" in plan


def test_sessions_use_one_scan_and_two_shuffles(spark, sample_dir):
    plan = get_executed_plan(load_sessions(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_threshold_sweep_scans_once(spark, sample_dir):
    assert (
        get_executed_plan(reports.churn_threshold_sweep(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_history_features_prune_unused_columns(spark, sample_dir, whole_plans):
    plan = get_executed_plan(features.history_counts_extremes(spark, sample_dir))
    assert {"msno", "date", "num_100", "num_unq"} in _parse_scanned_columns(plan)


def test_lookup_pushes_down_few_keys_and_semi_joins_many(spark, whole_plans):
    df = materialize(spark.range(100))
    few_keys_df, many_keys_df = (
        look_up(df, spark.range(20 - n_keys, 20), "id") for n_keys in (20, 2_000)
    )
    assert "In(id" in get_executed_plan(
        few_keys_df
    ) and "LeftSemi" in get_executed_plan(many_keys_df)
    assert few_keys_df.count() == many_keys_df.count() == 20


def test_frequent_values_apply_partial_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(profiles.frequent_values(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        features.temporal_agg_join,
        features.history_list_explode,
        reports.overlapping_sessions,
        reports.cohort_retention,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(
    spark, odd_dir, as_if_large, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        tag_logs,
        restrict_to,
        lambda logs_df, sessions_df: attach_history(
            sessions_df,
            History(logs_df, "msno", "date"),
            [Feature("id", "sum")],
            key="msno",
            date="session_start_date",
        ),
    ],
    ids=["as-of join", "semi join", "running totals"],
)
def test_aqe_skew_join_applies_to_hot_account(spark, job):
    logs_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, '0', string(id % 499)) AS msno",
        "20160101 + id % 28 AS date",
    )
    sessions_df = spark.range(499).selectExpr(
        "string(id) AS msno",
        "string(id) AS session_id",
        "DATE '2016-01-20' + int(id % 2) AS session_start_date",
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_threshold_conf):
        assert "skew=true" in get_executed_plan(job(logs_df, sessions_df))
