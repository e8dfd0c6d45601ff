"""Tests for tables bucketed by user: contents, query plans and reopening."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewise.cli import main
from lapsewise.operators.history import attach_history, features
from lapsewise.operators.training import build_listening_history
from lapsewise.plans.user_tables import UserTables
from lapsewise.queries.inputs import load_materialized_sessions
from lapsewise.queries.inputs_sql import TAGGED_LOGS
from lapsewise.queries.sessions_sql import LISTENING_WITHIN_SESSIONS
from lapsewise.runtime import settings
from lapsewise.sources.bucketed import BucketedTable
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table
from tests.odd_tables import HOT_ACCOUNT
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    measuring,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("store") / "a user's store"


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return materialize(
        read_table(spark, odd_dir, "user_logs").repartition(4)
    ), load_materialized_sessions(spark, odd_dir)


@pytest.fixture(scope="module")
def tables(spark, inputs, folder):
    UserTables.store(*(df.limit(9) for df in inputs), str(folder), "odd_", n_buckets=3)
    with settings(spark, LARGE_SCALE_SETTINGS):
        return UserTables.store(*inputs, str(folder), "odd_", n_buckets=8)


def test_store_overwrites_existing_tables(spark, tables, inputs, odd_dir):
    assert_rows_equal(tables.logs.read(), inputs[0])
    assert_rows_equal(tables.sessions.read(), inputs[1])
    assert (
        spark.sql("SELECT count(*) FROM odd_user_logs").first()[0] == inputs[0].count()
    )
    assert_matches_sql(tables.session_listening(), LISTENING_WITHIN_SESSIONS, odd_dir)


def test_only_hot_keys_are_split_across_files(tables):
    files_per_user = Counter(
        user
        for user, _ in collect_tuples(
            tables.logs.read().select("msno", F.input_file_name()).distinct()
        )
    )
    assert files_per_user[HOT_ACCOUNT] == 4
    assert (
        tables.logs.split([HOT_ACCOUNT])
        .hot.select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert {
        n for user, n in files_per_user.items() if user not in tables.logs.hot_keys
    } == {1}


def test_join_by_user_shuffles_only_daily_aggregates_of_hot_keys(
    spark, tables, inputs, tmp_path, as_if_large
):
    with measuring(spark) as metrics:
        tables.session_listening().collect()
    hot_df = tables.logs.split().hot
    assert (
        0
        < metrics["shuffled"]
        <= 2 * hot_df.select("msno", "date", F.spark_partition_id()).distinct().count()
    )

    unskewed_tables = UserTables.store(
        materialize(inputs[0].limit(30)), inputs[1], str(tmp_path), n_buckets=8
    )
    plan = get_executed_plan(unskewed_tables.session_listening())
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2


def test_tagged_logs_and_features_match_unbucketed_tables(
    spark, tables, inputs, odd_dir
):
    assert_matches_sql(tables.tagged_logs(), TAGGED_LOGS, odd_dir)
    requests = read_table(spark, odd_dir, "feature_requests")
    join_kwargs = {"key": "user_key", "date": "as_of_date"}
    feature_specs = features(["num_unq"], ["sum", "ewm_mean"], half_life=3)
    expected_df = attach_history(
        requests,
        build_listening_history(inputs[0], "msno"),
        feature_specs,
        **join_kwargs,
    )
    assert_rows_equal(
        tables.with_listening(requests, feature_specs, **join_kwargs), expected_df
    )


def test_tagging_and_features_do_not_shuffle_bucketed_logs(
    spark, tmp_path, as_if_large
):
    count_exprs = (f"id % 7 AS {name}" for name in PLAY_COUNTS)
    logs = spark.range(20_000).selectExpr(
        "string(id % 100) AS msno", "20160101 + id % 29 AS date", *count_exprs
    )
    users = spark.range(100).selectExpr(
        "string(id) AS msno", "DATE '2016-01-20' AS session_start_date"
    )
    sessions = users.withColumn("session_id", F.col("msno"))
    user_tables = UserTables.store(
        materialize(logs), materialize(sessions), str(tmp_path), n_buckets=4
    )
    feature_specs = [
        *features(["num_unq"], ["mean", "std"]),
        *features(["num_unq"], ["max"], last_days=7),
    ]
    with measuring(spark) as metrics:
        assert len(collect_tuples(user_tables.tagged_logs())) == 20_000
        assert (
            len(
                collect_tuples(
                    user_tables.with_listening(
                        users, feature_specs, key="msno", date="session_start_date"
                    )
                )
            )
            == 100
        )
    assert metrics["read"] >= 40_000 and metrics["shuffled"] < 5_000


@pytest.mark.parametrize(
    "users", [["user7"], ["USER1", " user1", "stranger", None], [HOT_ACCOUNT, "🎵"], []]
)
def test_lookup_returns_only_requested_users(tables, users):
    assert_rows_equal(
        tables.session_listening(users),
        [row for row in collect_tuples(tables.session_listening()) if row[1] in users],
    )


def test_lookup_uses_bucket_pruning(tables):
    user = next(
        user for user in ("user7", "user8", "user9") if user not in tables.logs.hot_keys
    )
    plan = get_executed_plan(tables.session_listening([user]))
    assert (
        re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan)
        == ["1"] * plan.count("FileScan")
        == ["1", "1"]
    )


def test_tables_can_be_reopened_from_directory(
    spark, tables, folder, odd_dir, tmp_path, capsys
):
    for _ in range(2):
        reopened = UserTables.open(spark, str(folder), "again_")
    assert_matches_sql(reopened.session_listening(), LISTENING_WITHIN_SESSIONS, odd_dir)
    assert "Exchange" not in get_executed_plan(
        reopened.logs.read().groupBy("msno").count()
    )
    main(["lookup", str(folder), "user7"])
    assert set(re.findall(r"\|(\w+)_\d", capsys.readouterr().out)) == {"user7"}

    with pytest.raises(ValueError, match="another table"):
        BucketedTable.open(spark, "odd_sessions", tables.logs.path)
    with pytest.raises(FileNotFoundError):
        UserTables.open(spark, str(tmp_path))
