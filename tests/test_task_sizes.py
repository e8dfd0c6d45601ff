"""Test that history sort parallelism scales with row count, regardless of `spark.sql.shuffle.partitions`."""

import pytest

from lapsewise.functions.dates import to_date_int
from lapsewise.operators import skew
from lapsewise.operators.history.periods import assign_probe_periods
from lapsewise.operators.history.spec import DAY, KEY
from lapsewise.operators.training import build_listening_history
from lapsewise.queries import features, features_sql
from lapsewise.runtime import settings
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    day,
    measure_max_task_shuffle_rows,
    write_tables,
)

N_LOGS = 8_000
LOW_PARALLELISM_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    tables = {
        "user_logs": [
            (f"u{n % 100}", to_date_int(day(n // 100)), 1, 0, n % 2, 0, n % 9, n % 7)
            for n in range(N_LOGS)
        ],
        "feature_requests": [(n, f"u{n}", day(n), "") for n in range(100)],
    }
    return write_tables(tmp_path_factory.mktemp("even"), tables)


def _assert_small_tasks(spark, monkeypatch, query, sql, data_dir):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", N_LOGS // 16)
    with settings(spark, LOW_PARALLELISM_SETTINGS):
        result_df, max_task_rows = measure_max_task_shuffle_rows(
            spark, lambda: materialize(query(spark, data_dir))
        )
    assert 0 < max_task_rows < N_LOGS / 5
    assert_matches_sql(result_df, sql, data_dir)


def test_counts_and_extremes_have_bounded_task_size(spark, monkeypatch, even_dir):
    query = features.history_counts_extremes
    sql = features_sql.COUNTS_AND_EXTREMES
    _assert_small_tasks(spark, monkeypatch, query, sql, even_dir)


def test_moments_have_bounded_task_size(spark, monkeypatch, even_dir):
    _assert_small_tasks(
        spark, monkeypatch, features.history_moments, features_sql.MOMENTS, even_dir
    )


def test_custom_aggregates_have_bounded_task_size(spark, monkeypatch, even_dir):
    _assert_small_tasks(
        spark,
        monkeypatch,
        features.history_custom_aggregate,
        features_sql.LISTENING_HABITS,
        even_dir,
    )


def test_moments_keep_parallelism_with_broadcast_joins_enabled(
    spark, monkeypatch, even_dir
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", N_LOGS // 16)
    history = build_listening_history(read_table(spark, even_dir, "user_logs"), "msno")
    probes = read_table(spark, even_dir, "feature_requests").selectExpr(
        f"user_key AS {KEY}", f"as_of_date AS {DAY}"
    )
    key_partitions_df = (
        assign_probe_periods(history, probes)
        .selectExpr(KEY, "spark_partition_id() AS task")
        .distinct()
    )
    assert (
        max(n_keys for _, n_keys in key_partitions_df.groupBy("task").count().collect())
        < 100 / 5
    )
