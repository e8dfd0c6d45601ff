"""Join skew tests: no single task receives all rows of a hot account, regardless of how well they compress."""

import uuid
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from lapsewise.functions.dates import to_date_int
from lapsewise.queries import features, features_sql, observations, observations_sql
from lapsewise.runtime import settings
from lapsewise.sources.scratch import materialize
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    day,
    collect_tuples,
    write_tables,
)

N_HOT_LOGS = 6_000


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    users = ["shared"] * N_HOT_LOGS + ["a", "b", None] * 20
    tables = {
        "user_logs": [
            (user, to_date_int(day(n % 97)), 1, 0, n % 2, 0, n % 5, n % 7)
            for n, user in enumerate(users)
        ],
        "feature_requests": [
            (n, user, day(30 * n), "")
            for n, user in enumerate(["a", "shared", None, "b", "shared"])
        ],
        "user_transactions": [
            (user, 1, 90, 99, 99, 1, 20160101, 20160401, 0) for user in ("shared", "a")
        ],
        "late_transactions": [("shared", 1, 30, 99, 99, 1, 20151220, 20160120, 0, 1)],
        "churn_labels": [("shared", 0), ("shared", 1), ("a", 0), (None, 1)],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def _run_with_skew_check(spark, query, data_dir, spark_conf=LARGE_SCALE_SETTINGS):
    """Run a query and return its result, asserting that each task reads fewer than N_HOT_LOGS / 2 shuffle records."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with settings(spark, spark_conf | {"spark.sql.shuffle.partitions": "8"}):
            result_df = materialize(query(spark, data_dir))
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, records_per_task = sc._jsc.sc(), []
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        with suppress(Py4JJavaError):
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1_000)
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            records_per_task += [
                metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
            ]
    assert 0 < max(records_per_task) < N_HOT_LOGS / 2
    return result_df


def test_first_and_last_logs(spark, hot_dir):
    result_df = _run_with_skew_check(spark, features.history_first_last, hot_dir)
    assert_matches_sql(result_df, features_sql.FIRST_AND_LAST_LOGS, hot_dir)


def test_counts_and_extremes(spark, hot_dir):
    result_df = _run_with_skew_check(spark, features.history_counts_extremes, hot_dir)
    assert_matches_sql(result_df, features_sql.COUNTS_AND_EXTREMES, hot_dir)


def test_moments(spark, hot_dir):
    result_df = _run_with_skew_check(spark, features.history_moments, hot_dir)
    assert_matches_sql(result_df, features_sql.MOMENTS, hot_dir)


def test_exploded_histories(spark, hot_dir):
    result_df = _run_with_skew_check(spark, features.history_list_explode, hot_dir)
    assert_matches_sql(result_df, features_sql.EXPLODED_HISTORIES, hot_dir)


def test_cohort_semi_join(spark, hot_dir):
    result_df = _run_with_skew_check(spark, observations.cohort_semi_join, hot_dir)
    assert_matches_sql(result_df, observations_sql.LOGS_OF_LABELLED_USERS, hot_dir)


def test_approx_distinct_counts(spark, hot_dir):
    result_df = _run_with_skew_check(spark, features.history_approx_distinct, hot_dir)
    assert collect_tuples(result_df.filter("request_id = 4")) == [
        (4, N_HOT_LOGS, 97, 7)
    ]


def test_aqe_does_not_coalesce_highly_compressible_partitions(spark, hot_dir):
    coalesce_conf = LARGE_SCALE_SETTINGS | {
        "spark.sql.adaptive.coalescePartitions.enabled": "true"
    }
    result_df = _run_with_skew_check(
        spark, features.history_approx_distinct, hot_dir, coalesce_conf
    )
    assert collect_tuples(result_df.filter("request_id = 4")) == [
        (4, N_HOT_LOGS, 97, 7)
    ]
