"""Tests for the shuffle volume and state size of streaming jobs relative to their input."""

import pytest

from lapsewise.incremental.listening import SessionFeatureStore
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.scratch import materialize
from lapsewise.streaming import monitors
from tests.support import assert_rows_equal, day, make_df, measuring

N_LOGS = 6_000


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [(str(user), f"{user}_0", day(0)) for user in range(20)]
    return materialize(
        make_df(spark, rows, "msno string, session_id string, session_start_date date")
    )


@pytest.fixture(scope="module")
def logs(spark):
    date_expr = (
        "bigint(date_format(DATE '2016-01-01' + int(id div 20), 'yyyyMMdd')) AS date"
    )
    count_exprs = (f"2L AS {name}" for name in PLAY_COUNTS)
    return materialize(
        spark.range(N_LOGS, numPartitions=2).selectExpr(
            "string(id % 20) AS msno", date_expr, *count_exprs
        )
    )


def test_session_features_shuffle_each_tagged_log_once(spark, sessions, logs, tmp_path):
    store = SessionFeatureStore(str(tmp_path), sessions)
    store.apply(0, logs.filter("date > 20160101"))
    with measuring(spark) as metrics:
        store.apply(1, logs.filter("date = 20160101"))
    assert metrics["shuffled"] < 1.2 * N_LOGS
    assert_rows_equal(
        store.read().select("n_logs", "num_unq_sum", "num_unq_3d"),
        [(300, 600, 2.0)] * 20,
    )


def test_daily_activity_keeps_one_state_row_per_user_and_month(spark, logs, tmp_path):
    job = monitors.activity_monitor(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    for batch_df in (logs.filter("date % 2 = 0"), logs):
        batch_df.write.parquet(input_dir, "append")
        query = job.start(input_dir)
        query.awaitTermination()
    expected = [(day(n), 20 if day(n).day % 2 else 40, 20) for n in range(300)]
    assert_rows_equal(job.result().select("date", "n_logs", "n_users"), expected)
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (
        state_metrics["numRowsTotal"] == 20 * 10
        and state_metrics["customMetrics"]["rocksdbTotalBytesWrittenByFlush"] > 0
    )
