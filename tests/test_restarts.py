"""Crash recovery tests for persisted tables, streaming jobs and multi-stage runs."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lapsewise.incremental.listening import SessionFeatureStore
from lapsewise.operators.cleaning import InvalidDateError
from lapsewise.plans.study import Study, UnfinishedTableError
from lapsewise.queries import inputs_sql, streams_sql
from lapsewise.queries.inputs import load_materialized_sessions
from lapsewise.rules import StudyRules
from lapsewise.sources import batched, layouts
from lapsewise.sources.batched import AppendTable, MergeTable
from lapsewise.sources.files import Location
from lapsewise.sources.tables import read_table
from lapsewise.streaming import monitors
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_tuples,
    write_tables,
)


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(marker: str, recorded: bool = False, raises=SimulatedCrash):
    """Crash a job that has written its data, at the commit file whose path contains `marker`.

    The crash happens just before that file is written, or just after if `recorded` is true.
    """
    original_write_json = Location.write_json

    def write_or_crash(location, value):
        if recorded or marker not in location.path:
            original_write_json(location, value)
        if marker in location.path:
            raise SimulatedCrash

    with patch.object(Location, "write_json", write_or_crash), pytest.raises(raises):
        yield


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"], min_buckets=3)
    expected = dict.fromkeys([*range(8), None], "old")
    table.upsert(
        "first",
        make_df(spark, list(expected.items()), "key int, value string"),
        ["key"],
    )
    table.compact()
    for batch_id, key in enumerate(expected):
        files_before = set(table.read().inputFiles())
        expected[key] = "new"
        table.upsert(
            batch_id, make_df(spark, [(key, "new")], "key int, value string"), ["key"]
        )
        assert files_before < set(table.read().inputFiles())
        table.compact()
        assert_rows_equal(table.read(), list(expected.items()))
        assert len(files_before - set(table.read().inputFiles())) == 1

    unused_file_names = {Path(file).name for file in table.unused_files()}
    assert len(unused_file_names) >= len(expected)
    assert unused_file_names.isdisjoint(
        Path(file).name for file in table.read().inputFiles()
    )
    assert_rows_equal(
        table.read(after_batch="first").select("value").distinct(), [("old",)]
    )
    table.merge("last", delete=table.read().select("key"), insert=table.read().limit(0))
    assert table.read().count() == 0


def test_changes_merge_on_read_and_bucket_count_scales_with_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batched, "_MAX_ROWS_PER_BUCKET", 30)
    table, expected = MergeTable(spark, str(tmp_path), ["id"]), {}
    for batch_id, ids in enumerate([range(100), [1], [2, 100], [1, 3], [3], [4], [1]]):
        deletes_df = make_df(spark, [(key,) for key in (*ids, 50 + batch_id)], "id int")
        table.merge(
            batch_id,
            delete=deletes_df,
            insert=make_df(
                spark, [(key, batch_id) for key in ids], "id int, batch int"
            ),
        )
        expected = {
            key: value for key, value in expected.items() if key != 50 + batch_id
        } | dict.fromkeys(ids, batch_id)
        assert_rows_equal(table.read(), list(expected.items()))
    assert (
        table.batches() == list("0123456")
        and len(list(tmp_path.glob("commits/*upkeep*.json"))) == 0
    )
    table.compact()
    assert len(table.read().inputFiles()) == 4


def test_skewed_bucket_is_sorted_across_partitions_and_written_to_one_file(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(batched, "_MAX_ROWS_PER_BUCKET", 100)
    rows = [
        ("shared" if n % 3 == 0 else f"user {n % 70}", n * 37 % 901) for n in range(900)
    ]
    table = MergeTable(spark, str(tmp_path), ["key"], sort_by=["value"])
    table.merge(
        "all", delete=None, insert=make_df(spark, rows, "key string, value int")
    )
    with patch.object(
        layouts, "checkpoint", wraps=layouts.checkpoint
    ) as checkpoint_spy:
        table.compact()
    partition_sizes_df = (
        checkpoint_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    assert checkpoint_spy.call_count == 1 and partition_sizes_df.count() > 1
    assert_rows_equal(table.read(), rows)
    rows_per_file = [
        collect_tuples(pq.read_table(file)) for file in table.read().inputFiles()
    ]
    assert all(file_rows == sorted(file_rows) for file_rows in rows_per_file)
    assert sum(
        len({key for key, _ in file_rows}) for file_rows in rows_per_file
    ) == len({key for key, _ in rows})


def test_repeated_upserts_do_not_rewrite_files(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "a table"), ["id"])
    for n in range(18):
        table.upsert(
            f"März-{n}", spark.sql(f"SELECT {n % 3} AS id, {n} AS value"), ["id"]
        )
    assert_rows_equal(table.read(), [(0, 15), (1, 16), (2, 17)])
    assert table.unused_files() == []


def test_reads_per_batch_stay_bounded_over_fifty_batches(spark, tmp_path):
    logs_df = spark.range(52).selectExpr(
        "string(id) AS msno", "explode(array(20160101L, 20160102L)) AS date"
    )
    logs_df.write.option("maxRecordsPerFile", 2).parquet(f"{tmp_path}/inbox")
    session = spark.newSession()
    original_read = MergeTable.read
    files_read = []
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def read_and_record_files(table):
        df = original_read(table)
        files_read.append(
            [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        )
        return df

    job = monitors.activity_monitor(session, f"{tmp_path}/job", compact_every=5)
    with patch.object(MergeTable, "read", read_and_record_files):
        job.run(f"{tmp_path}/inbox", maxFilesPerTrigger=1)
    assert len(files_read) == 51 and max(map(len, files_read)) == 1 + 2 * 4
    assert (
        max(
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in files_read
        )
        == 2 * 9
    )
    assert_rows_equal(
        job.result(), [(date(2016, 1, day), 52, 52, 0, 0) for day in (1, 2)]
    )


def test_retried_append_overwrites_previous_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id, n_rows in [(0, 1), (1, 5), (1, 2)]:
        table.append(batch_id, spark.range(n_rows))
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])


@pytest.fixture
def first_delivery_dir(tmp_path):
    tables = generate_edge_case_tables()
    first_delivery = {
        name: [row for row in tables[name] if row[-1] == 2]
        for name in ("late_logs", "late_transactions")
    }
    return write_tables(tmp_path / "first", tables | first_delivery)


def test_hot_account_logs_are_partially_aggregated_before_state_update(spark, tmp_path):
    job = monitors.activity_monitor(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    for n_deliveries in (1, 2):
        msno_expr = f"if(id = 0, 'guest {n_deliveries}', 'shared') AS msno"
        logs_df = spark.range(10_000).selectExpr(
            msno_expr, "20160101L AS date", "2L AS num_100"
        )
        logs_df.write.parquet(input_dir, "append")
        query = job.start(input_dir)
        query.awaitTermination()
        n_logs = 10_000 * n_deliveries
        assert_rows_equal(
            job.result(), [(date(2016, 1, 1), n_logs, 1 + n_deliveries, 2 * n_logs, 0)]
        )
    pre_shuffle_plan = query._jsq.explainInternal(False).rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan


def test_in_order_logs_do_not_trigger_journal_reads(spark, odd_dir, tmp_path):
    store = SessionFeatureStore(
        str(tmp_path), load_materialized_sessions(spark, odd_dir)
    )
    logs_df = read_table(spark, odd_dir, "user_logs")
    median_date = logs_df.approxQuantile("date", [0.5], 0)[0]
    with patch.object(AppendTable, "read", side_effect=AssertionError):
        store.apply(0, logs_df.filter(F.col("date") <= median_date))
        store.apply(1, logs_df.filter(F.col("date") > median_date))
    assert_matches_sql(store.read(), streams_sql.SESSION_FEATURES, odd_dir)


def test_study_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    tables = generate_edge_case_tables()
    study = Study(spark, write_tables(tmp_path / "input", tables), f"{tmp_path}/output")
    stages = ["sessions", "logs"]

    with pytest.raises(UnfinishedTableError):
        study.run(["logs"])
    with stopping_at("tagged_logs"):
        study.run(stages)
    with pytest.raises(UnfinishedTableError):
        study.read("tagged_logs")
    assert study.run(stages) == ["logs"]
    assert study.run(stages) == []
    assert_matches_sql(
        study.read("tagged_logs"), inputs_sql.TAGGED_LOGS, study.input_dir
    )

    assert (
        replace(study, rules=StudyRules(churn_threshold_days=7)).run(stages) == stages
    )
    write_tables(
        tmp_path / "input",
        {**tables, "user_transactions": tables["user_transactions"][:99]},
    )
    assert study.run(stages) == stages
    assert_matches_sql(
        study.read("tagged_logs"), inputs_sql.TAGGED_LOGS, study.input_dir
    )


def test_study_stops_at_failed_stage(spark, odd_dir, tmp_path):
    study = Study(spark, odd_dir, str(tmp_path), strict=True)
    with pytest.raises(InvalidDateError):
        study.run()
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]
    with pytest.raises(ValueError, match="unknown stages"):
        study.run(["convert"])
