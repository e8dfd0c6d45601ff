from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lapsewise.llm import exact_dedup, queries, queries_sql
from lapsewise.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpora import assert_columns_match_sql, make_documents_df
from tests.support import collect_tuples


@pytest.mark.parametrize("tables", ["larger_sample_dir", "odd_corpus_dir"])
def test_duplicate_groups_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups_df = queries.exact_duplicate_groups(spark, data_dir)
    assert_columns_match_sql(groups_df, queries_sql.EXACT_DUPLICATE_GROUPS, data_dir)


def test_recovers_state_after_failure_and_keeps_late_arriving_smaller_id(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "in box")
    work_dir = str(tmp_path / "dedup")
    make_documents_df(spark, [(5, "a b", "web"), (6, "c", "web")]).write.parquet(
        input_dir
    )
    ExactDeduplicator(spark, input_dir, work_dir).catch_up()
    assert list(tmp_path.glob("dedup/state/state/**/*.changelog"))

    make_documents_df(
        spark, [(1, "a\t\nb", "web"), (7, "c", "web"), (8, "c ", "web")]
    ).write.mode("append").parquet(input_dir)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.delattr(exact_dedup, "_rows_at")
        ExactDeduplicator(spark, input_dir, work_dir).catch_up()

    resumed = ExactDeduplicator(spark, input_dir, work_dir).catch_up().catch_up()
    assert sorted(collect_tuples(resumed.verdicts().select("doc_id", "holder_id"))) == [
        (1, 5),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
    ]
    groups_df = resumed.groups().select("doc_id", "keep_id", "group_size")
    assert sorted(collect_tuples(groups_df)) == [
        (1, 1, 2),
        (5, 1, 2),
        (6, 6, 2),
        (7, 6, 2),
        (8, 8, 1),
    ]
    with pytest.raises(ValueError, match="16 bytes"):
        ExactDeduplicator(spark, input_dir, work_dir, key_bytes=8).catch_up()


def test_resolves_hash_collisions_by_comparing_bytes(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_MAX_BROADCAST_BITMAPS", 2)
    input_dir = str(tmp_path / "inbox")
    make_documents_df(spark, [f"text {i % 700}" for i in range(1_000)]).repartition(
        3
    ).write.parquet(input_dir)
    deduplicator = ExactDeduplicator(
        spark, input_dir, str(tmp_path / "dedup"), key_bytes=1, files_per_batch=2
    ).catch_up()
    assert deduplicator.verdicts().filter("other_text IS NOT NULL").count() >= 700 - 256
    assert dict(collect_tuples(deduplicator.groups().select("doc_id", "keep_id"))) == {
        i: i % 700 for i in range(1_000)
    }


def test_deduplicated_rows_include_partition_columns(spark, tmp_path):
    rows = [(1, "a", "web"), (2, "a", "books"), (3, "b", "books"), (4, "c", None)]
    make_documents_df(spark, rows).write.partitionBy("source").parquet(
        f"{tmp_path}/inbox"
    )
    deduped_df = (
        ExactDeduplicator(spark, f"{tmp_path}/inbox", f"{tmp_path}/dedup")
        .catch_up()
        .kept_rows()
    )
    assert sorted(collect_tuples(deduped_df)) == [rows[0], *rows[2:]]


def test_reads_source_in_place_only_for_full_table_scans(spark, tmp_path):
    table_dir = str(tmp_path / "a stage")
    make_documents_df(spark, ["a", "b", "a", "c", "b"]).repartition(2).write.parquet(
        table_dir
    )
    full_df = spark.read.parquet(table_dir)
    with patch.object(
        exact_dedup, "ExactDeduplicator", wraps=ExactDeduplicator
    ) as deduplicator_spy:
        assert sorted(
            collect_tuples(drop_exact_duplicates(full_df).select("doc_id", "text"))
        ) == [(0, "a"), (1, "b"), (3, "c")]
    assert deduplicator_spy.call_args.args[1].endswith(table_dir)

    single_file_df = spark.read.parquet(str(next(tmp_path.glob("a stage/*.parquet"))))
    pruned_df = spark.read.schema("doc_id long, text string").parquet(table_dir)
    for df in (
        full_df.filter("doc_id > 0"),
        full_df.withColumnRenamed("source", "origin"),
        single_file_df,
        pruned_df,
    ):
        assert exact_dedup._get_source_parquet_dir(df) is None


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    expected = [1, 3, 4, 5, 7, 8, 9, 10, 12, 12, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)
    assert drop_exact_duplicates(no_docs).isEmpty()
