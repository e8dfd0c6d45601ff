"""Tests for schemas, CSV conversion, file layouts and the scratch directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lapsewise.cli import main
from lapsewise.operators.skew import hot_keys
from lapsewise.plans.preparation import quarantine_path
from lapsewise.queries import loading
from lapsewise.runtime import settings
from lapsewise.sources.layouts import KeyedLayout
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS
from lapsewise.sources.scratch import resolve_checkpoint_root, materialize
from lapsewise.sources.tables import SchemaError, conform_to_schema, table_path
from tests.odd_tables import HOT_ACCOUNT, generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows_equal, make_df

# Synthetic test data, including deliberately malformed records.
CSV_TEXT = 'name,n,x\r\n" a, ""b"" ",+7,1e3\r\n\r\nname,n,x\r\n"",,-0.5\r\nshort,1\r\nc,1.5,2\r\nd,1,much\r\n'
CSV_SCHEMA = "name string, n long, x double"


def _read_parquet_files(directory):
    return [pq.read_table(path) for path in sorted(Path(directory).glob("*.parquet"))]


def test_conform_to_schema_widens_integers_and_reports_all_mismatches(spark):
    df = make_df(spark, [(1, "x", True)], "a int, b string, extra boolean")
    assert conform_to_schema(df, StructType.fromDDL("a long"), "t").dtypes == [
        ("a", "bigint"),
        *df.dtypes[1:],
    ]
    with pytest.raises(
        SchemaError,
        match="b should be bigint but is string; c should be date but is missing",
    ):
        conform_to_schema(df, StructType.fromDDL("b long, c date"), "t")


def test_convert_infers_schema_of_arbitrary_tables_from_csv_headers(
    spark, tmp_path, as_if_large, capsys
):
    (tmp_path / "in" / "notes").mkdir(parents=True)
    (tmp_path / "in" / "notes" / "a+b c.csv").write_bytes(CSV_TEXT.encode())
    (tmp_path / "in" / "notes" / "b.csv").write_bytes(
        b'N,name\r\n5,"one\r\n\r\n""two"",\nthree"\r\n6,"\n"\n7,z'
    )
    (tmp_path / "in" / "empty.csv").write_text("a.b\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        main(["convert", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert (
        capsys.readouterr().out
        == "empty: a.b string\nnotes: N bigint, n_ double, name string, x string\n"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/notes.parquet"),
        [
            ("notes/a+b c.csv", 2, None, 7.0, ' a, "b" ', "1e3"),
            ("notes/a+b c.csv", 5, None, None, None, "-0.5"),
            ("notes/a+b c.csv", 7, None, 1.5, "c", "2"),
            ("notes/a+b c.csv", 8, None, 1.0, "d", "much"),
            ("notes/b.csv", 2, 5, None, 'one\r\n\r\n"two",\nthree', None),
            ("notes/b.csv", 6, 6, None, "\n", None),
            ("notes/b.csv", 8, 7, None, "z", None),
        ],
    )
    rejected_df = spark.read.parquet(
        quarantine_path(f"{tmp_path}/out", "rejected_records")
    )
    assert_rows_equal(
        rejected_df, [("notes", "notes/a+b c.csv", 6, "short,1", "field_count")]
    )


def test_conversion_accounts_for_every_line(spark, odd_dir, as_if_large, tmp_path):
    n_accepted = loading.csv_to_parquet(spark, odd_dir, str(tmp_path)).count()
    n_rejected = sum(
        file.num_rows
        for table_dir in (tmp_path / "quarantine").iterdir()
        for file in _read_parquet_files(table_dir)
    )
    lines = generate_edge_case_tables()["csv_lines"]
    skipped_lines = {
        (name, text)
        for name, schema in CSV_TABLE_SCHEMAS.items()
        for text in ("", ",".join(schema.names))
    }
    assert n_accepted + n_rejected + sum(
        (line[1], line[-1]) in skipped_lines for line in lines
    ) == len(lines)

    source_lines = {
        (file_name, line_no): text for _, _, file_name, line_no, text in lines
    }
    rejected_lines = spark.read.parquet(
        quarantine_path(str(tmp_path), "user_logs_lines")
    ).collect()
    assert rejected_lines
    for line in rejected_lines:
        assert (
            source_lines[Path(line.file_name).name.removeprefix("file="), line.line_no]
            == line.line_text
        )


@pytest.mark.parametrize("limit", [1, 3, 20, 100_000])
def test_keyed_dataset_writes_each_user_to_one_file_and_limits_users_per_file(
    spark, odd_dir, as_if_large, tmp_path, limit
):
    output_dir = Path(table_path(tmp_path, "logs_by_user"))
    output_dir.mkdir()
    pq.write_table(
        pq.read_table(table_path(odd_dir, "user_logs")),
        output_dir / "of-an-earlier-run.parquet",
    )

    summary_df = loading.keyed_log_dataset(spark, odd_dir, str(tmp_path), limit)
    aggregates_sql = "count(*) AS n_logs, coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum, 1 AS n_files"
    assert_matches_sql(
        summary_df.drop("file_name"),
        f"SELECT msno, {aggregates_sql} FROM user_logs GROUP BY 1",
        odd_dir,
    )
    users_by_file = [
        set(file["msno"].to_pylist()) for file in _read_parquet_files(output_dir)
    ]
    assert max(map(len, users_by_file)) <= limit
    assert {HOT_ACCOUNT} in users_by_file


def test_hot_key_threshold_scales_with_table_size(spark, as_if_large):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 3000 THEN NULL WHEN id < 5000 THEN -1 ELSE id % 50 END key"
    )
    assert len(hot_keys(df, "key")) == 52
    assert (
        hot_keys(df, "key", one_in=10) == [None, -1]
        and hot_keys(df.limit(0), "key") == []
    )


def test_keyed_layout_sorts_files_for_hot_and_regular_keys(
    spark, as_if_large, tmp_path
):
    df = spark.range(900, numPartitions=4).selectExpr(
        "hash(id) time", "if(id % 3 < 2, id % 3, id % 50 + 2) key"
    )
    assert_rows_equal(KeyedLayout().write(df, str(tmp_path), "key", ["time"]), df)
    rows_by_file = [
        list(zip(file["key"].to_pylist(), file["time"].to_pylist()))
        for file in _read_parquet_files(tmp_path)
    ]
    assert all(rows == sorted(rows) for rows in rows_by_file) and [
        len(rows) for rows in rows_by_file[:2]
    ] == [300, 300]


def test_keyed_layout_can_split_hot_keys_across_files(spark, as_if_large, tmp_path):
    df = spark.range(600, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 50) AS key"
    )
    assert_rows_equal(
        KeyedLayout(whole_hot_keys=False).write(df, str(tmp_path), "key"), df
    )
    files_per_key = Counter(
        key
        for file in _read_parquet_files(tmp_path)
        for key in set(file["key"].to_pylist())
    )
    assert files_per_key == {-1: 4, **dict.fromkeys(range(50), 1)}


def test_export_is_globally_sorted_when_read_in_file_name_order(
    spark, odd_dir, as_if_large, tmp_path
):
    n_rows = loading.chronological_log_export(spark, odd_dir, str(tmp_path)).count()
    files = _read_parquet_files(table_path(tmp_path, "logs_in_order"))
    assert len(files) > 1
    assert [
        position for file in files for position in file["position"].to_pylist()
    ] == list(range(1, n_rows + 1))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_root(cluster_session)
