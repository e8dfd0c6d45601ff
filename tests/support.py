"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.operators.skew import HOT_KEY_ROWS_SETTING
from lapsewise.sources.schemas import TABLE_SCHEMAS
from lapsewise.sources.tables import table_path

# Force small tables through the large-scale code paths: multiple partitions, shuffle joins and hot-key handling.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "40",
}


def day(number: int) -> date:
    """Return the date `number` days after 2016-01-01."""
    return date(2016, 1, 1) + timedelta(number)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir, rows_by_table) -> str:
    """Write all input tables as Parquet and return their directory. Tables with no rows given are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return [tuple(row.values()) for row in arrow_table.flatten().to_pylist()]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def assert_rows_equal(found, expected) -> None:
    """Assert that a DataFrame holds exactly these rows, or another table's, in any order, up to float noise."""
    expected = expected if isinstance(expected, list) else collect_tuples(expected)
    found_rows = collect_tuples(found)
    assert len(found_rows) == len(expected)
    for found_row, expected_row in zip(
        sorted(found_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(found_row) == len(expected_row)
        assert all(map(_values_match, found_row, expected_row)), (
            found.columns,
            found_row,
            expected_row,
        )


def assert_matches_sql(found, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_duckdb_query(sql, data_dir)
    assert found.columns == expected.column_names
    assert_rows_equal(found, expected)


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def measuring(spark):
    """Yield a Counter that is populated on exit with metrics for the Spark jobs run in the block.

    The keys are `read`, `shuffled` and `written` (row counts), `shuffled_bytes`, and `tasks` (completed tasks).
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session Spark evicts stages from the status store, starting with skipped ones, which have no rows.
        with suppress(Py4JJavaError):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
            )
            metrics.update(
                shuffled_bytes=stage.shuffleWriteBytes(), tasks=stage.numCompleteTasks()
            )


def measure_max_task_shuffle_rows(spark, action):
    """Call `action` and return its result and the maximum number of shuffle rows read by a single task."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, rows_by_task = sc._jsc.sc(), []
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        with suppress(Py4JJavaError):
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1_000)
            metrics = (
                tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
            )
            rows_by_task += [
                task_metrics.shuffleReadMetrics().recordsRead()
                for task_metrics in metrics
            ]
    return result, max(rows_by_task)
