"""Parallel record reader for CSV files of any size, with support for multiline fields and malformed quoting.

A quote is a literal character unless it starts a field. In that case, the next unescaped (undoubled) quote must be
followed by a comma or a line ending. If it is not, or if a multiline record violates its `RecordLimits`, the record's
first line is emitted on its own for the caller to reject, and parsing resumes at the next line. A stray quote
therefore invalidates only one line.

This rule is sequential, but is evaluated in parallel:

1. each file split is summarized as a transition of the parser state (between records or inside a record);
2. a prefix scan over the summaries, one row per split, gives each split its initial state and first line number;
3. each split is parsed into records. Only records that span splits, at most one per split, are shuffled.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.functions.csv_fields import (
    BREAKS,
    CLOSES,
    STAYS,
    count_commas,
    ends_in_quotes,
    exit_from_quotes,
)
from lapsewise.operators.frames import with_sql_columns
from lapsewise.runtime import settings
from lapsewise.sources.csv_parts import DELIVERED_FILE, PART_ORDER
from lapsewise.sources.record_cutting import RecordLimits, cut_splits, summarize_splits
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_library

# Each split's context takes about 300 bytes when broadcast. At 128 MB per split, this limit covers 128 TB of text.
_MAX_BROADCAST_SPLITS = 1_000_000

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_SPLIT_KEY = ["_path", "_start", "_length"]
_SPLIT_SUMMARY_SCHEMA = """
    _path string, _start long, _length long, n_lines long, head struct<exit: int, commas: long, n_bytes: long>,
    outside array<struct<n_fields: long, n_bytes: long>>, inside array<struct<n_fields: long, n_bytes: long>>
"""


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits identical across scans, even if the executor count changes."""
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    return settings(spark, {_MIN_PARTITIONS_CONF: str(min_partitions)})


def read_records(
    spark: SparkSession,
    path: str,
    limits: RecordLimits = RecordLimits(),
    add_file_metadata: Callable[[DataFrame], DataFrame] = lambda files_df: files_df,
    derived_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or folder into a materialized table of each `record`, its `file_name` and its first `line_no`.

    Records end at LF or CRLF and are otherwise unmodified; empty records are kept. `add_file_metadata` may rewrite
    `file_name` and add file-level columns, which propagate to each file's records. `derived_columns` maps column names
    to SQL expressions over `record`, which are materialized with the records.
    """

    def materialize_records(
        df: DataFrame, is_complete_sql: str, label: str
    ) -> DataFrame:
        return materialize(
            with_sql_columns(
                with_sql_columns(
                    df, {"record": _decode_line_sql("record", is_complete_sql)}
                ),
                derived_columns or {},
            ),
            label,
        )

    ship_library(spark)
    with pin_file_splits(spark):
        lines_df = _read_lines_with_transitions(spark, path)
        summary_schema = StructType.fromDDL(_SPLIT_SUMMARY_SCHEMA)
        summarize = partial(
            summarize_splits,
            key=_SPLIT_KEY,
            limits=limits,
            schema=to_arrow_schema(summary_schema),
        )
        summaries_df = lines_df.drop("_text").mapInArrow(summarize, summary_schema)
        contexts_df = materialize(
            add_file_metadata(_compute_split_contexts(summaries_df, limits)), "splits"
        )

        files_df = contexts_df.drop(*_SPLIT_KEY, "_split_no", "_context")
        parse_splits = partial(cut_splits, file_columns=files_df.columns, limits=limits)
        schema = f"{files_df.schema.toDDL()}, line_no long, record binary, began_in int"
        parsed_df = _join_split_contexts(lines_df, contexts_df).mapInArrow(
            parse_splits, schema
        )
        records_df = materialize_records(parsed_df, "began_in IS NULL", "records")

    fragments_by_record = records_df.where("began_in IS NOT NULL").groupBy(
        *files_df.columns, "began_in"
    )
    reassembled_df = fragments_by_record.agg(
        F.min("line_no").alias("line_no"),
        F.expr(
            r"binary(array_join(sort_array(collect_list(struct(line_no, record))).record, '\n')) AS record"
        ),
    )
    spanning_df = materialize_records(reassembled_df, "true", "spanning-records")
    return (
        records_df.where("began_in IS NULL").unionByName(spanning_df).drop("began_in")
    )


def _decode_line_sql(line: str, is_complete_sql: str = "true") -> str:
    """Return SQL that decodes a line's bytes to a string, stripping the trailing CR where `is_complete_sql` holds."""
    return f"string(substr({line}, 1, length({line}) - int({is_complete_sql} AND substr({line}, -1) = X'0D')))"


def _read_lines_with_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file split and its parser state transitions.

    A line that starts between records may leave a quoted field open after `_opens_after` commas. For a line that
    starts inside quotes, `_exit` is the outcome for that quoted field and `_commas` is the number of delimiters added.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
        "_metadata.file_block_length AS _length",
        "binary(value) AS _text",
        f"{_decode_line_sql('binary(value)')} AS line",
    )
    quote_prefixed_line = """'"' || line"""
    line_stats = {
        "_n_bytes": "length(_text) + 1",
        "_opens_after": f"if({ends_in_quotes('line')}, {count_commas('line')}, -1)",
        "_commas": f"""if(_exit = {BREAKS} OR NOT contains(line, '"'), 0, {count_commas(quote_prefixed_line)})""",
    }
    return with_sql_columns(
        with_sql_columns(lines_df, {"_exit": exit_from_quotes("line")}), line_stats
    ).drop("line")


def _compute_split_contexts(summaries_df: DataFrame, limits: RecordLimits) -> DataFrame:
    """Compute each split's `file_name`, its `_split_no` within that file, and the `_context` that `cut_splits` needs."""
    file_window = (
        f"PARTITION BY file_name ORDER BY {PART_ORDER.format('_path')}, _start"
    )
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_until_exit = "OVER (PARTITION BY file_name, n_exits ORDER BY _split_no DESC)"
    is_valid_record = f"open -> ahead.exit = {CLOSES} AND open.n_bytes + ahead.n_bytes <= {limits.max_bytes}"
    if limits.n_fields:
        is_valid_record += f" AND open.n_fields + ahead.commas = {limits.n_fields}"
    steps = [
        {"file_name": DELIVERED_FILE.format("_path")},
        {
            "_split_no": f"row_number() OVER ({file_window})",
            "line_no": f"coalesce(sum(n_lines) {over_preceding}, 0) + 1",
            "n_exits": f"count_if(head.exit != {STAYS}) {over_preceding}",
        },
        {
            "onward": f"""struct(max(head.exit) {over_until_exit} AS exit, sum(head.commas) {over_until_exit} AS commas,
                                 sum(head.n_bytes) {over_until_exit} AS n_bytes)"""
        },
        {
            "ahead": f"coalesce(lead(onward) OVER ({file_window}), struct({STAYS} AS exit, 0L AS commas, 0L AS n_bytes))"
        },
        # Whether the split ends inside a record, for each initial state (outside or inside a record).
        {
            "from_outside": f"exists(outside, {is_valid_record})",
            "from_inside": f"head.exit = {STAYS} OR exists(inside, {is_valid_record})",
        },
        # A transition sets, keeps or flips the state, so the state is the last value set with later flips applied.
        {"n_flips": f"count_if(from_outside AND NOT from_inside) {over_preceding}"},
        {
            "last_set": f"last(if(from_outside = from_inside, int(from_inside) - n_flips, NULL), true) {over_preceding}"
        },
        {"begins_inside": "(coalesce(last_set, 0) + n_flips) % 2 = 1"},
        {
            "began_in": f"max(if(begins_inside AND head.exit = {STAYS}, NULL, _split_no)) {over_preceding}"
        },
        {
            "_context": "struct(line_no, if(begins_inside, began_in, NULL) AS entered_from, ahead.*)"
        },
    ]
    for step in steps:
        summaries_df = with_sql_columns(summaries_df, step)
    return summaries_df.select("file_name", *_SPLIT_KEY, "_split_no", "_context")


def _join_split_contexts(lines_df: DataFrame, contexts_df: DataFrame) -> DataFrame:
    """Join each line to its split's context, keeping each split's lines contiguous and in order."""
    if contexts_df.count() <= _MAX_BROADCAST_SPLITS:
        joined_df = lines_df.join(F.broadcast(contexts_df), _SPLIT_KEY, "left")
    else:
        indexed_df = lines_df.withColumn(
            "_serial", F.monotonically_increasing_id()
        ).repartition(*_SPLIT_KEY)
        joined_df = (
            indexed_df.join(contexts_df, _SPLIT_KEY, "left")
            .repartition(*_SPLIT_KEY)
            .sortWithinPartitions(*_SPLIT_KEY, "_serial")
        )
    checked_split_no = F.coalesce(
        "_split_no", F.raise_error("the files were split differently in two scans")
    )
    return joined_df.withColumn("_split_no", checked_split_no).drop(
        *_SPLIT_KEY, "_serial"
    )
