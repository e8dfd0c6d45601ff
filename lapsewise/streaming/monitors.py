"""Streaming aggregations that upsert their changed rows after each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lapsewise.functions.dates import month_start, parse_date_columns
from lapsewise.functions.numbers import sum_or_zero
from lapsewise.operators.frames import union_by_name, with_sql_columns
from lapsewise.operators.metrics import is_valid_score, squared_error
from lapsewise.sources.batched import MergeTable
from lapsewise.sources.schemas import LOGS_SCHEMA, SCORES_SCHEMA
from lapsewise.streaming.inbox import COMPACT_EVERY, InboxJob, batch_by_batch

SCORE_GROUP_COLUMNS = ("model_name", "cutoff_date", "observation_date")

# Berger code (Berger, 1961): the batch timestamp followed by its count of zero bits. No marker's set bits are a
# superset of another's, so a bitwise OR of markers equals one of them only if all are identical, even if the clock
# was set back between batches.
_BATCH_MARKER_SQL = "shiftleft(unix_millis(current_timestamp()), 7) | bit_count(~unix_millis(current_timestamp()))"


def build_activity_stream(logs: DataFrame) -> DataFrame:
    """Return a stream with each log's play counts, plus one row per (listener, day) not seen in an earlier batch.

    Invalid and missing dates are grouped under a null date. The state has one key per listener and month, holding the
    markers of the batches in which each day appeared; an `InboxJob` keeps this state on disk. Deduplicating with an
    aggregation rather than `dropDuplicates` combines a shared account's logs before the shuffle, which avoids skew.
    """
    parsed_logs = parse_date_columns(logs, "date")
    plays = parsed_logs.select("date", "num_100", "num_unq", F.lit(1).alias("log"))
    marked_logs = with_sql_columns(
        parsed_logs.filter("msno IS NOT NULL"),
        {"day": "coalesce(day(date), 1)", "mark": _BATCH_MARKER_SQL},
    )
    day_markers_sql = ", ".join(
        f"bit_or(if(day = {day}, mark, 0))" for day in range(1, 32)
    )
    listener_months = marked_logs.groupBy("msno", month_start("date")).agg(
        F.min("date").alias("first_date"), F.expr(f"array({day_markers_sql}) AS marks")
    )
    listener_days = listener_months.selectExpr(
        "first_date",
        "posexplode(slice(marks, coalesce(day(first_date), 1), 31)) AS (step, mark)",
    )
    new_listener_days = listener_days.filter(f"mark = ({_BATCH_MARKER_SQL})")
    return union_by_name(
        [
            plays,
            new_listener_days.selectExpr(
                "first_date + step AS date", "true AS is_new_listener"
            ),
        ]
    )


def update_daily_totals(
    batch_df: DataFrame, previous_totals: DataFrame | None
) -> DataFrame:
    """Add a `build_activity_stream` batch to `previous_totals`.

    Returns the log count, exact distinct listener count and play totals for each date in the batch.
    """
    deltas = batch_df.groupBy("date").agg(
        F.count("log").alias("n_logs"),
        F.count_if("is_new_listener").alias("n_users"),
        sum_or_zero("num_100").alias("num_100_sum"),
        sum_or_zero("num_unq").alias("num_unq_sum"),
    )
    if previous_totals is None:
        return deltas
    sum_exprs = (F.sum(name).alias(name) for name in deltas.columns[1:])
    by_date = union_by_name(
        [deltas.withColumn("changed", F.lit(True)), previous_totals]
    ).groupBy("date")
    return (
        by_date.agg(*sum_exprs, F.bool_or("changed").alias("changed"))
        .filter("changed")
        .drop("changed")
    )


def score_calibration(scores: DataFrame) -> DataFrame:
    """Compute the mean prediction, positive rate and Brier score per model, fold and observation date."""
    is_valid = is_valid_score()
    return scores.groupBy(*SCORE_GROUP_COLUMNS).agg(
        F.count_if(is_valid).alias("n_rows"),
        F.count_if(~is_valid).alias("n_unusable"),
        F.avg(F.when(is_valid, F.col("p"))).alias("mean_p"),
        F.avg(F.when(is_valid, F.col("label"))).alias("prevalence"),
        F.avg(F.when(is_valid, squared_error())).alias("brier_score"),
    )


def _build_upsert_writer(
    updates: DataFrame,
    key: Sequence[str],
    table: MergeTable,
    compact_every: int,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that applies `transform_batch` to each batch's changed rows and upserts the result into `table`."""

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Spark commits its state as the batch is consumed, so it must be consumed exactly once, even on replay.
        if table.has(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_id, transform_batch(batch_df), key)

    return batch_by_batch(
        updates.writeStream.outputMode("update"),
        upsert_batch,
        table.compact,
        compact_every,
    )


def activity_monitor(
    spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY
) -> InboxJob:
    """Create a job that maintains daily log, listener and play totals from raw logs arriving in any order."""
    table = MergeTable(spark, f"{folder}/daily_activity", ["date"])

    def compute_updated_totals(batch_df: DataFrame) -> DataFrame:
        return update_daily_totals(batch_df, table.read() if table.batches() else None)

    def build_writer(logs: DataFrame) -> DataStreamWriter:
        return _build_upsert_writer(
            build_activity_stream(logs),
            ["date"],
            table,
            compact_every,
            compute_updated_totals,
        )

    return InboxJob(spark, folder, LOGS_SCHEMA, build_writer, table.read)


def score_monitor(
    spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY
) -> InboxJob:
    """Create a job that maintains a table of `score_calibration` metrics from a stream of scored outcomes."""
    table = MergeTable(spark, f"{folder}/score_calibration", SCORE_GROUP_COLUMNS)

    def build_writer(scores: DataFrame) -> DataStreamWriter:
        return _build_upsert_writer(
            score_calibration(scores), SCORE_GROUP_COLUMNS, table, compact_every
        )

    return InboxJob(spark, folder, SCORES_SCHEMA, build_writer, table.read)
