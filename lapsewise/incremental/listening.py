"""Per-session listening features over all logs, updated incrementally without rescanning those logs.

A summary is a partial aggregate over a date range. For each play count it holds the sum, the non-null count, and the
exponentially weighted mean (`level`) as of the last date with a value. A single log or day can be expressed as a
summary, and consecutive summaries can be merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.incremental.journal import Journal
from lapsewise.operators.asof import tag_logs
from lapsewise.operators.cohorts import look_up
from lapsewise.operators.frames import union_by_name, with_sql_columns
from lapsewise.operators.skew import (
    find_hot_join_keys,
    hot_keys,
    get_hot_key_threshold,
    repartition_without_coalescing,
    split_hot_keys,
)
from lapsewise.operators.training import LISTENING_FEATURES
from lapsewise.sources.batched import BatchId, MergeTable
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.scratch import working_folder
from lapsewise.sources.tables import write_table

_HALF_LIVES = {
    f.column: f.half_life_days for f in LISTENING_FEATURES if f.operation == "ewm_mean"
}
_FORMULAS = {
    "sum": "coalesce({0}_total, 0)",
    "mean": "try_divide({0}_total, {0}_values)",
    "ewm_mean": "nvl2(last_log.{0}, {0}_level, NULL)",
}
_LOG_STRUCT_SQL = f"struct({', '.join(PLAY_COUNTS)})"
_SORT_COLUMNS = ("session_id", "last_log_date", "last_log")
_MAX_STORED_HOT_SESSIONS = 1_000


class SessionFeatureStore:
    """Maintains `LISTENING_FEATURES` over the logs of all applied batches, for a fixed set of sessions.

    Logs dated after a session's latest log are merged into its stored summary. A backdated log changes the weights of
    adjacent logs in the exponentially weighted mean, so only those sessions are recomputed from the tagged log journal.
    """

    def __init__(self, path: str, sessions: DataFrame) -> None:
        self._sessions = sessions
        self._journal = Journal(
            sessions.sparkSession, f"{path}/tagged_logs", ["session_id", "date"]
        )
        self.table = MergeTable(
            sessions.sparkSession, f"{path}/session_features", ["session_id"]
        )

    def read(self) -> DataFrame:
        """Return `n_logs`, `last_log_date` and the features for each session."""
        feature_exprs = (
            f"{_FORMULAS[f.operation].format(f.column)} AS {f.name}"
            for f in LISTENING_FEATURES
        )
        return self.table.read().selectExpr(
            "session_id", "n_logs", "last_log_date", *feature_exprs
        )

    def apply(self, batch_id: BatchId, logs: DataFrame) -> None:
        """Ingest a batch of raw logs. Reapplying a batch is a no-op."""
        if self.table.has(batch_id):
            return
        user_sessions = look_up(self._sessions, logs, "msno")
        tagged_logs = tag_logs(
            logs, user_sessions, hot=find_hot_join_keys(logs, "msno")
        ).filter("session_id IS NOT NULL")
        new_logs = self._journal.append(
            batch_id, tagged_logs.drop("msno", "session_start_date")
        )
        with working_folder(logs.sparkSession, "summaries") as temp_dir:
            hot_ids = hot_keys(new_logs, "session_id")
            summaries = (
                self._continued(new_logs, hot_ids, temp_dir)
                if self.table.batches()
                else _build_sorted_summaries(new_logs, hot_ids)
            )
            self.table.upsert(batch_id, _folded(summaries), ["session_id"])

    def compact(self) -> None:
        """Compact the applied batches so that later batches read a few files instead of one directory per batch."""
        self._journal.compact(self.table.batches())
        self.table.compact()

    def _continued(
        self, new_logs: DataFrame, hot_ids: list, temp_dir: str
    ) -> DataFrame:
        """Return summaries covering both the existing and the new logs of every session in `new_logs`."""
        earliest_dates = new_logs.groupBy("session_id").agg(
            F.min("date").alias("earliest")
        )
        stored_df = write_table(
            self.table.read().join(earliest_dates, "session_id"), f"{temp_dir}/stored"
        )
        backdated_df = stored_df.filter("earliest <= last_log_date")
        if not backdated_df.isEmpty():
            hot_df = backdated_df.filter(
                F.col("n_logs") > get_hot_key_threshold(stored_df)
            ).orderBy(F.desc("n_logs"))
            hot_ids = list(
                {
                    *hot_ids,
                    *(row.session_id for row in hot_df.take(_MAX_STORED_HOT_SESSIONS)),
                }
            )
            prior_logs = look_up(
                self._journal.read(self.table.batches()),
                backdated_df,
                "session_id",
                hot_ids,
            )
            new_logs = new_logs.unionByName(prior_logs)
        return _build_sorted_summaries(
            new_logs, hot_ids, stored_df.filter("earliest > last_log_date")
        )


def _build_sorted_summaries(
    logs: DataFrame, hot_ids: list, *prior_summaries: DataFrame
) -> DataFrame:
    """Union `prior_summaries` with the summaries of `logs`, partitioned by session and sorted within partitions.

    A summary row is several times as wide as a log row, so logs are converted only after the shuffle and sort. Logs of
    the sessions in `hot_ids` are pre-aggregated by day before the shuffle.
    """
    summary_exprs = {"n_logs": "1L"}
    for metric in PLAY_COUNTS:
        summary_exprs |= {
            f"{metric}_total": f"last_log.{metric}",
            f"{metric}_values": f"bigint(last_log.{metric} IS NOT NULL)",
            f"{metric}_level": f"double(last_log.{metric})",
            f"{metric}_date": f"nvl2(last_log.{metric}, last_log_date, NULL)",
        }
    split = split_hot_keys(logs, "session_id", hot_ids)
    non_hot_df = split.ordinary.selectExpr(
        "session_id", "date AS last_log_date", f"{_LOG_STRUCT_SQL} AS last_log"
    )
    aggregated_df = union_by_name(
        [_summarize_by_day(split.hot), *prior_summaries]
    ).select(*_SORT_COLUMNS, F.struct(*summary_exprs).alias("summary"))
    sorted_df = repartition_without_coalescing(
        union_by_name([non_hot_df, aggregated_df]), "session_id"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    return sorted_df.selectExpr(
        *_SORT_COLUMNS,
        *(
            f"nvl2(summary, summary.{name}, {sql}) AS {name}"
            for name, sql in summary_exprs.items()
        ),
    )


def _aggregate(
    df: DataFrame, group_cols: list[str], agg_exprs: dict[str, str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )


def _summarize_by_day(logs: DataFrame) -> DataFrame:
    """Aggregate logs by session and day. The weighted mean uses only a day's first value, ordered by play counts."""
    agg_exprs = {"n_logs": "count(*)", "last_log": f"max({_LOG_STRUCT_SQL})"}
    for metric in PLAY_COUNTS:
        agg_exprs |= {
            f"{metric}_total": f"sum({metric})",
            f"{metric}_values": f"count({metric})",
            f"{metric}_level": f"double(min(nvl2({metric}, {_LOG_STRUCT_SQL}, NULL)).{metric})",
            f"{metric}_date": f"max(nvl2({metric}, last_log_date, NULL))",
        }
    return _aggregate(
        logs.withColumnRenamed("date", "last_log_date"),
        ["session_id", "last_log_date"],
        agg_exprs,
    )


def _folded(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one per session. Values after the first on the same day get zero weight."""
    session_window = "OVER (PARTITION BY session_id)"
    ordered_spec = "PARTITION BY session_id ORDER BY last_log_date, last_log"
    preceding_window = (
        f"OVER ({ordered_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    weight_exprs = {}
    agg_exprs = {
        "last_log_date": "max(last_log_date)",
        "n_logs": "sum(n_logs)",
        "last_log": "max(struct(last_log_date, last_log)).last_log",
    }
    for metric, half_life in _HALF_LIVES.items():
        current_decay, previous_decay = (
            f"pow(0.5, datediff(max({metric}_date) {session_window}, {date_expr}) / {half_life}D)"
            for date_expr in (
                f"{metric}_date",
                f"max({metric}_date) {preceding_window}",
            )
        )
        weight_exprs[f"{metric}_weight"] = (
            f"{current_decay} - coalesce({previous_decay}, 0)"
        )
        agg_exprs |= {
            f"{metric}_total": f"sum({metric}_total)",
            f"{metric}_values": f"sum({metric}_values)",
            f"{metric}_level": f"sum({metric}_level * {metric}_weight)",
            f"{metric}_date": f"max({metric}_date)",
        }
    return _aggregate(
        with_sql_columns(summaries, weight_exprs), ["session_id"], agg_exprs
    )
