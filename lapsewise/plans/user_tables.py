"""Logs and sessions written once and co-bucketed by user, for repeated per-user joins and lookups."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.activity import listening_within_sessions
from lapsewise.operators.asof import tag_logs
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history import Feature, History, attach_history
from lapsewise.operators.skew import split_hot_keys
from lapsewise.runtime import run_concurrently
from lapsewise.sources.bucketed import MAX_BUCKETS, BucketedTable
from lapsewise.sources.files import Location
from lapsewise.sources.layouts import estimate_output_file_count
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.tables import table_path

# Maps each table to the date column that each user's rows are sorted by.
_TABLE_DATE_COLUMNS = {"user_logs": "date", "sessions": "session_start_date"}


@dataclass(frozen=True)
class UserTables:
    """The tables `<prefix>user_logs` and `<prefix>sessions`, bucketed identically by user.

    The prefix may include a database name, as in 'churn.'. The default prefix is unique to each folder.
    """

    logs: BucketedTable
    sessions: BucketedTable

    @classmethod
    def store(
        cls,
        logs: DataFrame,
        sessions: DataFrame,
        folder: str,
        prefix: str | None = None,
        n_buckets: int | None = None,
    ) -> "UserTables":
        """Overwrite the bucketed tables with the unchanged rows of two stored tables. Defaults to one split per bucket."""
        spark, n_buckets = logs.sparkSession, n_buckets or min(
            estimate_output_file_count(logs), MAX_BUCKETS
        )
        dfs_by_table = dict(zip(_TABLE_DATE_COLUMNS, (logs, sessions)))

        def write_bucketed(table: str) -> BucketedTable:
            name, path = _get_table_name_and_path(spark, folder, prefix, table)
            return BucketedTable.write(
                dfs_by_table[table],
                name,
                path,
                "msno",
                n_buckets,
                [_TABLE_DATE_COLUMNS[table]],
            )

        return cls(*run_concurrently(spark, write_bucketed, _TABLE_DATE_COLUMNS))

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, prefix: str | None = None
    ) -> "UserTables":
        """Open the tables that an earlier Spark session wrote to `folder`."""
        return cls(
            *(
                BucketedTable.open(
                    spark, *_get_table_name_and_path(spark, folder, prefix, table)
                )
                for table in _TABLE_DATE_COLUMNS
            )
        )

    def session_listening(self, users: Sequence[str] | None = None) -> DataFrame:
        """Run `listening_within_sessions` for the given users (default: all).

        No log rows are shuffled. Hot keys are pre-aggregated by day on the map side, and only those sums are shuffled.
        """
        split_sessions = split_hot_keys(
            self.sessions.read(users), "msno", self.logs.hot_keys
        )
        return union_by_name(
            map(listening_within_sessions, split_sessions, self.logs.split(users))
        )

    def tagged_logs(self, users: Sequence[str] | None = None) -> DataFrame:
        """Run `tag_logs` for the given users (default: all). Logs of non-hot keys are tagged within their buckets."""
        split_sessions = split_hot_keys(
            self.sessions.read(users), "msno", self.logs.hot_keys
        )
        return union_by_name(map(tag_logs, self.logs.split(users), split_sessions))

    def with_listening(
        self, rows: DataFrame, features: Sequence[Feature], *, key: str, date: str
    ) -> DataFrame:
        """Run `attach_history` with the stored logs on any DataFrame of users and dates.

        The dates are shuffled to match the buckets, where the logs of non-hot keys are aggregated. Only 'ewm_mean',
        which processes the logs in order, shuffles them. Hot keys are joined separately from a non-bucketed scan, so
        no single task gets all of a hot key's rows.
        """
        split_rows = split_hot_keys(rows, key, self.logs.hot_keys)
        hot_keys_by_split = ([], self.logs.hot_keys)
        histories = (
            History(
                logs,
                "msno",
                "date",
                PLAY_COUNTS,
                mostly_unasked=True,
                known_hot_keys=hot_keys,
            )
            for logs, hot_keys in zip(self.logs.split(), hot_keys_by_split)
        )
        join_inputs = list(zip(split_rows, histories))[: 2 if self.logs.hot_keys else 1]
        return union_by_name(
            attach_history(df, history, features, key=key, date=date)
            for df, history in join_inputs
        )


def _get_table_name_and_path(
    spark: SparkSession, folder: str, prefix: str | None, table: str
) -> tuple[str, str]:
    if prefix is None:
        prefix = f"lapsewise_{hashlib.sha256(Location(spark, folder).qualified().encode()).hexdigest()[:12]}_"
    return prefix + table, table_path(f"{folder}/by_user", table)
