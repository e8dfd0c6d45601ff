"""A training table whose listening features are recomputed as backdated logs arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.asof import tag_logs
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history import Feature, attach_history
from lapsewise.operators.training import (
    LISTENING_COLUMNS,
    LISTENING_FEATURES,
    OBSERVATION_KEY,
    build_listening_history,
)
from lapsewise.sources.batched import INITIAL_BATCH, AppendTable, BatchId, MergeTable
from lapsewise.sources.scratch import working_folder
from lapsewise.sources.tables import write_table

_N_LATE_LOGS = Feature("is_late", "sum", alias="n_late_logs")


class TrainingStore:
    """Maintains a training table, with `n_late_logs` per observation, for a fixed set of sessions.

    Args:
        sessions: the stored sessions that the table was built from.
        tagged_logs: the stored logs that the table was built from.
    """

    def __init__(
        self,
        path: str,
        sessions: DataFrame,
        tagged_logs: DataFrame,
        min_buckets: int = 1,
    ) -> None:
        spark = sessions.sparkSession
        self._sessions = sessions
        self._tagged_logs = tagged_logs
        self._late_logs = AppendTable(spark, f"{path}/late_logs")
        self.table = MergeTable(
            spark,
            f"{path}/training_table",
            ["session_id"],
            min_buckets,
            ["observation_date"],
        )

    def initialize(self, training_table: DataFrame) -> None:
        """Write the initial training table. This is a no-op if the store is already initialized."""
        initial_df = training_table.withColumn(_N_LATE_LOGS.name, F.lit(0).cast("long"))
        self.table.upsert(INITIAL_BATCH, initial_df, OBSERVATION_KEY)

    def read(self) -> DataFrame:
        """Return the current training table."""
        return self.table.read()

    def apply(
        self,
        batch_id: BatchId,
        logs: DataFrame,
        covered_batches: Iterable[BatchId] = (),
    ) -> None:
        """Ingest a batch of raw logs and recompute observations dated after any new log in the same session."""
        if self.table.has(batch_id):
            return
        tagged_logs = tag_logs(logs, self._sessions).filter(
            F.col("session_id").isNotNull()
        )
        new_logs = self._late_logs.append(batch_id, tagged_logs)

        late_batches = [name for name in self.table.batches() if name != INITIAL_BATCH]
        late_logs = self._late_logs.read([*late_batches, batch_id]).withColumn(
            "is_late", F.lit(1)
        )
        history = build_listening_history(
            union_by_name([self._tagged_logs, late_logs]),
            "session_id",
            mostly_unasked=True,
        )
        features = [*LISTENING_FEATURES, _N_LATE_LOGS]

        earliest_dates = new_logs.groupBy("session_id").agg(
            F.min("date").alias("earliest")
        )
        affected_df = (
            self.read()
            .join(earliest_dates, "session_id")
            .filter("earliest < observation_date")
        )
        with working_folder(logs.sparkSession, "stale") as temp_dir:
            stale_df = write_table(
                affected_df.drop("earliest", _N_LATE_LOGS.name, *LISTENING_COLUMNS),
                f"{temp_dir}/rows",
            )
            updated_df = attach_history(
                stale_df,
                history,
                features,
                key="session_id",
                date="observation_date",
                few_per_key=True,
            )
            self.table.upsert(batch_id, updated_df, OBSERVATION_KEY, covered_batches)
