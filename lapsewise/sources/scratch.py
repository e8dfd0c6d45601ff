"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.files import Location
from lapsewise.sources.tables import write_table


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, which also becomes the folder for Spark's own checkpoints.

    Only a local session may leave the setting out: executors cannot share a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lapsewise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared checkpoint directory."""
    return f"{resolve_checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory that is deleted on exit, so that streaming jobs do not leak files per micro-batch."""
    with Location(spark, new_scratch_path(spark, purpose)).temporary() as temp_dir:
        yield temp_dir.path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory for the job's tables."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(frame: DataFrame, purpose: str = "table") -> DataFrame:
    """Write `frame` to a scratch table and read it back, giving downstream plans pruning and size statistics."""
    return write_table(frame, new_scratch_path(frame.sparkSession, purpose))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`, preserving its partitioning and the row order within each partition."""
    resolve_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_clean_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` and delete its upstream shuffle files, which Spark otherwise keeps until garbage collection."""
    checkpointed_df = checkpoint(frame)
    source_rdd = frame.rdd
    # Spark only cleans dependencies it has already resolved, and toDebugString() resolves the whole lineage.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
