"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Folds, batches and Newton iterations repeat the same plans. Cache their generated code, and skip
    # recording a Python call site for every column operator.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streams whose state never expires: store it in RocksDB on executor disks with bounded memory
# usage, and upload only each micro-batch's changelog to the checkpoint.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Partitions share the RocksDB memory budget. One that holds its write buffer after its batch starves those still
# running, which then flush tiny files until they hit a write stall. A local snapshot after each batch frees the buffer.
SNAPSHOT_EVERY_BATCH_SETTINGS = {
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1"
}

_STREAM_START_LOCK = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("lapsewise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block retains the overrides."""
    previous = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_stream_with_rocksdb(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    extra_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a stream with `ROCKSDB_STATE_SETTINGS` and `extra_settings`, then restore the session config."""
    with _STREAM_START_LOCK, settings(
        spark, {**ROCKSDB_STATE_SETTINGS, **(extra_settings or {})}
    ):
        return writer.start(checkpointLocation=checkpoint_path)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 16,
) -> list[Result]:
    """Apply `job` to each item in a thread pool and return the results in input order.

    Model fits are long chains of short Spark jobs, so a single fit leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
