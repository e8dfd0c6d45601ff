"""Parquet tables with idempotent writes, keyed by batch ID."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.operators.frames import join_null_safe, union_by_name
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.files import Location
from lapsewise.sources.layouts import write_sorted_buckets
from lapsewise.sources.tables import write_table

BatchId = int | str

INITIAL_BATCH = "initial"

_MAINTENANCE_BATCH = "upkeep"
# Each bucket is sorted by a single task, using about 250 bytes of memory per row.
_MAX_ROWS_PER_BUCKET = 2_000_000
_EMPTY_COMMIT = {
    "n_buckets": 0,
    "files": {},
    "changes": [],
    "covered": [],
    "properties": {},
}

_COMMIT_FILE_PATTERN = re.compile(r"\d+-([\w-]+)\.json")


def _batch_name(batch_id: BatchId) -> str:
    if not re.fullmatch(r"[\w-]+", str(batch_id)) or str(batch_id).startswith(
        _MAINTENANCE_BATCH
    ):
        raise ValueError(
            f"{batch_id!r} must have only letters, digits, '_' and '-', and not begin with {_MAINTENANCE_BATCH!r}"
        )
    return str(batch_id)


class AppendTable:
    """A table partitioned by batch. Rewriting a batch overwrites its partition.

    If `schema` is given, the table can be read before the first batch is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._path = path

    def _folder(self, batch_id: BatchId) -> str:
        return f"{self._path}/batch={_batch_name(batch_id)}"

    def append(self, batch_id: BatchId, rows: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame over the written files."""
        return write_table(rows, self._folder(batch_id))

    def read(self, batch_ids: Iterable[BatchId] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if self._schema is not None and not Location(self._spark, self._path).exists():
            return self._spark.read.schema(self._schema).parquet()
        if batch_ids is None:
            return self._spark.read.parquet(self._path).drop("batch")
        return self._spark.read.parquet(*map(self._folder, batch_ids))


class MergeTable:
    """A merge-on-read table in which each batch stores only its inserted rows and deleted keys.

    A batch writes its changes to new folders, then writes one small commit file. That file also marks the batch as
    applied, so commits are atomic: a failure at any point leaves either the old or the new version. Reads merge the
    changes with one join on key and batch sequence number. Rows are rewritten only by `compact`. Concurrent writers
    are not supported. Files are never deleted; `unused_files` lists those that a retention job may remove.

    Args:
        bucket_by: bucketing columns. After `compact`, rows with equal values in them are in the same file.
        min_buckets: minimum number of buckets that `compact` writes. It writes more if the row count requires it.
        sort_by: sort columns within each file, applied after `bucket_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str],
        min_buckets: int = 1,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._commits = Location(spark, path) / "commits"
        self._data = Location(spark, path) / "data"
        self._bucket_by = list(bucket_by)
        self._min_buckets = min_buckets
        self._order = [*bucket_by, *sort_by]

    def _commit_files(self) -> dict[str, str]:
        return {
            match[1]: match[0]
            for match in map(_COMMIT_FILE_PATTERN.fullmatch, self._commits.children())
            if match
        }

    def _commit(self, batch_id: BatchId | None = None) -> dict:
        files = self._commit_files()
        if not files:
            return {"bucket_by": self._bucket_by, **_EMPTY_COMMIT}
        return (
            self._commits
            / (max(files.values()) if batch_id is None else files[str(batch_id)])
        ).read_json()

    def batches(self) -> list[str]:
        """Return the IDs of the applied batches in commit order."""
        return [
            name
            for name in self._commit_files()
            if not name.startswith(_MAINTENANCE_BATCH)
        ]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether a batch has been applied, either directly or through another batch's `covers`."""
        return (
            str(batch_id) in self._commit_files()
            or str(batch_id) in self._commit()["covered"]
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties recorded by the latest batch, or an empty dict before the first commit."""
        return self._commit()["properties"]

    def read(self, after_batch: BatchId | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the commit of `after_batch`."""
        commit = self._commit(after_batch)
        if "schema" not in commit:
            raise FileNotFoundError(
                f"no batch has been committed to {self._commits.path}"
            )
        return self._overlaid(commit, commit["files"].values())

    def unused_files(self) -> list[str]:
        """List superseded data files and orphan files left by uncommitted batches."""
        commit = self._commit()
        in_use = {*commit["files"].values(), *chain.from_iterable(commit["changes"])}
        folders = (folder for folder in self._data.children() if folder not in in_use)
        candidates = (
            f"{folder}/{name}"
            for folder in folders
            for name in (self._data / folder).children()
        )
        return [
            f"{self._data.path}/{file}"
            for file in candidates
            if file.endswith(".parquet") and file not in in_use
        ]

    def upsert(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        key: Sequence[str],
        covers: Iterable[BatchId] = (),
    ) -> None:
        """Insert `rows`, replacing existing rows with the same `key`. `rows` is evaluated only once."""
        self.merge(
            batch_id,
            delete=lambda inserted_df: inserted_df.select(*key),
            insert=rows,
            covers=covers,
        )

    def merge(
        self,
        batch_id: BatchId,
        *,
        delete: DataFrame | Callable[[DataFrame], DataFrame] | None,
        insert: DataFrame,
        covers: Iterable[BatchId] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Delete the rows matching `delete` and add `insert`. Does nothing if `batch_id` is already applied.

        `delete` must have the same columns in every batch, and may be a function of the inserted rows as written.
        `covers` lists the IDs of the source batches that this batch combines.
        """
        commit = self._commit()
        if commit["bucket_by"] != self._bucket_by:
            raise ValueError(
                f"{self._data.path} is bucketed by {commit['bucket_by']}, not {self._bucket_by}"
            )
        if self.has(_batch_name(batch_id)):
            return
        if "schema" in commit:
            insert = insert.select(*StructType.fromJson(commit["schema"]).names)
        commit |= {
            "schema": insert.schema.jsonValue(),
            "changes": [
                *commit["changes"],
                self._write_changes(
                    batch_id, insert, delete if "schema" in commit else None
                ),
            ],
            "covered": [*commit["covered"], *map(str, covers)],
            "properties": dict(properties or {}),
        }
        self._record(batch_id, commit)

    def compact(self) -> None:
        """Merge all pending changes into the bucket files, rewriting only the affected buckets."""
        commit = self._commit()
        if not commit["changes"]:
            return
        files, change_dfs, unchanged_files = (
            commit["files"],
            [self._inserted(commit), self._deleted(commit)],
            {},
        )
        n_buckets = commit["n_buckets"] or self._min_buckets
        # The physical row count needs no join, and is usually enough to show that no more buckets are needed.
        stored_df = union_by_name([self._read(commit, files.values()), change_dfs[0]])
        n_stored, skewed_buckets = stored_df.count(), []
        if n_stored > n_buckets * _MAX_ROWS_PER_BUCKET:
            n_buckets = max(
                n_buckets, math.ceil(self.read().count() / _MAX_ROWS_PER_BUCKET)
            )

        change_dfs = [df for df in change_dfs if df is not None]
        if (
            files
            and n_buckets == commit["n_buckets"]
            and set(self._bucket_by) <= set(change_dfs[-1].columns)
        ):
            buckets_df = (
                union_by_name(change_dfs).select(self._bucket(n_buckets)).distinct()
            )
            changed_buckets = {str(bucket) for (bucket,) in buckets_df.collect()}
            unchanged_files = {
                bucket: file
                for bucket, file in files.items()
                if bucket not in changed_buckets
            }
        merged_df = self._overlaid(
            commit,
            (file for bucket, file in files.items() if bucket not in unchanged_files),
        )

        if n_stored > 2 * _MAX_ROWS_PER_BUCKET:
            sizes_df = (
                stored_df.groupBy(self._bucket(n_buckets))
                .count()
                .filter(F.col("count") > 2 * _MAX_ROWS_PER_BUCKET)
            )
            skewed_buckets = [
                bucket
                for bucket, _ in sizes_df.collect()
                if str(bucket) not in unchanged_files
            ]
        name = _add_unique_suffix(_MAINTENANCE_BATCH)
        folder = f"{self._data.path}/"
        paths = write_sorted_buckets(
            merged_df,
            folder + name,
            self._bucket(n_buckets),
            n_buckets,
            self._order,
            skewed_buckets,
        )
        files = {
            str(bucket): path.removeprefix(folder) for bucket, path in paths.items()
        } | unchanged_files
        self._record(
            name, commit | {"n_buckets": n_buckets, "files": files, "changes": []}
        )

    def _write_changes(
        self, batch_id: BatchId, insert: DataFrame, delete: DataFrame | Callable | None
    ) -> list[str | None]:
        """Write the inserted rows and the deleted keys, and return their folder names."""
        name = _add_unique_suffix(batch_id)
        inserted_df = write_table(insert, f"{self._data.path}/{name}")
        if delete is None:
            return [name, None]
        write_table(
            (delete(inserted_df) if callable(delete) else delete).distinct(),
            f"{self._data.path}/{name}-deleted",
        )
        return [name, f"{name}-deleted"]

    def _record(self, name: BatchId, commit: dict) -> None:
        (self._commits / f"{len(self._commit_files()):010}-{name}.json").write_json(
            commit
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(n_buckets)).cast("int")

    def _read(self, commit: dict, files: Iterable[str]) -> DataFrame:
        paths = [f"{self._data.path}/{file}" for file in files]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    def _numbered(
        self, folders: Mapping[str, int], schema: StructType, column: str
    ) -> DataFrame:
        """Read all `folders` in a single scan, adding each row's folder sequence number as `column`."""
        df = self._spark.read.schema(schema).parquet(
            *(f"{self._data.path}/{folder}" for folder in folders)
        )
        map_entries = ", ".join(
            f"'{folder}', {seq_no}" for folder, seq_no in folders.items()
        )
        folder_sql = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        return df.withColumn(column, F.expr(f"map({map_entries})[{folder_sql}]"))

    def _inserted(self, commit: dict) -> DataFrame:
        folders = {
            folder: seq_no for seq_no, (folder, _) in enumerate(commit["changes"], 1)
        }
        return self._numbered(
            folders, StructType.fromJson(commit["schema"]), "_written_in"
        )

    def _deleted(self, commit: dict) -> DataFrame | None:
        """Return each deleted key with the sequence number of its latest delete, or None if there are no deletes."""
        folders = {
            folder: seq_no
            for seq_no, (_, folder) in enumerate(commit["changes"], 1)
            if folder
        }
        if not folders:
            return None
        schema = self._spark.read.parquet(
            f"{self._data.path}/{max(folders, key=folders.get)}"
        ).schema
        keys_df = self._numbered(folders, schema, "_deleted_in")
        return clear_partitioning(
            keys_df.groupBy(*schema.names).agg(
                F.max("_deleted_in").alias("_deleted_in")
            )
        )

    def _overlaid(self, commit: dict, files: Iterable[str]) -> DataFrame:
        """Read the given bucket files and apply all pending inserts and deletes."""
        df = self._read(commit, files)
        deleted_df = self._deleted(commit)
        if commit["changes"]:
            df = df.withColumn("_written_in", F.lit(0)).unionByName(
                self._inserted(commit)
            )
        if deleted_df is not None:
            joined_df = join_null_safe(df, deleted_df, deleted_df.columns[:-1], "left")
            df = joined_df.filter("_written_in >= coalesce(_deleted_in, 0)")
        return df.drop("_written_in", "_deleted_in")


def _add_unique_suffix(name: BatchId) -> str:
    return f"{name}-{uuid.uuid4().hex[:8]}"
