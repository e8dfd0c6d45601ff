"""Token ids stored in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing the files below. All numbers are little-endian.

- `*.ids`: token ids only. Concatenated in manifest order, the shards hold all documents by ascending `doc_id`.
- `*.index`: one index partition, with the pilots of a minimal perfect hash, then an `INDEX_RECORD_DTYPE` per slot.
- `manifest.json`: the token id dtype and the names and sizes of those files. It is written last.

Each task attempt writes to a unique file name, and only files listed in the manifest belong to the store. Executor
failures and task retries therefore leave at worst some orphaned files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.llm import perfect_hash
from lapsewise.llm.perfect_hash import PILOT_DTYPE
from lapsewise.llm.vocabularies import TextEncoder
from lapsewise.llm.workers import iter_block_slices, utf8_bytes
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_library

# `offset` and `n_tokens` are measured in tokens, not bytes.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_MANIFEST_FILE = "manifest.json"
_SPARK_HASH_SEED = 42
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. `shards` and `index_parts` list each file's name and its token or key count."""

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    index_parts: list[tuple[str, int]]

    @classmethod
    def write(cls, docs: DataFrame, folder: str, encoder: TextEncoder) -> "TokenStore":
        """Tokenize all texts into a new store, writing one shard per partition of a single range shuffle.

        A null or empty text encodes to just the end token, and texts are never truncated. Every row is written.
        Rows with a null `doc_id` come last and are not indexed. Rows with the same `doc_id` are stored consecutively
        in a deterministic order, and the index points to the first. Other columns are ignored, and empty input
        produces an empty store.
        """
        spark = docs.sparkSession
        ship_library(spark)
        manifest = Location(spark, folder) / _MANIFEST_FILE
        if manifest.exists():
            raise FileExistsError(f"{folder} already holds a store")
        folder = Location(spark, folder).qualified()

        texts = docs.select(
            F.col("doc_id").cast("long"),
            utf8_bytes().alias("text"),
            F.spark_partition_id().alias("origin"),
        )
        sorted_texts = texts.orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
        ).drop("origin")
        locations = sorted_texts.mapInArrow(
            lambda batches: _write_shard(batches, folder, encoder),
            f"{_LOCATION_SCHEMA}, file string",
        )
        locations = materialize(locations, "token-places")
        shards = _to_dense_file_list(
            locations.groupBy("shard", "file").agg(F.sum("n_tokens")).collect()
        )

        n_partitions = max(len(shards), 1)
        first_location = F.min(F.struct("shard", "offset", "n_tokens")).alias("place")
        index_entries = (
            locations.dropna(subset="doc_id").groupBy("doc_id").agg(first_location)
        )
        by_partition = index_entries.select(
            _index_partition(n_partitions), "doc_id", "place.*"
        ).groupBy("part")
        index_files = by_partition.applyInArrow(
            lambda entries: _write_index(entries, folder),
            "part long, file string, n_keys long",
        )

        store = cls(
            folder,
            encoder.id_type,
            shards,
            _to_dense_file_list(index_files.collect(), n_partitions),
        )
        manifest.write_json(
            {name: value for name, value in asdict(store).items() if name != "folder"}
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open an existing store by reading its manifest."""
        location = Location(spark, folder)
        return cls(location.qualified(), **(location / _MANIFEST_FILE).read_json())

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes three reads: pilot, index record and token ids."""
        key_hash = (
            xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED)
            >> 1
        )
        file_name, n_keys = self.index_parts[key_hash % len(self.index_parts)]
        if not n_keys:
            return None
        fingerprints = perfect_hash.compute_fingerprints(np.array([doc_id]))
        with _open_input_file(self.folder, file_name) as index_file:
            pilot = _read_array(
                index_file,
                PILOT_DTYPE,
                perfect_hash.assign_buckets(fingerprints, n_keys)[0],
            )
            slot = perfect_hash.slots(fingerprints, pilot, n_keys)[0]
            (record,) = _read_array(
                index_file,
                INDEX_RECORD_DTYPE,
                slot,
                skip=perfect_hash.bucket_count(n_keys) * PILOT_DTYPE.itemsize,
            )
        if record["fingerprint"] != fingerprints[0]:
            return None
        with _open_input_file(
            self.folder, self.shards[record["shard"]][0]
        ) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def lookup(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset) and `token_ids` for each row of `keys` in the store.

        `token_ids` is an array, or binary uint32 values if `packed` is set. Only keys and locations are shuffled:
        first by index partition, then into shard order.
        """
        ship_library(keys.sparkSession)
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), F.spark_partition_id().alias("origin")
        ).dropna()
        sorted_keys = lookup_keys.select(
            "*", _index_partition(len(self.index_parts))
        ).orderBy("part", "doc_id", "origin")
        locations = materialize(
            sorted_keys.mapInArrow(self._find_places, _LOCATION_SCHEMA), "token-lookup"
        )
        by_shard = locations.withColumn("origin", F.spark_partition_id())
        by_shard = by_shard.repartitionByRange(
            max(len(self.shards), 1), "shard", "offset", "origin"
        )
        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(self._read_ids, packed), schema
        )

    def _find_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, key_batches in groupby(
            _split_batches_by_key(batches, "part"), itemgetter(0)
        ):
            file_name, n_keys = self.index_parts[partition_id]
            if not n_keys:
                continue
            with _open_input_file(self.folder, file_name) as index_file:
                pilots = _read_array(
                    index_file, PILOT_DTYPE, 0, perfect_hash.bucket_count(n_keys)
                )
                records = _read_array(
                    index_file, INDEX_RECORD_DTYPE, 0, n_keys, skip=pilots.nbytes
                )
            for _, keys in key_batches:
                fingerprints = perfect_hash.compute_fingerprints(
                    keys["doc_id"].to_numpy()
                )
                candidates = records[
                    perfect_hash.slots(
                        fingerprints,
                        pilots[perfect_hash.assign_buckets(fingerprints, n_keys)],
                        n_keys,
                    )
                ]
                fields = {
                    field: np.ascontiguousarray(candidates[field])
                    for field in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch({"doc_id": keys["doc_id"], **fields}).filter(
                    candidates["fingerprint"] == fingerprints
                )

    def _read_ids(
        self, packed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = np.cumsum([0, *(n_tokens for _, n_tokens in self.shards)])
        id_dtype = np.dtype(self.id_type)
        for shard, locations in _split_batches_by_key(batches, "shard"):
            offsets, lengths = (
                locations["offset"].to_numpy(),
                locations["n_tokens"].to_numpy(),
            )
            with _open_input_file(self.folder, self.shards[shard][0]) as shard_file:
                for block in iter_block_slices(lengths * id_dtype.itemsize):
                    id_arrays = [
                        _read_array(shard_file, id_dtype, *span)
                        for span in zip(offsets[block], lengths[block])
                    ]
                    token_ids = [
                        ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                        for ids in id_arrays
                    ]
                    starts = shard_starts[shard] + offsets[block]
                    yield pa.record_batch(
                        {
                            "doc_id": locations["doc_id"][block],
                            "start": starts,
                            "token_ids": token_ids,
                        }
                    )


def _index_partition(n_partitions: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_partitions).alias("part")


def _to_dense_file_list(
    files: list[tuple[int, str, int]], min_length: int = 0
) -> list[tuple[str, int]]:
    """Return `(name, size)` pairs indexed by partition id. Partitions without a file get size 0."""
    files_by_id = {partition_id: (name, size) for partition_id, name, size in files}
    return [
        files_by_id.get(partition_id, ("", 0))
        for partition_id in range(max(min_length, max(files_by_id, default=-1) + 1))
    ]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(key, slice)` for each run of equal values in `column`. Batches must be sorted by that column."""
    for batch in batches:
        for key, start, length in zip(
            *np.unique(batch[column].to_numpy(), return_index=True, return_counts=True)
        ):
            yield key, batch.slice(start, length)


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_input_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _file_system(folder)
    return file_system.open_input_file(f"{path}/{file_name}")


def _open_output_stream(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _file_system(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{file_name}", compression=None)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    buffer = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype, count)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    n_written = 0
    file_name = f"{shard:06}-{uuid.uuid4().hex[:12]}.ids"
    with _open_output_stream(folder, file_name) as shard_file:
        for batch in chain([first_batch], batches):
            for block in iter_block_slices(pc.binary_length(batch["text"]).to_numpy()):
                payloads = encoder.encode(batch["text"][block].to_pylist())
                shard_file.write(b"".join(payloads))
                lengths = (
                    np.array(list(map(len, payloads)), np.int32)
                    // np.dtype(encoder.id_type).itemsize
                )
                end_offsets = n_written + np.cumsum(lengths, dtype=np.int64)
                n_written = end_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "shard": np.full(len(end_offsets), shard, np.int32),
                        "offset": end_offsets - lengths,
                        "n_tokens": lengths,
                        "file": pa.repeat(file_name, len(end_offsets)),
                    }
                )


def _write_index(entries: pa.Table, folder: str) -> pa.Table:
    fingerprints = perfect_hash.compute_fingerprints(entries["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    records = np.empty(len(entries), INDEX_RECORD_DTYPE)
    slots = perfect_hash.slots(
        fingerprints,
        pilots[perfect_hash.assign_buckets(fingerprints, len(entries))],
        len(entries),
    )
    records["fingerprint"][slots] = fingerprints
    for field in ("offset", "shard", "n_tokens"):
        records[field][slots] = entries[field].to_numpy()

    partition_id = entries["part"][0].as_py()
    file_name = f"{partition_id:06}-{uuid.uuid4().hex[:12]}.index"
    with _open_output_stream(folder, file_name) as index_file:
        index_file.write(pilots.tobytes() + records.tobytes())
    return pa.table(
        {"part": [partition_id], "file": [file_name], "n_keys": [len(entries)]}
    )
