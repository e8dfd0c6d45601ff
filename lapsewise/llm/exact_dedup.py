"""Streaming exact deduplication of documents, using on-disk keyed state that never expires."""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lapsewise.operators.frames import union_by_name
from lapsewise.operators.skew import clear_partitioning
from lapsewise.runtime import start_stream_with_rocksdb
from lapsewise.sources.batched import AppendTable
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import new_scratch_path, working_folder
from lapsewise.sources.tables import write_table

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_DEDUP_RESULT_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, sha256 binary, holder_id long, holder {_LOCATOR_TYPE}, other_text binary"

# Each bitmap takes 4 KB and covers 32,768 rows of a file, so this limits a broadcast to about 32 MB.
_MAX_BROADCAST_BITMAPS = 8_192


def normalized(text: str = "text") -> Column:
    """Return the text as bytes, collapsing each run of ASCII whitespace to one space and treating null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s\s+|[\t-\r]", " ").cast(
        "binary"
    )


class ExactDeduplicator:
    """Incrementally finds documents with identical `normalized` text in a directory of Parquet files.

    One stream reduces each new document to its digest, ID and locator (file and row index). A second stream stores
    the first-seen document for each digest, the `holder`, in RocksDB. Because this is an aggregation, any number of
    duplicates are combined map-side before the shuffle. When a document matches another document's digest, both
    texts are fetched by locator and compared byte for byte; no other text is shuffled or stored. Both streams resume
    from their checkpoints after a restart.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows are identified by
    locator, so a repeated row is a duplicate. A row with a null ID is kept only if none of its duplicates has an ID.
    Other columns are ignored, and empty input produces empty output. Input files must not change after they land.

    Args:
        source: a Parquet file or a directory of Parquet files.
        folder: the directory for streaming state and deduplication results.
        key_bytes: length of the SHA-256 prefix used as the state key. Shorter keys cause more hash collisions but
            do not affect correctness.
        files_per_batch: maximum files per micro-batch, which limits the work lost on failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        key_bytes: int = 16,
        files_per_batch: int = 20_000,
    ) -> None:
        self._spark = spark
        self._source = Location(spark, source).qualified()
        self._folder = folder
        self._key_bytes = key_bytes
        self._files_per_batch = files_per_batch
        self._verdicts = AppendTable(spark, f"{folder}/verdicts", _DEDUP_RESULT_SCHEMA)

    def catch_up(self) -> "ExactDeduplicator":
        """Process all files that have arrived since the last call."""
        key_bytes_file = Location(self._spark, self._folder) / "key_bytes.json"
        if not key_bytes_file.exists():
            key_bytes_file.write_json(self._key_bytes)
        elif key_bytes_file.read_json() != self._key_bytes:
            raise ValueError(
                f"the state in {self._folder} has keys of {key_bytes_file.read_json()} bytes"
            )

        # The file stream source only accepts a single file if its path is a glob pattern.
        source_glob = re.sub(r"([^/]+)$", r"{\1}", self._source)
        docs_df = self._stream(source_glob, _DOCUMENT_SCHEMA, recursiveFileLookup=True)
        digests_df = docs_df.select(
            "doc_id", _row_locator(), F.unhex(F.sha2(normalized(), 256)).alias("sha256")
        )
        self._drain(
            digests_df.writeStream.format("parquet").option(
                "path", f"{self._folder}/digests"
            ),
            "digesting",
        )

        incoming_df = self._stream(f"{self._folder}/digests", digests_df.schema)
        incoming_df = incoming_df.withColumn(
            "key", F.substring("sha256", 1, self._key_bytes)
        )
        timestamped_df = incoming_df.withColumn("batch_time", F.current_timestamp())
        first_seen_df = timestamped_df.groupBy("key").agg(
            F.min(F.struct("batch_time", "doc_id", "locator")).alias("first")
        )
        self._drain(
            union_by_name([incoming_df, first_seen_df])
            .writeStream.outputMode("update")
            .foreachBatch(self._judge),
            "state",
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return one deduplication result per document, computed at ingestion and never updated.

        `holder` and `holder_id` identify the first-seen document with the same digest, which may be the document
        itself. `other_text` holds the document's own normalized text on a hash collision and is otherwise null.
        """
        return self._verdicts.read()

    def groups(self) -> DataFrame:
        """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator`.

        In each duplicate group, the row with the lowest ID is kept regardless of arrival order.
        """
        results_df = self.verdicts().withColumn(
            "group", F.struct("holder", "other_text")
        )
        groups_df = results_df.groupBy("group").agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, locator)) AS keeper"),
            F.expr("count(*) AS group_size"),
        )
        return results_df.join(
            clear_partitioning(groups_df.filter("group_size > 1")), "group", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keeper.locator = locator, true) AS kept",
            "lower(hex(sha256)) AS text_sha256",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all source columns, including partition columns."""
        deduplicated_df = _rows_at(
            self._scan(),
            self.groups().filter("kept"),
            new_scratch_path(self._spark, "kept"),
        )
        return deduplicated_df.select("fields.*")

    def _stream(self, path: str, schema: StructType | str, **options) -> DataFrame:
        return self._spark.readStream.load(
            path, "parquet", schema, maxFilesPerTrigger=self._files_per_batch, **options
        )

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        query = start_stream_with_rocksdb(
            self._spark, writer.trigger(availableNow=True), f"{self._folder}/{name}"
        )
        query.awaitTermination()

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's results. Re-read it in the caller's session, as the stream's lacks skew handling."""
        with working_folder(self._spark, "dedup-batch") as work_dir:
            batch_df.write.parquet(f"{work_dir}/rows")
            staged_df = self._spark.read.schema(batch_df.schema).parquet(
                f"{work_dir}/rows"
            )
            first_seen_df = staged_df.dropna(subset="first").selectExpr(
                "key", "first.doc_id holder_id", "first.locator holder"
            )
            incoming_df = (
                staged_df.filter("first IS NULL")
                .join(first_seen_df, "key")
                .drop("key", "first")
            )
            incoming_df = write_table(incoming_df, f"{work_dir}/arrivals")

            compared_df = self._compare(
                incoming_df.filter("locator != holder").select("locator", "holder"),
                work_dir,
            )
            missing_file_sql = "raise_error('an input file has changed or gone: ' || holder.file || ' or ' || locator.file)"
            other_text_sql = f"if(locator = holder OR compared, other_text, {missing_file_sql}) AS other_text"
            results_df = incoming_df.join(compared_df, "locator", "left").selectExpr(
                *incoming_df.columns, other_text_sql
            )
            self._verdicts.append(batch_id, results_df)

    def _compare(self, matches_df: DataFrame, work_dir: str) -> DataFrame:
        """Compare the texts at each match's `locator` and `holder`. If they differ, `other_text` is the former."""
        locators_df = matches_df.selectExpr(
            "explode(array(locator, holder)) AS locator"
        )
        fetched_df = _rows_at(
            self._scan(_DOCUMENT_SCHEMA), locators_df, f"{work_dir}/wanted"
        )
        texts_df = write_table(
            fetched_df.select("locator", normalized("fields.text").alias("text")),
            f"{work_dir}/texts",
        )
        pairs_df = matches_df.join(
            texts_df.toDF("holder", "holder_text"), "holder"
        ).join(texts_df, "locator")
        return pairs_df.selectExpr(
            "locator", "nullif(text, holder_text) AS other_text", "true AS compared"
        )

    def _scan(self, schema: str | None = None) -> DataFrame:
        discover_partitions = schema is None and any(
            "=" in name for name in Location(self._spark, self._source).children()
        )
        return self._spark.read.load(
            self._source, "parquet", schema, recursiveFileLookup=not discover_partitions
        )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame with `ExactDeduplicator`, returning the retained rows unchanged.

    A full scan of a Parquet directory is read in place. Any other input is staged first so its rows have locators.
    """
    spark = docs_df.sparkSession
    work_dir = new_scratch_path(spark, "exact-dedup")
    source = _get_source_parquet_dir(docs_df)
    if source is None:
        source = f"{work_dir}/inbox"
        safe_col_names = [
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs_df.columns)
        ]
        docs_df.toDF(*safe_col_names).write.parquet(source)
    return (
        ExactDeduplicator(spark, source, work_dir)
        .catch_up()
        .kept_rows()
        .toDF(*docs_df.columns)
    )


def _get_source_parquet_dir(docs_df: DataFrame) -> str | None:
    """Return the flat Parquet directory that `docs_df` scans in full, if its path and column names allow locators."""
    is_scan = docs_df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    files = sorted(map(unquote, docs_df.inputFiles())) if is_scan else []
    if (
        not files
        or not all(file.endswith(".parquet") for file in files)
        or "_metadata" in map(str.lower, docs_df.columns)
    ):
        return None
    spark = docs_df.sparkSession
    source_dir = files[0].rpartition("/")[0]
    dir_files = [
        f"{source_dir}/{name}"
        for name in Location(spark, source_dir).children()
        if not name.startswith(("_", "."))
    ]
    can_read_in_place = dir_files == files and not re.search(
        r"[][*?{},=\\]", source_dir
    )
    return (
        source_dir
        if can_read_in_place and spark.read.parquet(source_dir).schema == docs_df.schema
        else None
    )


def _row_locator() -> Column:
    """Return a row's file path and index. The URI scheme is stripped, as streams and batch scans format it differently."""
    file_path = F.regexp_replace("_metadata.file_path", "^[^/]*/+", "/")
    return F.struct(
        file_path.alias("file"), F.col("_metadata.row_index").alias("row")
    ).alias("locator")


def _rows_at(scan_df: DataFrame, locators_df: DataFrame, work_dir: str) -> DataFrame:
    """Return `locator` and `fields` for the file scan rows listed in `locators_df`, without shuffling the scan.

    Only files containing requested rows are opened, and the locators are broadcast as bitmaps. If there are too many
    bitmaps for one broadcast, the files are processed in batches and each batch's rows are materialized.
    """
    block_sql = (
        "struct(locator.file, bitmap_bucket_number(locator.row + 1) AS number) AS block"
    )
    bit_pos_sql = "bitmap_bit_position(locator.row + 1)"
    is_bit_set_sql = f"getbit(int(conv(hex(substring(bitmap, int({bit_pos_sql} div 8) + 1, 1)), 16, 10)), int({bit_pos_sql} % 8)) = 1"
    bitmaps_df = locators_df.groupBy(F.expr(block_sql)).agg(
        F.expr(f"bitmap_construct_agg({bit_pos_sql}) AS bitmap")
    )
    bitmaps_df = write_table(bitmaps_df, f"{work_dir}/bitmaps")

    def fetch_rows(files: list[str]) -> DataFrame:
        rows_df = scan_df.filter(_row_locator()["file"].isin(files)).select(
            _row_locator(), F.struct("*").alias("fields")
        )
        file_bitmaps_df = F.broadcast(
            bitmaps_df.filter(F.col("block.file").isin(files))
        )
        return (
            rows_df.selectExpr("*", block_sql)
            .join(file_bitmaps_df, "block")
            .filter(is_bit_set_sql)
            .select("locator", "fields")
        )

    file_batches, n_bitmaps = defaultdict(list), 0
    for file, n_file_bitmaps in sorted(
        bitmaps_df.groupBy("block.file").count().collect()
    ):
        file_batches[n_bitmaps // _MAX_BROADCAST_BITMAPS].append(file)
        n_bitmaps += n_file_bitmaps
    if len(file_batches) <= 1:
        return fetch_rows(file_batches[0])
    fetched_table = AppendTable(scan_df.sparkSession, f"{work_dir}/fetched")
    for batch_id, files in file_batches.items():
        fetched_table.append(batch_id, fetch_rows(files))
    return fetched_table.read()
