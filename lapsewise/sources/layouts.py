"""Parquet writers with file layout guarantees: each key in a single file, or a global sort order across files."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import join_null_safe, union_by_name
from lapsewise.operators.ordering import number_rows
from lapsewise.operators.skew import hot_keys, split_hot_keys, clear_partitioning
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import checkpoint, materialize

MAX_KEYS_PER_FILE = 100_000

# Leaves headroom for uneven hash distribution.
_TARGET_FILL_RATIO = 0.9

# A key gets a dedicated file if it has more than 1 / _DEDICATED_FILE_DIVISOR of all rows.
_DEDICATED_FILE_DIVISOR = 32

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*\.parquet")


def write_one_file_per_partition(df: DataFrame, path: str) -> DataFrame:
    """Write partition n to the file `part-n-...`, overwriting `path`, and return a DataFrame over the written files."""
    df.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_buckets(
    rows: DataFrame,
    path: str,
    bucket_col: Column,
    n_buckets: int,
    order: Sequence[str],
    skewed_buckets: Sequence[int] = (),
) -> dict[int, str]:
    """Write each bucket as one sorted file and return the paths by bucket ID. Bucket 0 gets a file even if empty.

    Each of the `skewed_buckets` is sorted in parallel, then streamed through a single task to `<path>-<bucket ID>`.
    """

    def write_partitions(df: DataFrame, folder: str) -> dict[int, str]:
        write_one_file_per_partition(df, folder)
        matches = filter(
            None,
            map(
                _PART_FILE_PATTERN.fullmatch,
                Location(rows.sparkSession, folder).children(),
            ),
        )
        return {int(match[1]): f"{folder}/{match[0]}" for match in matches}

    regular_df = rows.filter(~bucket_col.isin(*skewed_buckets)).repartitionById(
        n_buckets, bucket_col
    )
    files = write_partitions(regular_df.sortWithinPartitions(*order), path)
    if skewed_buckets:
        sorted_df = checkpoint(
            materialize(
                rows.filter(bucket_col.isin(*skewed_buckets)), "crowded-rows"
            ).orderBy(bucket_col, *order)
        )
        for bucket_id in skewed_buckets:
            files[bucket_id] = write_partitions(
                sorted_df.filter(bucket_col == bucket_id).coalesce(1),
                f"{path}-{bucket_id}",
            )[0]
    return files


def estimate_output_file_count(scan_df: DataFrame) -> int:
    """Return an output file count that keeps files close to the input split size and uses all cores."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )


def ensure_min_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if it has so few splits that most would idle during expensive work."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, *scan_df.columns)
        if 4 * scan_df.rdd.getNumPartitions() <= cores
        else scan_df
    )


@dataclass(frozen=True)
class KeyedLayout:
    """A Parquet layout that keeps all rows of a key in a single file. Null is treated as one key.

    Regular keys share sorted files. Even a hot key must be written by a single task, so that task's work is kept
    minimal: the key's rows are sorted in parallel, then streamed into a dedicated file.

    Attributes:
        max_keys_per_file: limit on distinct keys per file, checked against the data instead of assuming even hashing.
        whole_hot_keys: if false, hot keys are exempt from the single-file guarantee. Their rows are written to many
            files without a shuffle, which is the only option for a key that is too large for one task.
    """

    max_keys_per_file: int = MAX_KEYS_PER_FILE
    whole_hot_keys: bool = True

    def __post_init__(self) -> None:
        if self.max_keys_per_file < 1:
            raise ValueError("max_keys_per_file must be positive")

    def write(
        self,
        scan_df: DataFrame,
        path: str,
        key: str,
        order: Sequence[str] = (),
        enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Rewrite a stored table in this layout, overwriting `path`, and return a DataFrame over the written files.

        Args:
            order: sort columns within each key.
            enrich: a row-wise transformation to apply before writing. A join on `key` reuses the layout's shuffle.
            keys: a smaller table containing every key to be written, which avoids counting the keys in `scan_df`.
        """
        keys = (scan_df if keys is None else keys).select(key).distinct()
        n_keys = keys.count()
        hot_key_values = hot_keys(scan_df, key, _DEDICATED_FILE_DIVISOR)
        regular_df, hot_df = split_hot_keys(scan_df, key, hot_key_values)

        n_files = max(
            estimate_output_file_count(scan_df),
            math.ceil(n_keys / (self.max_keys_per_file * _TARGET_FILL_RATIO)),
        )
        if n_keys <= self.max_keys_per_file or self._hashing_fits(keys, key, n_files):
            partitioned_df = enrich(regular_df.repartition(n_files, key)).repartition(
                n_files, key
            )
        else:
            assignments_df = number_rows(keys, [key]).select(
                key, (F.col("position") % n_files).cast("int").alias("_file")
            )
            partitioned_df = (
                join_null_safe(enrich(regular_df), assignments_df, [key])
                .repartitionById(n_files, "_file")
                .drop("_file")
            )

        hot_key_dfs = [enrich(hot_df)]
        if hot_key_values and self.whole_hot_keys:
            sorted_hot_df = checkpoint(
                materialize(enrich(hot_df), "hot-rows").orderBy(key, *order)
            )
            hot_key_dfs = [
                sorted_hot_df.filter(F.col(key).eqNullSafe(value)).coalesce(1)
                for value in hot_key_values
            ]
        output_df = union_by_name(
            [
                *hot_key_dfs,
                clear_partitioning(partitioned_df.sortWithinPartitions(key, *order)),
            ]
        )
        return write_one_file_per_partition(output_df, path)

    def _hashing_fits(self, keys: DataFrame, key: str, n_files: int) -> bool:
        key_counts_df = keys.groupBy(F.pmod(F.hash(key), F.lit(n_files))).count()
        return key_counts_df.filter(F.col("count") > self.max_keys_per_file).isEmpty()


DEFAULT_LAYOUT = KeyedLayout()


def write_globally_sorted(df: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write `df` with a `position` row number, so that reading the files in name order yields rows sorted by `order`.

    Spark pads file numbers to five digits, so this holds for up to 100,000 shuffle partitions.
    """
    return write_one_file_per_partition(
        number_rows(df, order).select("position", *df.columns), path
    )
