"""Bucketed catalog tables, for shuffle-free joins and bucket pruning on key lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.skew import (
    KeySplit,
    hot_keys,
    split_hot_keys,
    clear_partitioning,
)
from lapsewise.sources.files import Location

# Partition column that isolates the rows of hot keys.
IS_HOT = "is_hot_key"

MAX_BUCKETS = 100_000

# A key is hot if it has more rows than an average bucket, or more than 1 / _HOT_KEY_DIVISOR of all rows.
_HOT_KEY_DIVISOR = 32

_LAYOUT_FILE = "_LAYOUT.json"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table in the session catalog, bucketed by `key` and sorted within each file.

    Spark reads each bucket in a single task and cannot split it. Rows of `hot_keys` therefore go to a separate
    partition, which is written in parallel and which `split` reads as plain files. The layout metadata is stored with
    the data, so a later session can `open` the table without a metastore.
    """

    spark: SparkSession
    name: str
    path: str
    key: str
    hot_keys: list

    @classmethod
    def write(
        cls,
        df: DataFrame,
        name: str,
        path: str,
        key: str,
        n_buckets: int,
        sort_by: Sequence[str] = (),
    ) -> "BucketedTable":
        """Write `df`, overwriting any table with the same name or path. The key must be a string or numeric column."""
        folder = Location(df.sparkSession, path)
        hot_key_values = hot_keys(df, key, max(n_buckets, _HOT_KEY_DIVISOR))
        regular_df, hot_df = split_hot_keys(df, key, hot_key_values)
        # Repartitioning uses the same hash as bucketing, so each task writes one file.
        shuffled_df = clear_partitioning(regular_df.repartition(n_buckets, key))
        flagged_df = union_by_name(
            [
                shuffled_df.withColumn(IS_HOT, F.lit(False)),
                hot_df.withColumn(IS_HOT, F.lit(True)),
            ]
        )
        writer = (
            flagged_df.write.partitionBy(IS_HOT)
            .bucketBy(n_buckets, key)
            .sortBy(key, *sort_by)
        )
        writer.saveAsTable(
            name,
            "parquet",
            "overwrite",
            path=folder.qualified(),
            partitionOverwriteMode="static",
        )
        layout = {
            "columns": df.schema.toDDL(),
            "order": [key, *sort_by],
            "n_buckets": n_buckets,
            "hot_keys": hot_key_values,
        }
        (folder / _LAYOUT_FILE).write_json(layout)
        return cls(df.sparkSession, name, path, key, hot_key_values)

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str) -> "BucketedTable":
        """Register a fully written table in the catalog if needed. Raises if `name` belongs to a different table."""
        folder = Location(spark, path)
        if not (folder / _LAYOUT_FILE).exists():
            raise FileNotFoundError(f"{path} holds no finished bucketed table")
        layout = (folder / _LAYOUT_FILE).read_json()
        sort_columns = list(map(quoted, layout["order"]))
        location = folder.qualified()
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({layout["columns"]}, {IS_HOT} boolean) USING parquet
                PARTITIONED BY ({IS_HOT}) CLUSTERED BY ({sort_columns[0]}) SORTED BY ({", ".join(sort_columns)})
                INTO {layout["n_buckets"]} BUCKETS LOCATION :location""",
            {"name": name, "location": location},
        )
        details = {
            row[0]: row[1]
            for row in spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name]).collect()
        }
        location_matches = (
            "Location" in details
            and Location(spark, details["Location"]).qualified() == location
        )
        if not location_matches or details.get("Num Buckets") != str(
            layout["n_buckets"]
        ):
            raise ValueError(
                f"the catalog has another table named {name}; drop it or choose another name"
            )
        spark.catalog.recoverPartitions(name)
        return cls(spark, name, path, layout["order"][0], layout["hot_keys"])

    def read(self, keys: Sequence | None = None) -> DataFrame:
        """Read all rows, or only those of `keys` (which may include null) using bucket pruning."""
        return self._of(self.spark.table(self.name), keys).drop(IS_HOT)

    def split(self, keys: Sequence | None = None) -> KeySplit:
        """Like `read`, but return two parts: regular keys as a bucketed scan and hot keys as a splittable file scan."""
        regular_df = self._of(
            self.spark.table(self.name).filter(~F.col(IS_HOT)), keys
        ).drop(IS_HOT)
        if not any(keys is None or key in keys for key in self.hot_keys):
            return KeySplit(regular_df, regular_df.limit(0))
        hot_df = self.spark.read.schema(regular_df.schema).parquet(
            f"{self.path}/{IS_HOT}=true"
        )
        return KeySplit(regular_df, self._of(hot_df, keys))

    def _of(self, df: DataFrame, keys: Sequence | None) -> DataFrame:
        return df if keys is None else split_hot_keys(df, self.key, list(keys)).hot
