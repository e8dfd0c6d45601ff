"""Run a pipeline of corpus stages with checkpointing, so that an interrupted run can resume."""

from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.files import Location, fingerprint
from lapsewise.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named stages on `documents` in order, write each result to `output_dir`, and return the last.

    A completed stage writes a marker, `finished/<name>.json`, that records its output table, and later runs skip it.
    Nothing is overwritten: if an interrupted attempt left files in `<name>.parquet`, the next writes `<name>-2.parquet`.
    Raises ValueError if a marker was written for different input files or upstream stages. Changes to a stage's code
    are not detected, so use a new stage name or output directory after changing it.
    """
    input_paths = [table_path(data_dir, table) for table in _INPUT_TABLES]
    docs = spark.read.parquet(input_paths[0])
    lineage = [
        fingerprint(
            spark, [path for path in input_paths if Location(spark, path).exists()]
        )
    ]
    for name, stage in stages:
        marker = Location(spark, f"{output_dir}/finished/{name}.json")
        if not marker.exists():
            table = _unused_table_name(spark, output_dir, name)
            stage(spark, docs, data_dir).write.parquet(table_path(output_dir, table))
            marker.write_json({"origin": lineage, "table": table})
        metadata = marker.read_json()
        if metadata["origin"] != lineage:
            raise ValueError(f"the stage {name} in {output_dir} was run on other rows")
        docs = spark.read.parquet(table_path(output_dir, metadata["table"]))
        lineage.append(name)
    return docs


def _unused_table_name(spark: SparkSession, output_dir: str, stage_name: str) -> str:
    candidates = chain(
        [stage_name], (f"{stage_name}-{attempt}" for attempt in count(2))
    )
    return next(
        table
        for table in candidates
        if not Location(spark, table_path(output_dir, table)).exists()
    )
