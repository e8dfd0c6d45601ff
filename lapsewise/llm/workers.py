"""Helpers for applying Python functions to a text column on the executors, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lapsewise.sources.shipping import ship_library

BLOCK_BYTES = 2**18

# For rows with per-token arrays. Spark's default batches of thousands of such rows take tens of megabytes in each of
# the Parquet reader, the Arrow writer and the Python worker.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def iter_block_slices(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `block_bytes`, so that intermediate results fit in memory."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // block_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def map_text_blocks(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence[tuple]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns in `schema` by applying `func`, which maps a block of UTF-8 texts to one tuple per text."""
    ship_library(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(pc.binary_length(texts).to_numpy()):
                yield pa.array(func(texts[block].to_pylist()), arrow_type)
            pa.default_memory_pool().release_unused()

    result = process_batches(utf8_bytes(text_col))
    return docs.withColumns({name: result[name] for name in result_type.names})


def map_texts(
    docs: DataFrame, func: Callable[[bytes], tuple], schema: str, text_col: str = "text"
) -> DataFrame:
    """Like `map_text_blocks`, but `func` takes a single text."""
    return map_text_blocks(docs, lambda texts: list(map(func, texts)), schema, text_col)


def map_text_arrays(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Like `map_text_blocks`, but `func` maps an Arrow array of texts to one array per column, for larger blocks."""
    ship_library(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(
                pc.binary_length(texts).to_numpy(), block_bytes
            ):
                yield pa.StructArray.from_arrays(func(texts[block]), fields=fields)
            pa.default_memory_pool().release_unused()

    result = process_batches(utf8_bytes())
    return docs.withColumns({name: result[name] for name in result_type.names})
