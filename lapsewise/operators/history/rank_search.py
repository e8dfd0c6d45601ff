"""Vectorized selection of values by rank within pages of counts, batched over many pages and searches.

A page's counts are sorted by time, so those visible to a search form a contiguous range. Value ranks are partitioned
bit by bit, as in a wavelet matrix (Claude and Navarro, 2012): prefix sums give the number of rows in the range that
fall in the lower half, and the search descends into the half that contains its rank.

Searches are streamed. A task holds one block of rows and one page of counts, however many dates are queried.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.history.spec import DAY
from lapsewise.operators.skew import repartition_without_coalescing
from lapsewise.sources.shipping import ship_library

_ROWS_PER_BLOCK = 2**16


def search_pages(
    rows: DataFrame, page_cols: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns of each search over a non-empty range, with the `_value` it selects from its page.

    `page_cols` identify a page. Each input row is either a count of `_n` occurrences of a `_value`, effective from its
    `DAY`, or a search over the counts up to its `DAY`. A search specifies either a 1-based `_rank` or a quantile level
    in `_share`. A negative count retracts earlier counts.
    """
    ship_library(rows.sparkSession)
    page_window = Window.partitionBy(*page_cols).orderBy(DAY, F.isnull("_n"))
    ordered = repartition_without_coalescing(rows, *page_cols).withColumn(
        "_opens_page", F.row_number().over(page_window) == 1
    )
    rows_per_block = _ROWS_PER_BLOCK
    output_cols = list(kept)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover_counts = []
        for block in _chunk_batches(batches, rows_per_block):
            results, counts = _resolve_block_searches(
                pa.Table.from_batches([*carryover_counts, *block]), output_cols
            )
            carryover_counts = counts.combine_chunks().to_batches()
            yield from results.to_batches()

    search_input = ordered.select(
        *kept, "_opens_page", "_n", "_value", "_rank", "_share"
    )
    return search_input.mapInArrow(
        search_partition, rows.select(*kept, "_value").schema
    )


def with_expanding_quantiles(
    rows: DataFrame, place: str, quantile_levels: Mapping[str, float]
) -> DataFrame:
    """Replace each double column in `quantile_levels` with that quantile of its non-null values in the key's prior rows.

    `rows` must come directly from a window partitioned by key, sorted by the 1-based row number column `place`.
    """
    ship_library(rows.sparkSession)
    rows_per_block = _ROWS_PER_BLOCK
    levels_by_column = dict(quantile_levels)

    def compute_partition_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover_values = dict.fromkeys(levels_by_column, pa.array([], pa.float64()))
        for block in map(
            pa.Table.from_batches, _chunk_batches(batches, rows_per_block)
        ):
            row_numbers = block[place].to_numpy()
            for name, level in levels_by_column.items():
                values = pa.concat_arrays([carryover_values[name], *block[name].chunks])
                ends = np.arange(len(carryover_values[name]), len(values))
                quantiles = _compute_range_quantiles(
                    values, ends - row_numbers + 1, ends, level
                )
                block = block.set_column(
                    block.schema.get_field_index(name), name, quantiles
                )
                carryover_values[name] = values[-int(row_numbers[-1]) :]
            yield from block.to_batches()

    return rows.mapInArrow(compute_partition_quantiles, rows.schema.toNullable())


def _compute_range_quantiles(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray, level: float
) -> pa.Array:
    n_rows = values.is_valid().cast(pa.int64()).to_numpy()
    cumulative_counts = _prefix_sums(n_rows)
    range_counts = cumulative_counts[ends] - cumulative_counts[starts]
    quantiles = np.zeros(len(ends))
    has_values = range_counts > 0
    positions = (range_counts[has_values] - 1) * level
    quantiles[has_values] = _interpolate_at_ranks(
        values.fill_null(0.0).to_numpy(),
        n_rows,
        starts[has_values],
        ends[has_values],
        positions,
    )
    return pa.array(quantiles, mask=~has_values)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= n_rows:
            yield block
            block = []
    if sum(map(len, block)):
        yield block


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(terms))


def _resolve_block_searches(
    rows: pa.Table, kept: list[str]
) -> tuple[pa.Table, pa.Table]:
    """Return a block's search results and the counts of its last page, which may continue into the next block."""
    is_count = rows["_n"].is_valid().to_numpy()
    counts = rows.filter(is_count)
    searches = rows.filter(~is_count)
    count_offsets = _prefix_sums(is_count)[:-1]
    page_starts = np.maximum.accumulate(count_offsets * rows["_opens_page"].to_numpy())
    starts = page_starts[~is_count]
    ends = count_offsets[~is_count]
    n_rows = counts["_n"].to_numpy()

    cumulative_counts = _prefix_sums(n_rows)
    range_counts = cumulative_counts[ends] - cumulative_counts[starts]
    ranks = searches["_rank"].fill_null(0).to_numpy()
    has_values = range_counts > 0
    positions = np.where(
        ranks > 0, ranks - 1, (range_counts - 1) * searches["_share"].to_numpy()
    )[has_values]
    values = _interpolate_at_ranks(
        counts["_value"].to_numpy(),
        n_rows,
        starts[has_values],
        ends[has_values],
        positions,
    )
    return searches.select(kept).filter(has_values).append_column(
        "_value", [values]
    ), counts.slice(page_starts[-1])


def _interpolate_at_ranks(
    values: np.ndarray,
    n_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Like `_select_at_ranks`, but interpolate linearly between adjacent ranks for fractional `positions`."""
    low, high = _select_at_ranks(
        values,
        n_rows,
        starts,
        ends,
        np.array([np.floor(positions), np.ceil(positions)], np.int64),
    )
    with np.errstate(invalid="ignore"):
        return np.where(
            low == high, low, low * (1 - positions % 1) + high * (positions % 1)
        )


def _select_at_ranks(
    values: np.ndarray,
    n_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the values at 0-based `positions` in each sorted range of `values`, each repeated `n_rows` times."""
    distinct, codes = np.unique(values, return_inverse=True)
    selected_codes = np.zeros_like(positions)
    for bit in reversed(range(max(len(distinct) - 1, 0).bit_length())):
        is_low = (codes >> bit) & 1 == 0
        low_offsets, cumulative_low_rows = _prefix_sums(is_low), _prefix_sums(
            n_rows * is_low
        )
        n_low = cumulative_low_rows[ends] - cumulative_low_rows[starts]
        in_upper_half = n_low <= positions
        positions = positions - n_low * in_upper_half
        selected_codes = 2 * selected_codes + in_upper_half

        # Move the lower half to the front. The partition is stable, so each range stays contiguous.
        high_offsets = low_offsets[-1] + np.arange(len(low_offsets)) - low_offsets
        starts, ends = (
            np.where(in_upper_half, high_offsets[bound], low_offsets[bound])
            for bound in (starts, ends)
        )
        order = np.argsort(~is_low, kind="stable")
        codes, n_rows = codes[order], n_rows[order]
    return distinct[selected_codes]
