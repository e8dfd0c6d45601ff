"""Token alignment between two tokenizers, for projecting labels, losses or embeddings across vocabularies.

Both tokenizers encode the text with a leading space. Byte offsets where both an A token and a B token end split the
tokens into groups that span the same bytes. The pair of tokens ending at such an offset is called a link.

In every link, one token is a suffix of the other. The number of distinct linked id pairs is therefore bounded by the
number of suffixes in the vocabularies (a few hundred thousand), regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.llm import merge_path
from lapsewise.llm.byte_tokenizers import ByteTokenizer
from lapsewise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    unpack_binary_array,
    build_binary_array,
)
from lapsewise.llm.workers import iter_block_slices, map_text_arrays
from lapsewise.sources.shipping import ship_library

# Columns that `TokenAligner.align` can add. Token and group indices are zero-based within each text.
COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int, n_bytes: int, group: int>>",
    "groups": "string",
    "links": "array<long>",
}

_MAX_BLOCK_BYTES = 2**19
_LINKS_PER_BLOCK = 2**20
_B_ID_MASK = 2**32 - 1


@dataclass(frozen=True)
class TokenAligner:
    """Aligns tokenizer `a` with `b` by merging their token end offsets in chunks of `steps_per_piece` steps."""

    a: ByteTokenizer
    b: ByteTokenizer
    steps_per_piece: int = merge_path.STEPS_PER_PIECE

    def align(
        self, docs: DataFrame, columns: Sequence[str] = tuple(COLUMNS)
    ) -> DataFrame:
        """Add the requested subset of `COLUMNS` without a shuffle.

        `overlaps` lists the indices of all token pairs that share bytes. `groups` lists the ids in each group,
        formatted as `a1,a2|b1;a3|b2,b3`. Each element of `links` is packed as `a_id * 2 ** 32 + b_id`.

        A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes. Other
        texts are aligned without truncation. Duplicate rows and rows without an id get no special handling. Other
        columns pass through unless an output column has the same name, and empty input gives empty output.
        """

        def align_block(texts: pa.BinaryArray) -> list[pa.Array]:
            block = _AlignedBlock(self, texts)
            return [getattr(block, name)() for name in columns]

        schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
        return map_text_arrays(docs, align_block, schema, _MAX_BLOCK_BYTES)


class _TokenizedBlock:
    """One tokenizer's output for a block: token `ids`, their byte offsets (`ends`), and per-text token `bounds`."""

    def __init__(
        self, ids: pa.ListArray, token_bytes: pa.BinaryArray, is_valid: np.ndarray
    ) -> None:
        self.ids = ids.filter(is_valid).flatten().to_numpy()
        self.ends = np.cumsum(
            pc.binary_length(token_bytes).to_numpy().take(self.ids), dtype=np.int32
        )
        self.bounds = lengths_to_offsets(
            pc.list_value_length(ids).to_numpy() * is_valid
        )


class _AlignedBlock:
    """A block of texts aligned in a single merge, with one method per entry in `COLUMNS`. Groups never span texts."""

    def __init__(self, aligner: TokenAligner, texts: pa.BinaryArray) -> None:
        a, b = aligner.a.encoder(), aligner.b.encoder()
        (a_ids, a_is_exact), (b_ids, b_is_exact) = a.encode(texts), b.encode(texts)
        is_valid = a_is_exact & b_is_exact & (pc.binary_length(texts).to_numpy() > 0)
        self._a = _TokenizedBlock(a_ids, a.token_bytes, is_valid)
        self._b = _TokenizedBlock(b_ids, b.token_bytes, is_valid)
        self._overlaps = merge_path.compute_overlaps(
            self._a.ends, self._b.ends, aligner.steps_per_piece
        )
        self._last_a, self._last_b = (
            self._overlaps.a[self._overlaps.links],
            self._overlaps.b[self._overlaps.links],
        )
        self._group_bounds = np.searchsorted(self._last_a, self._a.bounds)

    def n_a(self) -> pa.Array:
        return pa.array(np.diff(self._a.bounds), pa.int64())

    def n_b(self) -> pa.Array:
        return pa.array(np.diff(self._b.bounds), pa.int64())

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._group_bounds), pa.int64())

    def a_ids(self) -> pa.Array:
        return build_list_array(self._a.bounds, self._a.ids)

    def b_ids(self) -> pa.Array:
        return build_list_array(self._b.bounds, self._b.ids)

    def links(self) -> pa.Array:
        a_ids = self._a.ids[self._last_a]
        b_ids = self._b.ids[self._last_b]
        return build_list_array(
            self._group_bounds, a_ids.astype(np.int64) << 32 | b_ids
        )

    def overlaps(self) -> pa.Array:
        a, b, group, _ = self._overlaps
        bounds = np.searchsorted(a, self._a.bounds)

        def to_local_indices(
            indices: np.ndarray, text_offsets: np.ndarray
        ) -> np.ndarray:
            return indices - np.repeat(
                text_offsets[:-1].astype(np.int32), np.diff(bounds)
            )

        fields = {
            "a": to_local_indices(a, self._a.bounds),
            "b": to_local_indices(b, self._b.bounds),
            "n_bytes": np.diff(
                np.minimum(self._a.ends[a], self._b.ends[b]), prepend=np.int32(0)
            ),
            "group": to_local_indices(group, self._group_bounds),
        }
        return build_list_array(
            bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    def groups(self) -> pa.Array:
        a_entries = 3 * self._a.ids
        b_entries = 3 * self._b.ids
        a_entries[self._last_a] += 1
        b_entries[self._last_b] += 2
        # Each group lists its A ids and then its B ids, so the output switches side after each side's last token.
        switches_side = np.zeros(len(a_entries) + len(b_entries) + 1, bool)
        switches_side[self._last_a + np.append(-1, self._last_b)[:-1] + 2] = True
        switches_side[self._last_a + self._last_b + 2] = True
        is_b = np.logical_xor.accumulate(switches_side[:-1])
        entries = np.empty(len(is_b), np.int32)
        entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
            a_entries,
            b_entries,
        )

        offsets, data = unpack_binary_array(
            _build_id_strings(1 << int(entries.max(initial=0) // 3).bit_length()).take(
                entries
            )
        )
        group_strings = build_binary_array(
            offsets[self._a.bounds + self._b.bounds], data
        )
        return pc.binary_slice(group_strings, 0, -1).view(pa.string())


@lru_cache(maxsize=2)
def _build_id_strings(n_ids: int) -> pa.BinaryArray:
    """Build a lookup table of every decimal id followed by each of the three delimiters."""
    return pa.array(
        (f"{token_id}{delimiter}" for token_id in range(n_ids) for delimiter in ",|;"),
        pa.binary(),
    )


def count_token_links(aligned_df: DataFrame) -> DataFrame:
    """Count `links` across all rows by `a_id` and `b_id`, marking the highest `count` per B id with `is_best`.

    All tied pairs are marked as best. The best A ids form a mapping from B's vocabulary to A's.
    """
    counts_df = (
        aligned_df.select(F.explode("links").alias("link")).groupBy("link").count()
    )
    pairs_df = counts_df.selectExpr(
        "int(shiftright(link, 32)) AS a_id",
        f"int(link & {_B_ID_MASK}) AS b_id",
        "count",
    )
    return pairs_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def with_link_support(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add `n_best`, the number of a row's `links` marked best by `count_token_links`, and their overall `count_sum`.

    `count_sum` sums the counts of all the row's links. Links missing from `counts_df` contribute nothing, and null or
    empty `links` give zeros. The counts table is bounded by the vocabularies, so it is broadcast to avoid a shuffle.
    """
    spark = aligned_df.sparkSession
    ship_library(spark)
    packed_df = counts_df.selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id AS link",
        "bigint(is_best) AS n_best",
        "count",
    )
    broadcast_counts = spark.sparkContext.broadcast(
        packed_df.toArrow().combine_chunks()
    )

    @F.arrow_udf("n_best long, count_sum long")
    def compute_support(links: pa.Array) -> pa.Array:
        known_links, *metrics = broadcast_counts.value.columns
        metrics, sizes = [
            np.append(metric, 0) for metric in metrics
        ], pc.list_value_length(links).fill_null(0).to_numpy()
        totals = np.zeros((len(metrics), len(links)), np.int64)
        for block in iter_block_slices(sizes, _LINKS_PER_BLOCK):
            indices = (
                pc.index_in(links[block].flatten(), known_links)
                .fill_null(len(known_links))
                .to_numpy()
            )
            for total, metric in zip(totals, metrics):
                total[block] = np.diff(
                    np.append(0, np.cumsum(metric.take(indices)))[
                        lengths_to_offsets(sizes[block])
                    ]
                )
        return pa.StructArray.from_arrays(list(totals), ["n_best", "count_sum"])

    result = compute_support("links")
    return aligned_df.withColumns(
        {name: result[name] for name in ("n_best", "count_sum")}
    )


def project_values_to_b(
    aligned_df: DataFrame, input_col: str, output_col: str, additive: bool = False
) -> DataFrame:
    """Project the per-token values of A in `input_col` onto B's tokens using `overlaps`, and add them as `output_col`.

    Each B token gets the byte-weighted mean of the values it overlaps, which suits labels and masks. An `additive`
    value, such as a log-probability, is instead split evenly across its token's bytes, preserving each group's total.

    The result is null unless the row has exactly one value per A token. A null or NaN value gives null only for the B
    tokens it overlaps. No shuffle is needed, and other columns pass through unless they are named `output_col`.
    """
    ship_library(aligned_df.sparkSession)

    @F.arrow_udf("array<double>")
    def project_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for overlaps, values in batches:
            for block in iter_block_slices(
                pc.list_value_length(overlaps).fill_null(0).to_numpy(), _LINKS_PER_BLOCK
            ):
                yield _project_values(overlaps[block], values[block], additive)

    return aligned_df.withColumn(
        output_col,
        project_batches("overlaps", F.col(quoted(input_col)).cast("array<double>")),
    )


def _project_values(
    overlaps: pa.ListArray, values: pa.ListArray, additive: bool
) -> pa.ListArray:
    a, b, n_bytes = (
        overlaps.flatten().field(name).to_numpy() for name in ("a", "b", "n_bytes")
    )
    row_idx = np.repeat(
        np.arange(len(overlaps)), pc.list_value_length(overlaps).fill_null(0).to_numpy()
    )
    n_a, n_b = np.zeros((2, len(overlaps)), np.int32)
    np.maximum.at(n_a, row_idx, a + 1)
    np.maximum.at(n_b, row_idx, b + 1)
    is_valid = pc.list_value_length(values).fill_null(-1).to_numpy() == n_a

    # From here on, token indices are global across all valid rows.
    a_bounds = lengths_to_offsets(n_a * is_valid)
    b_bounds = lengths_to_offsets(n_b * is_valid)
    a, b, n_bytes = (
        column[is_valid[row_idx]]
        for column in (a_bounds[row_idx] + a, b_bounds[row_idx] + b, n_bytes)
    )
    normalize_by = a if additive else b
    weights = n_bytes / np.bincount(normalize_by, n_bytes)[normalize_by]
    projected = np.bincount(
        b, weights * values.filter(is_valid).flatten().to_numpy(zero_copy_only=False)[a]
    )
    return pa.ListArray.from_arrays(
        b_bounds,
        pa.array(projected, pa.float64(), from_pandas=True),
        mask=pa.array(~is_valid),
    )
