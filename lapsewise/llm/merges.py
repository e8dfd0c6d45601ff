"""Exact byte-pair encoding (BPE) of whole words. The lowest-ranked pair is merged first, leftmost on ties."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    unpack_binary_array,
)

# A vectorized batch is as slow as its longest word, so longer words use an equivalent per-word heap algorithm.
_MAX_VECTORIZED_WORD_BYTES = 48


def byte_to_unicode_table() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if visible, otherwise one from U+0100 upwards."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


class WordMerger:
    """Applies the ranked BPE merges of a byte-level vocabulary that marks word-final symbols with a suffix."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ) -> None:
        self._inner, self._last = (
            np.array([vocabulary[char + suffix] for char in byte_to_unicode_table()])
            for suffix in ("", end_of_word_suffix)
        )
        self._gap = max(vocabulary.values()) + 1
        self._no_rank = len(merges)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        rank_by_pair = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(rank_by_pair.items()), (2**62, self._no_rank)]
        ).T.copy()

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        is_long = pc.binary_length(words).to_numpy() > _MAX_VECTORIZED_WORD_BYTES
        short_ids = self._side_by_side(words.filter(~is_long))
        long_ids = pa.array(
            map(self._by_heap, words.filter(is_long).to_pylist()), short_ids.type
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _side_by_side(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in one flat array, each followed by a separator, applying one merge per word per iteration."""
        offsets, data = unpack_binary_array(words)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        lengths = np.diff(offsets) + 1
        symbols[last_indices] = self._last[data[last_indices]]
        symbols = np.insert(symbols, offsets[1:], self._gap)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while ranks.min(initial=self._no_rank) < self._no_rank:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(lengths)[:-1]
            )
            has_merge = best >> 32 < self._no_rank
            indices = best[has_merge] & 0xFFFFFFFF
            symbols[indices] = self._merged[ranks[indices]]
            symbols = np.delete(symbols, indices + 1)
            ranks = np.delete(ranks, indices + 1)
            lengths = lengths - has_merge
            indices -= np.arange(len(indices))
            for changed in (indices - 1, indices):
                ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return build_list_array(
            lengths_to_offsets(lengths - 1),
            symbols[symbols != self._gap].astype(np.int32),
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _by_heap(self, word: bytes) -> list[int]:
        """Encode one word using a linked list of symbols and a min-heap of pairs. Stale heap entries are skipped."""
        symbols = [
            *self._inner[list(word[:-1])].tolist(),
            int(self._last[word[-1]]),
            self._gap,
        ]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 1))

        def rank_at(index: int) -> int:
            return self._rank_of.get(
                symbols[index] << 32 | symbols[next_index[index]], self._no_rank
            )

        heap = sorted(rank_at(index) << 32 | index for index in range(len(word)))
        while heap and heap[0] >> 32 < self._no_rank:
            rank, index = divmod(heapq.heappop(heap), 2**32)
            if rank == rank_at(index):
                right = next_index[index]
                symbols[index], symbols[right] = int(self._merged[rank]), self._gap
                next_index[index], prev_index[next_index[right]] = (
                    next_index[right],
                    index,
                )
                for changed in {max(prev_index[index], 0), index}:
                    heapq.heappush(heap, rank_at(changed) << 32 | changed)
        return [symbol for symbol in symbols if symbol != self._gap]
