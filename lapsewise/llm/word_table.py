"""A cache of token ids per word, with vectorised lookups over a block of texts.

Most words in a corpus repeat, so only a few percent need to reach the tokenizer. With a Python dictionary, the cache
hits would cost more than tokenizing the misses; here, hits never become Python objects.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Punctuation that often follows a word and that tokenizers never merge with its last letter.
PUNCTUATION_MARKS = ".,;:!?)#$%&*"

_SLOT_BITS = 19
_POOL_IDS = 2**22

# A key is a word's zero-padded bytes, with its length in the last byte. Words that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (
    np.where(np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1), 255, 0)
    .astype(np.uint8)
    .view("<u8")
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_OTHER, _SPACE, _MARK, _LETTER = range(4)
_BYTE_CLASS_TABLE = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _MARK
            if byte in PUNCTUATION_MARKS.encode()
            else _LETTER if byte.isalpha() else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)


def _word_start_mask(data: bytes) -> np.ndarray:
    """Flag the bytes where ASCII whitespace follows a non-space character, or punctuation follows a Latin-1 letter."""
    padded = b"   " + data
    codes = np.frombuffer(padded, np.uint8)
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASS_TABLE), np.uint8)
    curr_class = byte_classes[3:]
    prev_class = byte_classes[2:-1]
    prev1 = codes[2:-1]
    prev2 = codes[1:-2]
    prev3 = codes[:-3]
    # In UTF-8, non-ASCII whitespace has lead byte C2 or E1 to E3. C3 covers the letters, but also U+00D7 and U+00F7.
    maybe_after_space = (
        (prev_class == _SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = (prev_class == _LETTER) | (
        (prev2 == 0xC3) & (prev1 >> 6 == 2) & (prev1 | 0x20 != 0xB7)
    )
    return ((curr_class == _SPACE) & ~maybe_after_space) | (
        (curr_class == _MARK) & after_letter
    )


class WordTable:
    """A fixed-size, direct-mapped cache for a tokenizer that encodes each word independently.

    A word includes its leading whitespace. Each slot stores the full key, which rules out false hits, and a pointer to
    the word's ids in a shared pool. A collision evicts the existing entry, and the cache resets when the pool is full.
    """

    def __init__(self, encode_word: Callable[[bytes], list[int]]) -> None:
        self._encode_word = encode_word
        self._start_over()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if self._n_pooled > _POOL_IDS:
            self._start_over()
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pointers = self._places(data, boundaries[:-1], np.diff(boundaries))
        pool_offsets = pointers >> 32
        counts = pointers & 0xFFFFFFFF
        output_offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = self._pool.take(
            np.repeat(pool_offsets - output_offsets[:-1], counts)
            + np.arange(output_offsets[-1])
        )
        return np.split(
            ids, output_offsets[np.searchsorted(boundaries, text_offsets[1:])]
        )[:-1]

    def _start_over(self) -> None:
        self._slots = np.zeros((2**_SLOT_BITS, 4), "<u8")
        self._pool, self._n_pooled = np.empty(2 * _POOL_IDS, np.int32), 0

    def _places(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each word's pool pointer, packed as `offset << 32 | token_count`, encoding any cache misses."""
        key_lengths = np.minimum(lengths, _KEY_BYTES)
        windows = sliding_window_view(
            np.frombuffer(data + bytes(_KEY_BYTES), np.uint8), _KEY_BYTES
        )
        keys = windows[starts].view("<u8") & _KEY_MASKS.take(key_lengths, axis=0)
        keys.view(np.uint8)[:, -1] = key_lengths
        low, middle, high = keys.T
        slots = (
            ((high * _HASH_MULTIPLIER ^ middle) * _HASH_MULTIPLIER ^ low)
            * _HASH_MULTIPLIER
            >> 64 - _SLOT_BITS
        ).view(np.int64)

        entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (entries[0] != low) | (entries[1] != middle) | (entries[2] != high)
        )
        pointers = entries[3].astype(np.int64)
        spans = map(slice, starts[misses].tolist(), (starts + lengths)[misses].tolist())
        pointers[misses] = self._pooled(list(map(data.__getitem__, spans)))

        cacheable = misses[lengths[misses] < _KEY_BYTES]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [keys[to_insert], pointers[to_insert].view(np.uint64)]
        )
        return pointers

    def _pooled(self, words: list[bytes]) -> list[int]:
        """Append the token ids of each distinct word to the pool, and return a packed pointer for every input word."""
        distinct_words = dict.fromkeys(words)
        encodings = list(map(self._encode_word, distinct_words))
        counts = np.fromiter(map(len, encodings), np.int64)
        start, self._n_pooled = self._n_pooled, self._n_pooled + counts.sum()
        if self._n_pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._n_pooled)
        self._pool[start : self._n_pooled] = np.fromiter(
            chain.from_iterable(encodings), np.int32
        )
        pointer_by_word = dict(
            zip(
                distinct_words,
                ((start + np.cumsum(counts) - counts) << 32 | counts).tolist(),
            )
        )
        return list(map(pointer_by_word.__getitem__, words))
