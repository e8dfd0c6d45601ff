"""Text statistics for detecting short, noisy and repetitive documents."""

from collections import Counter
from typing import NamedTuple

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"


class TextCounts(NamedTuple):
    """Word, symbol and repetition counts for a text. Words are delimited by ASCII whitespace.

    Attributes:
        word_chars: number of code points in words.
        n_symbols: number of characters that are in `SYMBOLS`.
        n_dup_lines: number of non-blank lines that duplicate an earlier line.
        n_repeat_words: number of words in trigrams that occur more than once, including the first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count_text(text: bytes) -> TextCounts:
    """Compute `TextCounts` over an entire UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text.translate(None, WHITE_SPACE).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))
