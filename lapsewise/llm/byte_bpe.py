"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

Two tokens are compatible if applying BPE to their concatenated bytes yields the same two tokens. A token sequence
is the BPE encoding of its bytes if and only if all adjacent pairs are compatible (Berglund and van der Merwe, 2023).
Each prefix of a piece therefore has exactly one such sequence, so a longest-match-first search with backtracking
visits each position only once.
"""

import base64
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.word_table import WordTable
from lapsewise.llm.workers import map_text_blocks
from lapsewise.sources.shipping import ship_library

# Pre-tokenizer for the public 50,000-token byte vocabularies: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. `regex` recognizes them, but tiktoken treats them as unassigned.
_NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)

_PAIR_CACHE_SIZE = 2**17


class PieceEncoder:
    """BPE encoder for one pre-tokenized piece. Tokens are stored as Latin-1 strings, one character per byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_leaves_apart)
        # Aho-Corasick reports end positions, so match in reverse to get start positions.
        self._reversed_tokens = ahocorasick.Automaton()
        for token in self._ranks:
            self._reversed_tokens.add_word(token[::-1], token)
        self._reversed_tokens.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }

    def encode(self, piece: bytes) -> list[int]:
        """Return the ranks of the tokens produced by repeatedly merging the lowest-ranked pair."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_matches = self._longest_matches(text)
        is_compatible = self._compatible
        next_shorter = self._next_shorter

        tokens, pos, candidate = [], 0, longest_matches[0]
        while pos < len(text):
            if not candidate:
                if not tokens:
                    raise ValueError(f"the vocabulary lacks a byte of {piece[:50]!r}")
                pos -= len(tokens[-1])
                candidate = next_shorter[tokens.pop()]
            elif not tokens or is_compatible(tokens[-1], candidate):
                tokens.append(candidate)
                pos += len(candidate)
                candidate = longest_matches[pos]
            else:
                candidate = next_shorter[candidate]
        return list(map(self._ranks.__getitem__, tokens))

    def _longest_matches(self, text: str) -> list[str]:
        """Return only the longest token starting at each position, including the end of the text, or "" if none."""
        matches = [""] * (len(text) + 1)
        last_pos = len(text) - 1
        for reversed_pos, token in self._reversed_tokens.iter(text[::-1]):
            # The automaton reports the longest match at each position first.
            if not matches[last_pos - reversed_pos]:
                matches[last_pos - reversed_pos] = token
        return matches

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _merge_leaves_apart(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while len(parts) > 1:
            rank, pos = min(
                (self._ranks.get(a + b, inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == [left, right]


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec backed by a rank file, where each line holds a base64 token and its rank (the token ID).

    The ranks are serialized with the job, so executors do not need the file. Neither encoding nor decoding shuffles.
    Duplicate rows and rows with a null ID get no special handling. Other columns pass through unless they share a
    name with an output column, and empty input produces empty output.
    """

    rank_file: bytes

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a codec from a rank file."""
        return cls(Path(path).read_bytes())

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add `token_ids` by encoding each `SPLIT_PATTERN` match in the full text. Null or empty text has no tokens.

        There are no special tokens. Ties between pairs are merged leftmost first. Letters and digits are classified
        according to Unicode 16, as in tiktoken.
        """
        return map_text_blocks(
            docs_df,
            lambda texts: list(zip(self._encode(texts))),
            "token_ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add `decoded`, the bytes for `token_ids`. It is null if `token_ids` is null or contains an unknown ID."""
        ship_library(encoded_df.sparkSession)

        @F.arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        return encoded_df.withColumn(
            "decoded", decode_ids(F.col("token_ids").cast("array<int>"))
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and then decode, using one Python worker per task instead of one for each step."""

        def encode_and_decode(texts: list[bytes]) -> list[tuple]:
            ids = self._encode(texts)
            return list(zip(ids, self._decode(pa.array(ids)).to_pylist()))

        return map_text_blocks(
            docs_df, encode_and_decode, "token_ids array<int>, decoded binary"
        )

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return _build_word_table(self.rank_file).encode(texts)

    def _decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        vocab_tokens, vocab_ids = _build_token_arrays(self.rank_file)
        token_bytes = vocab_tokens.take(pc.index_in(ids.values, vocab_ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes, mask=ids.is_null()), b""
        )


def _compile_split_pattern() -> regex.Pattern:
    """Compile `SPLIT_PATTERN`, excluding characters added after Unicode 16 from its letter and digit classes."""
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, f"[{category}--[{_NEWER_CHARACTERS}]]")
    return regex.compile(pattern, regex.VERSION1)


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = map(bytes.split, filter(None, rank_file.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _build_token_arrays(rank_file: bytes) -> tuple[pa.Array, pa.Array]:
    ranks = _parse_ranks(rank_file)
    return pa.array(ranks, pa.binary()), pa.array(ranks.values(), pa.int32())


@lru_cache(maxsize=1)
def _build_word_table(rank_file: bytes) -> WordTable:
    """Build a table that encodes words independently. This is safe because no split match crosses a word start."""
    encoder = PieceEncoder(_parse_ranks(rank_file))
    split = _compile_split_pattern().findall

    def encode_word(word: bytes) -> list[int]:
        return [
            rank
            for piece in split(word.decode(errors="replace"))
            for rank in encoder.encode(piece.encode())
        ]

    return WordTable(encode_word)
