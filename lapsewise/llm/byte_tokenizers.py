"""Batch encoding with pretrained tokenizers whose tokens losslessly represent the bytes of a text.

Texts are split into segments at byte boundaries that no token can span, and only uncached segments are tokenized.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsewise.llm.merges import byte_to_unicode_table
from lapsewise.llm.ragged import (
    concat_lists,
    build_list_array,
    lengths_to_offsets,
    unpack_binary_array,
    build_binary_array,
)
from lapsewise.llm.word_table import PUNCTUATION_MARKS

_REMEMBERED_STRETCHES = 150_000
_SEGMENTS_PER_CALL = 4_096

# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_PROBE_TEXT = " Two  words,\tthen\n 'more' (of 12 them);\r\nit's naïve  東京. "


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE file from the `tokenizers` library or a SentencePiece BPE model, serialized with the job.

    Both prepend a space to the text. Special tokens are not added, and their strings are encoded as plain text.
    """

    content: bytes
    is_sentence_piece: bool

    @classmethod
    def load(cls, path: str) -> "ByteTokenizer":
        """Load a SentencePiece `.model` or a `tokenizers` `.json` file, rejecting tokenizers that alter plain text."""
        tokenizer = cls(Path(path).read_bytes(), path.endswith(".model"))
        encoder = tokenizer.encoder()
        ids, is_lossless = encoder.encode(pa.array([_PROBE_TEXT[1:].encode()]))
        if not is_lossless.all() or ids.to_pylist() != encoder.encode_each(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                f"the tokens of {path} do not spell out a text word by word"
            )
        return tokenizer

    def encoder(self) -> "BlockEncoder":
        """Return the per-process encoder, whose segment cache is reused across tasks."""
        return (
            _load_sentencepiece_encoder(self.content)
            if self.is_sentence_piece
            else _load_byte_level_encoder(self.content)
        )


class BlockEncoder:
    """A tokenizer wrapper with a bounded cache of encoded segments.

    Attributes:
        token_bytes: the bytes for each token ID.
        encode_each: the underlying tokenizer function, which maps strings to lists of token IDs.
    """

    def __init__(
        self,
        token_bytes: list[bytes],
        encode_each: Callable[[list[str]], list[list[int]]],
        can_split: np.ndarray,
    ) -> None:
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.encode_each = encode_each
        self._may_cut = can_split.ravel()
        self._stretches = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return the IDs of each space-prefixed text and whether they are lossless. Lossy segments are omitted."""
        offsets, data = unpack_binary_array(pc.binary_replace_slice(texts, 0, 0, " "))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._recalled(build_binary_array(boundaries, data))
        text_offsets = np.searchsorted(boundaries, offsets)
        lossy_indices = np.flatnonzero(pc.list_value_length(ids).to_numpy() == 0)
        return (
            concat_lists(ids, text_offsets),
            np.diff(np.searchsorted(lossy_indices, text_offsets)) == 0,
        )

    def _recalled(self, segments: pa.BinaryArray) -> pa.ListArray:
        if (
            len(self._stretches) > _REMEMBERED_STRETCHES
            or self._stretches.nbytes > 32 * _REMEMBERED_STRETCHES
        ):
            self._forget_half()
        n_cached = len(self._stretches)
        dict_array = pa.concat_arrays([self._stretches, segments]).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices.to_numpy()[n_cached:]
        batch_starts = range(n_cached, len(distinct), _SEGMENTS_PER_CALL)
        new_ids = [
            self._spelt(distinct.slice(start, _SEGMENTS_PER_CALL))
            for start in batch_starts
        ]
        use_counts = np.bincount(indices, minlength=len(distinct))
        use_counts[:n_cached] += self._uses
        self._stretches, self._ids, self._uses = (
            distinct,
            pa.concat_arrays([self._ids, *new_ids]),
            use_counts,
        )
        return self._ids.take(indices)

    def _forget_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._stretches, self._ids, self._uses = (
            self._stretches.take(most_used),
            self._ids.take(most_used),
            self._uses[most_used] // 2,
        )

    def _spelt(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs of each segment, or an empty list if they do not decode to the original bytes."""
        encoded = self.encode_each(
            [segment.decode(errors="replace") for segment in segments.to_pylist()]
        )
        lengths = np.fromiter(map(len, encoded), np.int32)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        decoded = pc.binary_join(
            build_list_array(lengths_to_offsets(lengths), self.token_bytes.take(ids)),
            b"",
        )
        is_lossless = pc.equal(decoded, segments).to_numpy(zero_copy_only=False)
        return build_list_array(
            lengths_to_offsets(lengths * is_lossless),
            ids[np.repeat(is_lossless, lengths)],
        )


@lru_cache(maxsize=2)
def _load_byte_level_encoder(content: bytes) -> BlockEncoder:
    pre_tokenizer = json.loads(content)["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        raise ValueError(
            "the tokens of this file do not spell out a text: it lacks the usual byte-level split"
        )
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_to_unicode_table())
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # The pre-tokenizer starts a new piece at whitespace after non-whitespace, and at punctuation after a letter.
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(whitespace.encode())] = True
    can_split[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()], :
    ] = False
    can_split[
        np.ix_(list(ascii_letters.encode()), list(PUNCTUATION_MARKS.encode()))
    ] = True
    token_bytes = [
        token.translate(unicode_to_byte).encode("latin-1", "ignore") for token in tokens
    ]
    return BlockEncoder(token_bytes, encode_batch, can_split)


@lru_cache(maxsize=2)
def _load_sentencepiece_encoder(content: bytes) -> BlockEncoder:
    model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
    token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            model.id_to_piece(list(range(model.vocab_size())))
        )
    ]
    # Merges only produce vocabulary pieces, so it is safe to split between characters never adjacent in any piece.
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    can_split[tuple(zip(*chain.from_iterable(map(pairwise, token_bytes))))] = False
    return BlockEncoder(
        token_bytes, lambda texts: model.encode(texts, num_threads=1), can_split
    )
