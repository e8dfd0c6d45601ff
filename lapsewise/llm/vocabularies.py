"""Locate pretrained vocabulary files and encode text with the `tokenizers` library."""

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from lapsewise.llm.word_table import PUNCTUATION_MARKS, WordTable

# Latin-1 letters, which the composed Unicode normalization forms neither change nor combine.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))

_PROBE_TEXT = f"Two  words,\tthen\n'more' (of them). {_LETTERS}{PUNCTUATION_MARKS} {'! '.join(_LETTERS)} "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class _CachedWordEncoder:
    """A tokenizer with a per-word cache of token ids.

    For words made of plain letters, normalization and pre-tokenization reduce to a per-character mapping, yet cost
    more than the tokenizer's model. The mapping is therefore precomputed, and such words go directly to the model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenize = tokenizer.model.tokenize
        self._is_plain = re.compile(f"[{_LETTERS}]+").fullmatch
        self._respelling = {ord(letter): self._respelled(letter) for letter in _LETTERS}
        self.words = WordTable(self._encode_word)

    def whole(self, text: bytes) -> list[int]:
        """Encode a text with a single tokenizer call, bypassing the word cache."""
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def can_go_by_word(self) -> bool:
        """Return whether `words` matches `whole` on whitespace, letters, punctuation and added tokens inside words."""
        added_tokens_text = " ".join(
            f"a{token.content}a"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = (_PROBE_TEXT + added_tokens_text).encode()
        return self.words.encode([probe])[0].tolist() == self.whole(probe)

    def _respelled(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _encode_word(self, word: bytes) -> list[int]:
        decoded = word.lstrip().decode(errors="replace")
        if self._is_plain(decoded):
            return [
                token.id
                for token in self._tokenize(decoded.translate(self._respelling))
            ]
        return self.whole(word)


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> _CachedWordEncoder:
    return _CachedWordEncoder(definition)


@dataclass(frozen=True)
class TextEncoder:
    """A `tokenizers` wrapper that produces packed little-endian token ids, without adding special tokens.

    The tokenizer definition is serialized with the job, so executors do not need access to the file.

    Attributes:
        by_word: cache encodings per word. Only correct for tokenizers that split on whitespace and discard it.
    """

    definition: str
    end_id: int
    id_type: str
    by_word: bool

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> "TextEncoder":
        """Load a tokenizer file. Token ids are stored as uint16 if they all fit, otherwise as uint32."""
        definition = Path(path).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
            else "<u4"
        )
        if by_word and not _CachedWordEncoder(definition).can_go_by_word():
            raise ValueError(
                f"{path} keeps white space or splits words in other ways, so it cannot encode by word"
            )
        return cls(definition, end_id, id_type, by_word)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text without truncation and append `end_id`."""
        encoder = _get_word_encoder(self.definition)
        end_token = np.array([self.end_id], self.id_type).tobytes()
        encodings = (
            encoder.words.encode(texts) if self.by_word else map(encoder.whole, texts)
        )
        return [
            np.asarray(ids, self.id_type).tobytes() + end_token for ids in encodings
        ]
