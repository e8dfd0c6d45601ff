"""Vectorised normalisation and pre-tokenization for a lower-casing word tokenizer, without a Python object per word.

Each character's lowercase form and class (letter, digit, whitespace or other) come from the tokenizer's own normaliser
and pre-tokenizer and are cached on first use. This avoids Unicode version mismatches between the two implementations.
"""

import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from lapsewise.llm.ragged import lengths_to_offsets, build_binary_array

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Required tokenizer settings: NFC, lowercasing, then splitting into contractions, letters, digits and punctuation.
PREPROCESSING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": "|".join(_CONTRACTIONS)
                    + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_UNMET, _SPACE, _LETTER, _MARK, _ALONE = range(5)

# Surrogates never occur in decoded text, so each can serve as a placeholder for one added token.
_SURROGATES = range(0xD800, 0xE000)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class WordSplitter:
    """Splits texts into the same words that a tokenizer with `PREPROCESSING_CONFIG` passes to its model.

    Attributes:
        added_ids: maps the placeholder of each added token, such as the end-of-text token, to its token id.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        added = tokenizer.get_added_tokens_decoder()
        self._stand_ins = {
            token.content: chr(_SURROGATES[index])
            for index, token in enumerate(added.values())
        }
        self.added_ids = dict(
            zip(
                (
                    word.encode(errors="surrogatepass")
                    for word in self._stand_ins.values()
                ),
                added,
            )
        )
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        self._compose = normalizers.NFC().normalize_str
        self._lower = normalizers.Lowercase().normalize_str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._lowered = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._kinds[_SURROGATES] = _ALONE

    def split(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the words of all UTF-8 texts as one flat array, and the offsets that delimit each text's words."""
        normalized = [
            self._composed(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        # Spaces separate the texts and pad the end, so the contraction lookahead stays in bounds.
        codes = _to_code_points(" ".join(["", *normalized, " "]))
        self._meet(np.unique(codes[self._kinds.take(codes) == _UNMET]).tolist())
        codes, char_classes = self._lowered.take(codes), self._kinds.take(codes)

        is_start = (char_classes != np.roll(char_classes, 1)) | (char_classes == _ALONE)
        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        for contraction in map(_to_code_points, _CONTRACTIONS):
            matches = apostrophes[
                (
                    codes[apostrophes[:, None] + np.arange(len(contraction))]
                    == contraction
                ).all(axis=1)
            ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        non_space = char_classes != _SPACE
        text = codes[non_space].tobytes().decode("utf-32-le", "surrogatepass")
        data = np.frombuffer(text.encode(errors="surrogatepass"), np.uint8)
        offsets = np.append(
            np.flatnonzero(data & 0xC0 != 0x80)[is_start[non_space]], len(data)
        )
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in normalized], np.int32)
        )
        return build_binary_array(offsets, data), np.searchsorted(
            np.flatnonzero(is_start & non_space), text_starts
        )

    def _composed(self, text: str) -> str:
        parts = self._around_added(text)
        parts[1::2] = map(self._stand_ins.get, parts[1::2])
        parts[::2] = (
            part if unicodedata.is_normalized("NFC", part) else self._compose(part)
            for part in parts[::2]
        )
        # U+0130 is the only character whose lowercase form has two code points.
        return "".join(parts).replace("İ", "İ".lower())

    def _meet(self, codes: list[int]) -> None:
        for code in codes:
            lowercase = self._lower(chr(code))
            n_words_doubled, n_words_after_letter = (
                len(self._pieces(prefix + lowercase)) for prefix in (lowercase, "a")
            )
            self._lowered[code] = ord(lowercase)
            self._kinds[code] = (
                _SPACE,
                _LETTER if n_words_after_letter == 1 else _MARK,
                _ALONE,
            )[n_words_doubled]
