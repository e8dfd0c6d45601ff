"""License detection: find candidates with a positional index of each notice's rarest words, then verify key phrases."""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import compress, count, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.license_notices import BASE_PHRASES, NOTICES, LicenseNotice
from lapsewise.llm.workers import map_texts

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Maximum shift from a word's expected position, to allow for e.g. copyright holder names or clause numbers.
POSITION_TOLERANCE = 5

# Matched weight at which confidence reaches 0.5: about three or four rare words, or ten common ones.
HALF_CONFIDENCE_WEIGHT = 30.0

_RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
    "score double, "
    "notices array<struct<label: string, first_word: long, last_word: long, coverage: double, weight: double>>"
)

Words = list[bytes]


def tokenize_license_text(text: bytes) -> Words:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class LicenseMatch(NamedTuple):
    """A detected notice. `weight` sums the IDF of its matched words; `coverage` is their share of its total IDF."""

    label: str
    first_word: int
    last_word: int
    coverage: float
    weight: float

    @property
    def score(self) -> float:
        """Confidence from 0 to 1. A license name alone may be coincidental, so it scores far below a full notice."""
        return self.coverage * self.weight / (self.weight + HALF_CONFIDENCE_WEIGHT)


class _NoticeTemplate(NamedTuple):
    label: str
    words: Words
    weights: list[float]
    key_phrases: list[tuple[bytes, ...]]
    min_votes: float


class _PhrasePositionIndex(dict):
    """Maps each phrase of license words to its sorted start positions in one text, computed on first access."""

    def __init__(self, words: Words, word_positions: list[int]) -> None:
        self._words = words
        for position in word_positions:
            self.setdefault((words[position],), []).append(position)

    def __missing__(self, phrase: tuple[bytes, ...]) -> list[int]:
        starts = self.get(phrase[:1], ())
        phrase_words = list(phrase)
        self[phrase] = [
            start
            for start in starts
            if self._words[start : start + len(phrase)] == phrase_words
        ]
        return self[phrase]

    def between(self, phrase: tuple[bytes, ...], start: int, stop: int) -> list[int]:
        """Return the start positions of `phrase` in the range [`start`, `stop`)."""
        positions = self[phrase]
        return positions[bisect_left(positions, start) : bisect_left(positions, stop)]


class LicenseIndex:
    """An inverted index with (notice, position) postings for the rarest words of each notice.

    Each rare license word in a text is looked up, and each of its postings votes for the implied start of a notice.
    Postings are intersected by summing the votes for each start. Enough words are indexed per notice that any match
    reaching `min_coverage` must meet a known vote threshold, so indexing only rare words causes no false negatives.
    """

    def __init__(
        self,
        idf: Mapping[bytes, float],
        notices: Sequence[LicenseNotice] = NOTICES,
        base_phrases: Mapping[str, str] = BASE_PHRASES,
        min_coverage: float = 0.75,
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._min_coverage = min_coverage
        self._base = [
            (tokenize_license_text(phrase.encode()), label)
            for phrase, label in base_phrases.items()
        ]
        self._templates: list[_NoticeTemplate] = []
        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for notice in notices:
            self._add(notice, idf)
        phrases = [
            phrase
            for template in self._templates
            for phrase in (template.words, *template.key_phrases)
        ]
        self._sought = frozenset().union(
            *phrases, *(phrase for phrase, _ in self._base)
        )
        self._rare = frozenset(self._postings) | {phrase[0] for phrase, _ in self._base}

    @classmethod
    def fit(
        cls, docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES, **options
    ) -> "LicenseIndex":
        """Build an index that weights the notices' words by their inverse document frequency over all of `docs`."""
        vocabulary = frozenset(
            word
            for notice in notices
            for word in tokenize_license_text(notice.wording.encode())
        )

        def extract_vocabulary_words(text: bytes) -> tuple:
            """Return the distinct vocabulary words in `text`, plus an empty sentinel used to count documents."""
            return ([b"", *vocabulary.intersection(tokenize_license_text(text))],)

        words = map_texts(
            docs.select("text"), extract_vocabulary_words, "words array<binary>"
        )
        counts = (
            words.select(F.explode_outer("words").alias("word")).groupBy("word").count()
        )
        doc_freq = {bytes(word): n_docs for word, n_docs in counts.collect()}
        n_docs = doc_freq.get(b"", 0)
        idf = {
            word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
            for word in vocabulary
        }
        return cls(idf, notices, **options)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan each full text and add license detection columns, without a shuffle. Word positions are zero-based.

        `n_base`, `first_word`, `last_word` and `base_labels` summarize all base phrase occurrences. `notices` holds
        the `LicenseMatch` results; where they overlap, the highest weight wins, with ties broken by notice order.
        `labels` is the sorted union of the labels from both, and `score` is the highest match score, or 0.

        Null or empty texts have no words or matches. Duplicate rows and rows with a null id are scanned normally, and
        empty input gives empty output. Other columns pass through unless their names collide with a result column.
        """
        return map_texts(docs, self._describe, _RESULT_SCHEMA)

    def _add(self, notice: LicenseNotice, idf: Mapping[bytes, float]) -> None:
        words = tokenize_license_text(notice.wording.encode())
        weights = [idf.get(word, 1.0) for word in words]
        max_missing_weight = (1 - self._min_coverage) * sum(weights)
        indexed_weight = 0.0
        for offset in sorted(range(len(words)), key=lambda offset: -weights[offset]):
            self._postings.setdefault(words[offset], []).append(
                (len(self._templates), offset)
            )
            indexed_weight += weights[offset]
            if indexed_weight > 2 * max_missing_weight:
                break
        key_phrases = [
            tuple(tokenize_license_text(phrase.encode()))
            for phrase in notice.key_phrases
        ]
        self._templates.append(
            _NoticeTemplate(
                notice.label,
                words,
                weights,
                key_phrases,
                indexed_weight - max_missing_weight - 1e-9,
            )
        )

    def _describe(self, text: bytes) -> tuple:
        words = tokenize_license_text(text)
        rare_positions = _find_word_positions(self._rare, words)
        base_hits = [
            (i, label)
            for i in rare_positions
            for phrase, label in self._base
            if words[i : i + len(phrase)] == phrase
        ]
        matches = _remove_overlapping_matches(self._matches(words, rare_positions))
        base_labels = {label for _, label in base_hits}
        return (
            len(words),
            len(base_hits),
            base_hits[0][0] if base_hits else None,
            base_hits[-1][0] if base_hits else None,
            sorted(base_labels),
            sorted(base_labels.union(match.label for match in matches)),
            max((match.score for match in matches), default=0.0),
            matches,
        )

    def _matches(
        self, words: Words, rare_positions: list[int]
    ) -> Iterator[LicenseMatch]:
        """Yield a match for each start position that meets a notice's vote threshold and passes verification."""
        votes: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
        for position in rare_positions:
            for template_id, offset in self._postings.get(words[position], ()):
                votes[template_id][position - offset] += self._templates[
                    template_id
                ].weights[offset]

        phrase_index = None
        for template_id, template_votes in sorted(votes.items()):
            template = self._templates[template_id]
            for start in _candidate_starts(template_votes, template):
                phrase_index = phrase_index or _PhrasePositionIndex(
                    words, _find_word_positions(self._sought, words)
                )
                if not all(phrase_index[phrase] for phrase in template.key_phrases):
                    break
                yield from self._verified(phrase_index, template, start)

    def _verified(
        self, phrase_index: _PhrasePositionIndex, template: _NoticeTemplate, start: int
    ) -> Iterator[LicenseMatch]:
        stop = start + len(template.words)
        if not all(
            phrase_index.between(
                phrase, start - POSITION_TOLERANCE, stop + POSITION_TOLERANCE
            )
            for phrase in template.key_phrases
        ):
            return
        weight, matched_positions = 0.0, []
        for expected, word, word_weight in zip(
            count(start), template.words, template.weights
        ):
            if candidates := phrase_index.between(
                (word,),
                expected - POSITION_TOLERANCE,
                expected + POSITION_TOLERANCE + 1,
            ):
                weight += word_weight
                matched_positions.append(
                    min(
                        (abs(position - expected), position) for position in candidates
                    )[1]
                )
        coverage = min(weight / sum(template.weights), 1.0)
        if coverage >= self._min_coverage - 1e-9:
            yield LicenseMatch(
                template.label,
                min(matched_positions),
                max(matched_positions),
                coverage,
                weight,
            )


def _candidate_starts(
    votes: Mapping[int, float], template: _NoticeTemplate
) -> Iterator[int]:
    """Yield starts with enough nearby votes. Fuzzy notices also try shifted starts, which may align better."""
    if sum(votes.values()) < template.min_votes:
        return
    shifts = (
        []
        if tuple(template.words) in template.key_phrases
        else range(-POSITION_TOLERANCE, POSITION_TOLERANCE + 1)
    )
    for start in [
        *sorted(votes),
        *sorted({start + shift for start in votes for shift in shifts} - votes.keys()),
    ]:
        if (
            sum(
                map(
                    votes.get,
                    range(start - POSITION_TOLERANCE, start + POSITION_TOLERANCE + 1),
                    repeat(0),
                )
            )
            >= template.min_votes
        ):
            yield start


def _find_word_positions(vocabulary: frozenset[bytes], words: Words) -> list[int]:
    return list(compress(count(), map(vocabulary.__contains__, words)))


def _remove_overlapping_matches(matches: Iterable[LicenseMatch]) -> list[LicenseMatch]:
    selected, covered_positions = [], set()
    for candidate in sorted(matches, key=lambda match: -match.weight):
        span = range(candidate.first_word, candidate.last_word + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(candidate)
    return sorted(selected, key=lambda match: match.first_word)
