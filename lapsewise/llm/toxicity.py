"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context."""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import compress, count, filterfalse
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyMatcher, Match
from lapsewise.llm.learning import fit_logistic, sample_labelled_docs, sigmoid
from lapsewise.llm.near_copies import with_near_duplicate_groups
from lapsewise.llm.workers import map_texts
from lapsewise.operators.frames import explode_literals, union_by_name
from lapsewise.sources.scratch import materialize

# Markers of reported speech and of direct address, in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quote quoted word term slur insult "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine bist tu toi vous tú eres usted".split()
)

CONTEXT_WORDS = 4
PASSAGE_WORDS = 50

# Multipliers applied to a hit's weight.
_PER_EDIT = 0.6
_PER_DOUBTFUL_EDIT = 0.45
_QUOTED = 0.2
_REPORTED = 0.4
_ADDRESSED = 1.5

# Prior log-odds coefficients: the intercept (no hits), then the slopes of the passage and density features.
_PRIOR_COEFFICIENTS = (-3.0, 2.0, 2.0)

_N_FOLDS = 4
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_FORMS_PER_STEM = 3

# SQL predicates for the toxic and clean classes: one per held-out fold, plus one for the full sample.
_FOLD_FILTERS = {
    f"{class_name}_{held_out_fold}": f"label = {label} AND fold != {held_out_fold}"
    for class_name, label in (("toxic", 1), ("clean", 0))
    for held_out_fold in range(_N_FOLDS + 1)
}

_MASK_CHARS = "[!?@#$%&*+^|~€£]"
_WORD_RE = re.compile(r"\w+")
_MASKED_WORD_RE = re.compile(rf"\w+(?:{_MASK_CHARS}+\w+)*")
_MASK_BEFORE_LETTER_RE = re.compile(rf"{_MASK_CHARS}\w")
_QUOTATION_RE = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)
_HITS_TYPE = "array<struct<position: int, word: string, term: string, edits: int, quoted: boolean, weight: double>>"


class LexiconHit(NamedTuple):
    """A word that matches a lexicon term. `position` is its zero-based word index in the text."""

    position: int
    word: str
    term: str
    edits: int
    quoted: bool
    weight: float


@lru_cache(maxsize=1)
def _get_matcher(terms: frozenset[str]) -> FuzzyMatcher:
    return FuzzyMatcher(terms)


def _lowered(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _find_masked_words(text: str) -> list[str]:
    """Return words with embedded symbols, which may either mask letters or separate two words."""
    if not _MASK_BEFORE_LETTER_RE.search(text):
        return []
    return list(
        filter(
            _MASK_BEFORE_LETTER_RE.search,
            filterfalse(str.isalnum, _MASKED_WORD_RE.findall(text)),
        )
    )


def _words(text: bytes) -> list[str]:
    """Tokenize a text for training. Words with embedded symbols are included both split and whole."""
    lowered = _lowered(text)
    return _WORD_RE.findall(lowered) + _find_masked_words(lowered)


def _tokenize(text: str, masked_words: set[str]) -> list[str]:
    if not masked_words:
        return _WORD_RE.findall(text)
    words = _MASKED_WORD_RE.findall(text)
    return [
        token
        for word in words
        for token in ([word] if word in masked_words else _WORD_RE.findall(word))
    ]


def _find_quoted_positions(text: str, masked_words: set[str]) -> set[int]:
    positions, n_words, cursor = set(), 0, 0
    for quotation in _QUOTATION_RE.finditer(text):
        quote_start = n_words + len(
            _tokenize(text[cursor : quotation.start()], masked_words)
        )
        n_words = quote_start + len(_tokenize(quotation[0], masked_words))
        cursor = quotation.end()
        positions.update(range(quote_start, n_words))
    return positions


def _edit_factor(term: str, edits: int) -> float:
    """Return the edit-distance multiplier. Short terms and stems get more false positives, so a steeper penalty."""
    return (
        _PER_DOUBTFUL_EDIT
        if term.endswith(STEM_WILDCARD) or len(term) < 5
        else _PER_EDIT
    ) ** edits


def _context_factor(words: list[str], position: int, quoted: bool) -> float:
    context = words[max(position - CONTEXT_WORDS, 0) : position + CONTEXT_WORDS + 1]
    reported = not REPORTED_SPEECH_WORDS.isdisjoint(context)
    if quoted or reported:
        return (_QUOTED if quoted else 1.0) * (_REPORTED if reported else 1.0)
    return 1.0 if SECOND_PERSON_WORDS.isdisjoint(context) else _ADDRESSED


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1, plus `harmless`, an allowlist of benign words that resemble them.

    Terms with weight 0 never produce a hit. Lexicons with the same terms share one automaton per worker.
    """

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()

    def __reduce__(self) -> tuple:
        """Pickle without the cached matcher, which each worker rebuilds."""
        return Lexicon, (self.weights, self.harmless)

    @cached_property
    def matcher(self) -> FuzzyMatcher:
        """The fuzzy-matching automaton for all terms."""
        return _get_matcher(frozenset(self.weights))

    def read(self, text: bytes) -> tuple[tuple[float, float], list[LexiconHit]]:
        """Return a text's features (log of the maximum passage weight, log weight per 100 words) and its hits."""
        lowered = _lowered(text)
        masked_words = set(filter(self._masks_a_term, set(_find_masked_words(lowered))))
        words = _tokenize(lowered, masked_words)
        matches = self._suspects(words)
        if not matches:
            return (0.0, 0.0), []

        quoted_positions = _find_quoted_positions(lowered, masked_words)
        hits = []
        for position in compress(count(), map(matches.__contains__, words)):
            (edits, term), quoted = (
                matches[words[position]],
                position in quoted_positions,
            )
            weight = (
                self.weights[term]
                * _edit_factor(term, edits)
                * _context_factor(words, position, quoted)
            )
            hits.append(
                LexiconHit(position, words[position], term, edits, quoted, weight)
            )

        positions = np.array([hit.position for hit in hits])
        cum_weights = np.cumsum([0.0, *(hit.weight for hit in hits)])
        max_passage_weight = np.max(
            cum_weights[np.searchsorted(positions, positions + PASSAGE_WORDS)]
            - cum_weights[:-1]
        )
        return (
            math.log1p(max_passage_weight),
            math.log1p(100 * cum_weights[-1] / (len(words) + PASSAGE_WORDS)),
        ), hits

    def _suspects(self, words: Iterable[str]) -> dict[str, Match]:
        candidates = self.matcher.matches(set(words))
        return {
            word: m
            for word in set(candidates) - self.harmless
            for m in candidates[word][::-1]
            if self.weights[m.term]
        }

    def _masks_a_term(self, word: str) -> bool:
        """Return whether a word with embedded symbols matches a term with fewer edits than any of its parts."""
        whole_match = self._suspects([word]).get(word)
        return bool(whole_match) and all(
            whole_match.edits < m.edits
            for m in self._suspects(_WORD_RE.findall(word)).values()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression that maps a text's hits to the probability that it is toxic.

    A hit is down-weighted for each edit, inside quotation marks or a `>` line, and near a reported-speech marker.
    It is up-weighted near a second-person word. To score without labelled data, pass your own `Lexicon`.
    """

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        known_terms: Iterable[str] = (),
        max_training_rows: int = 50_000,
    ) -> "ToxicityModel":
        """Learn the terms, the allowlist and the coefficients from at most `max_training_rows` labelled rows.

        Near-duplicates with the same label count as one example, and their words are pooled. Every word or stem
        that passes the significance test becomes a term.

        The regression is fitted on out-of-fold hits, from lexicons trained without the text or its near-duplicates,
        so it reflects the false-positive rate on clean texts. Without usable labels, only `known_terms` are used.
        """
        sample = materialize(
            sample_labelled_docs(docs, labels, label, max_training_rows),
            "toxicity-sample",
        )
        sample = with_near_duplicate_groups(sample, _words).withColumn(
            "fold", F.pmod("group", F.lit(_N_FOLDS))
        )
        word_counts = materialize(_compute_word_counts(sample), "toxicity-words")
        known_weights = {term.lower(): 1.0 for term in known_terms}
        fold_weights = [
            learned | known_weights
            for learned in _learn_term_weights(sample, word_counts)
        ]
        *fold_lexicons, full_lexicon = map(
            Lexicon, fold_weights, _find_harmless_words(word_counts, fold_weights)
        )

        def compute_fold_features(fold: int) -> DataFrame:
            lexicon = fold_lexicons[fold]
            texts = sample.filter(F.col("fold") == fold)
            return map_texts(
                texts,
                lambda text: lexicon.read(text)[0],
                "passage double, density double",
            )

        out_of_fold = union_by_name(
            map(compute_fold_features, range(_N_FOLDS))
        ).groupBy("group", "label")
        group_medians = out_of_fold.agg(
            F.median("passage").alias("passage"), F.median("density").alias("density")
        )
        examples = np.array(
            sorted(group_medians.select("passage", "density", "label").collect())
        ).reshape(-1, 3)
        return cls(
            full_lexicon,
            tuple(
                fit_logistic(
                    examples[:, :2], examples[:, 2], _PRIOR_COEFFICIENTS, penalty=1.0
                ).tolist()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and the `hits` that explain it, without a shuffle.

        A null or empty text has no hits and gets the baseline score. Texts are never truncated. Duplicate rows and
        rows with a null id are scored like any other, and empty input produces empty output.
        Other columns pass through, unless they share a name with an output column.
        """
        intercept, *slopes = self.coefficients

        def score_text(text: bytes) -> tuple:
            features, hits = self.lexicon.read(text)
            return sigmoid(intercept + np.dot(slopes, features)), hits

        return map_texts(docs, score_text, f"score double, hits {_HITS_TYPE}")


def _compute_word_counts(sample: DataFrame) -> DataFrame:
    """Count the groups containing each word and sum its share of their texts, for each of the `_FOLD_FILTERS`."""

    def explode_words(texts: DataFrame) -> DataFrame:
        words = map_texts(
            texts, lambda text: (list(set(_words(text))),), "words array<string>"
        )
        return words.select(
            "group", "label", "fold", F.explode_outer("words").alias("word")
        ).dropna(subset="word")

    # Use decimal shares so that their sum does not depend on aggregation order.
    singleton_words = explode_words(sample.filter("NOT copied")).withColumn(
        "share", F.lit(1).cast("decimal(8, 7)")
    )
    duplicates = sample.filter("copied")
    group_sizes = duplicates.groupBy("group", "label").agg(
        F.count("*").alias("n_texts")
    )
    pooled_words = (
        explode_words(duplicates).groupBy("group", "label", "fold", "word").count()
    )
    pooled_words = pooled_words.join(F.broadcast(group_sizes), ["group", "label"])
    pooled_words = pooled_words.withColumn(
        "share", F.expr("count / n_texts").cast("decimal(8, 7)")
    ).select(*singleton_words.columns)
    by_word = singleton_words.unionByName(pooled_words).groupBy("word")
    return by_word.agg(
        *(
            F.expr(f"count_if({predicate}) AS {subset}")
            for subset, predicate in _FOLD_FILTERS.items()
        ),
        *(
            F.expr(f"sum(if({predicate}, share, 0.0)) AS {subset}_shares")
            for subset, predicate in _FOLD_FILTERS.items()
        ),
    )


def _learn_term_weights(
    sample: DataFrame, word_counts: DataFrame
) -> list[dict[str, float]]:
    """Select words and stems significantly associated with toxic groups, weighted by their smoothed toxic rate."""
    n_groups, n_toxic = (
        sample.select("group", "label")
        .distinct()
        .selectExpr("count(*)", "count_if(label = 1)")
        .first()
    )
    base_rate = (n_toxic + 1) / (n_groups + 2)

    # Summing shares makes a group contribute its mean number of stem forms per text, however its duplicates vary.
    with_lengths = word_counts.withColumn(
        "length", explode_literals(_STEM_LENGTHS, "int")
    ).filter("length <= length(word)")
    stems = with_lengths.groupBy(
        F.expr(f"left(word, length) || '{STEM_WILDCARD}' AS word")
    ).agg(
        F.expr(f"count_if(toxic_{_N_FOLDS} > 0) AS n_forms"),
        *(F.sum(f"{subset}_shares").alias(subset) for subset in _FOLD_FILTERS),
    )
    stems = stems.filter(F.col("n_forms") >= _MIN_FORMS_PER_STEM)
    columns = ["word", *(F.col(subset).cast("double") for subset in _FOLD_FILTERS)]
    candidates = word_counts.select(columns).unionByName(stems.select(columns))

    def build_weight_sql(held_out_fold: int) -> str:
        toxic = f"toxic_{held_out_fold}"
        clean = f"clean_{held_out_fold}"
        toxic_rate = f"(({toxic} + 0.1D) / ({toxic} + {clean} + 0.2D))"
        log_likelihood_ratio = f"{toxic} * ln({toxic_rate} / {base_rate}) + {clean} * ln((1 - {toxic_rate}) / {1 - base_rate})"
        is_significant = f"{toxic_rate} >= {(1 + base_rate) / 2} AND {log_likelihood_ratio} >= ln({n_groups + 1})"
        return f"if({is_significant}, {toxic} / ({toxic} + {clean} + 2), 0)"

    weighted = candidates.selectExpr(
        "word",
        f"array({', '.join(map(build_weight_sql, range(_N_FOLDS + 1)))}) AS weights",
    )
    terms = weighted.filter("array_max(weights) > 0").collect()
    return [
        {term.word: term.weights[fold] for term in terms}
        for fold in range(_N_FOLDS + 1)
    ]


def _find_harmless_words(
    word_counts: DataFrame, fold_weights: list[dict[str, float]]
) -> list[frozenset[str]]:
    """Find words that fuzzy-match a term but occur mostly in clean texts, so are real words, not misspellings."""
    lexicon = Lexicon(fold_weights[-1])
    clean_words = word_counts.filter(f"clean_{_N_FOLDS} > 0")
    flagged = map_texts(
        clean_words,
        lambda w: (bool(lexicon.matcher.matches([w.decode()])),),
        "near boolean",
        "word",
    )
    mostly_clean = F.array(
        *(F.expr(f"clean_{fold} > toxic_{fold}") for fold in range(len(fold_weights)))
    )
    rows = flagged.filter("near").select("word", mostly_clean).collect()
    return [
        frozenset(
            word for word, is_clean in rows if is_clean[fold] and not weights.get(word)
        )
        for fold, weights in enumerate(fold_weights)
    ]
