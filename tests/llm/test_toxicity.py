import math
import random
import zlib
from functools import lru_cache
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm import queries
from lapsewise.llm.fuzzy_lexicon import FuzzyMatcher, Match, max_edit_distance
from lapsewise.llm.toxicity import Lexicon, ToxicityModel
from tests.llm.corpora import (
    assert_adds_columns,
    make_documents_df,
    compute_holdout_tpr_tnr,
    prose,
    read_column_by_doc_id,
    write_corpus,
)
from tests.support import make_df

# The insults and the sentences that use them are synthetic test data.
MODEL = ToxicityModel(
    Lexicon({"idiot": 1.0, "nincompoop": 1.0, "blockhead*": 1.0}, frozenset({"idiom"}))
)


def fit_model(spark, toxic_texts: list[str], clean_texts: list[str]) -> ToxicityModel:
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, toxic_texts + clean_texts),
        make_df(spark, labels, "doc_id long, toxic int"),
    )


def make_random_words(n_words: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(n_words)]


@lru_cache(maxsize=100_000)
def edit_distance(one: str, other: str) -> int:
    if not (one and other):
        return len(one + other)
    costs = [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    if len(one) > 1 and one[:2] == other[:2][::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(*costs, edit_distance(one[1:], other[1:]) + (one[0] != other[0]))


def swap_adjacent_chars(word: str, index: int) -> str:
    return word[:index] + word[index : index + 2][::-1] + word[index + 2 :]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=3, max_size=11), max_size=12),
    st.lists(st.text("abé", max_size=12)),
)
def test_matcher_finds_all_terms_within_max_edit_distance(terms, words):
    matcher = FuzzyMatcher(terms)
    transposed = [
        swap_adjacent_chars(swap_adjacent_chars(term, first), second)
        for term in terms
        for first in (0, 2)
        for second in (1, 5, 20)
    ]
    for word in [
        *words,
        *transposed,
        *(term[1:] + "a" for term in terms),
        *(term[:2] + term[3:] for term in terms),
    ]:
        candidates = (Match(edit_distance(word, term), term) for term in terms)
        expected = (
            match
            for match in candidates
            if match.edits <= max_edit_distance(match.term)
        )
        assert list(matcher.matches([word]).get(word, ())) == sorted(
            set(expected), key=Match.remoteness
        )


def test_stem_matches_words_by_prefix():
    actual = FuzzyMatcher(["block*"]).matches(
        ["block", "blockheads", "bloc", "blackhead", "unblock"]
    )
    assert actual == dict.fromkeys(["block", "blockheads"], (Match(0, "block*"),))


def test_long_stem_allows_one_edit_and_inner_asterisk_is_literal():
    actual = FuzzyMatcher(["dolthe*", "zorb*", "zorb*x"]).matches(
        ["d0ltheads", "dlthead", "d0lth3ad", "zorbulax"]
    )
    assert actual == dict.fromkeys(["d0ltheads", "dlthead"], (Match(1, "dolthe*"),)) | {
        "zorbulax": (Match(0, "zorb*"),)
    }


@settings(deadline=None)
@given(
    st.text("abc", min_size=6, max_size=8),
    st.integers(0, 8),
    st.text("abc", max_size=3),
)
def test_stem_distance_is_minimum_over_prefixes_with_transpositions(
    stem, index, suffix
):
    word = swap_adjacent_chars(stem + suffix, index)
    edits = min(edit_distance(word[:length], stem) for length in range(len(word) + 1))
    assert FuzzyMatcher([f"{stem}*"]).matches([word]) == {
        word: (Match(edits, f"{stem}*"),)
    }


# The misspelled and masked insults are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("scuum sc0m scam", [(0, "scum", 0.45), (1, "scum", 0.45)]),
        (
            "idoit omron scmu diito",
            [(0, "idiot", 0.6), (1, "moron", 0.6), (2, "scum", 0.45)],
        ),
        ("id!ot, m*ron!", [(0, "idiot", 0.6), (1, "moron", 0.6)]),
        (
            'm*ron a*b "id!ot" scum',
            [(0, "moron", 0.6), (3, "idiot", 0.12), (4, "scum", 1.0)],
        ),
        (
            "idiot!moron *scum*",
            [(0, "idiot", 1.0), (1, "moron", 1.0), (2, "scum", 1.0)],
        ),
    ],
)
def test_matches_short_and_masked_insults(text, expected):
    _, hits = Lexicon(
        dict.fromkeys(["scum", "idiot", "moron"], 1.0), frozenset({"scam"})
    ).read(text.encode())
    assert [(hit.position, hit.term, round(hit.weight, 2)) for hit in hits] == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You idiot!",
        "you are an id1ot",
        "you nincmpop",
        "What blockheads.",
        'You "genius", you idiot.',
    ]
    benign = [
        'She said "you idiot" and left.',
        "> you idiot\nPlease stay polite.",
        "An idiom for you.",
        "Hello.",
    ]
    scores = {
        row.text: row.score
        for row in MODEL.score(make_documents_df(spark, abusive + benign)).collect()
    }
    assert {
        text for text, score in scores.items() if score >= queries.TOXICITY_THRESHOLD
    } == set(abusive)


def test_fit_learns_terms_stems_and_benign_near_matches(spark):
    insults = [
        f" dolthead {prose(n, 5)} zorb{chr(ord('a') + n % 26)}{n} dolthead"
        for n in range(30)
    ]
    texts = [
        prose(n % 30) + (insults[n] if n < 30 else f" bolthead {n}") for n in range(200)
    ]
    labels_df = make_df(
        spark, [(n, int(n < 30)) for n in range(200)], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, texts), labels_df, known_terms=["Nitwit"]
    )
    assert set(model.lexicon.weights) == {"dolthead", "zorb*", "nitwit"}
    scored_df = model.score(
        make_documents_df(
            spark, ["a doltheed and a dolhead", "zorbulous", "bolthead bolthead"]
        )
    )
    assert {
        row.doc_id
        for row in scored_df.collect()
        if row.score >= queries.TOXICITY_THRESHOLD
    } == {0, 1}


def test_near_duplicate_toxic_texts_do_not_inflate_lexicon(spark):
    near_duplicates = [f"{prose(0, 300)} dolthead {n} repost{n}" for n in range(60)]
    distinct_texts = [f"{prose(n)} dolthead" for n in range(200, 208)]
    weights = fit_model(
        spark, near_duplicates + distinct_texts, [prose(n) for n in range(1, 200)]
    ).lexicon.weights
    assert 0 < len(weights) <= 10
    assert weights["dolthead"] == pytest.approx(9 / 11) and "repost*" not in weights


def test_flags_unseen_abuse_despite_long_near_duplicate_toxic_texts(spark):
    long_text_words = make_random_words(6_000)
    near_duplicates = [
        " ".join(word for index, word in enumerate(long_text_words) if index % 40 != n)
        for n in range(40)
    ]
    distinct_texts = [f"{prose(n, 40)} dolthead" for n in range(200, 220)]
    model = fit_model(
        spark, near_duplicates + distinct_texts, [prose(n, 40) for n in range(200)]
    )
    unseen_texts = [
        f"{prose(300 + n, 40)} {'dolthead' if n < 10 else long_text_words[n]}"
        for n in range(20)
    ]
    scored_rows = model.score(make_documents_df(spark, unseen_texts)).collect()
    assert {
        row.doc_id for row in scored_rows if row.score >= queries.TOXICITY_THRESHOLD
    } == set(range(10))


def test_lexicon_size_is_unbounded(spark):
    insults = make_random_words(5_200)
    permutations = [random.Random(n).sample(insults, len(insults)) for n in range(8)]
    toxic_texts = [
        " ".join(words[start : start + 5])
        for words in permutations
        for start in range(0, len(words), 5)
    ]
    assert set(insults) <= set(
        fit_model(spark, toxic_texts, [str(n) for n in range(30_000)]).lexicon.weights
    )


def test_fit_learns_rare_insult_that_only_cooccurs_with_stronger_terms(spark):
    stronger_terms = " ".join(make_random_words(6))
    toxic_texts = [
        f"{prose(n)} {stronger_terms} {'dolthead' if n < 10 else ''}" for n in range(30)
    ]
    _, hits = fit_model(
        spark, toxic_texts, [prose(n) for n in range(30, 200)]
    ).lexicon.read(b"you dolthead")
    assert [hit.term for hit in hits] == ["dolthead"]


def test_fit_allowlists_all_near_matches_in_clean_texts(spark):
    # Synthetic words, each at edit distance 2 from the insult.
    letters = [chr(ord("一") + n) for n in range(320)]
    clean_texts = [
        " ".join(f"nincompo{first}{second}" for second in letters) for first in letters
    ]
    lexicon = fit_model(
        spark, [f"{prose(n, 20)} nincompoop" for n in range(20)], clean_texts
    ).lexicon
    assert (
        lexicon.weights["nincompoop"]
        and len(lexicon.read(" ".join(clean_texts).encode())[1]) == 0
    )


def test_edge_case_rows(spark, odd_docs, no_docs):
    rows = assert_adds_columns(MODEL.score(odd_docs), odd_docs, ["score", "hits"])
    assert {(round(row.score, 3), len(row.hits)) for row in rows} == {(0.047, 0)}
    (long_doc,) = MODEL.score(
        make_documents_df(spark, [prose(1, 50_000) + " you idiot, you idiot"])
    ).collect()
    assert [hit.position for hit in long_doc.hits] == [
        50_001,
        50_003,
    ] and long_doc.score >= queries.TOXICITY_THRESHOLD
    empty_model = ToxicityModel.fit(
        no_docs, make_df(spark, [(None, 1), (1, None)], "doc_id long, toxic int")
    )
    assert (
        empty_model == ToxicityModel(Lexicon({}))
        and empty_model.score(no_docs).isEmpty()
    )


@pytest.fixture(scope="module")
def scores(spark, larger_sample_dir):
    return sorted(queries.toxicity_scores(spark, larger_sample_dir).collect())


def test_holdout_accuracy(scores, larger_sample_dir):
    assert [row.held_out for row in scores] == [
        zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in scores
    ]
    tpr, tnr = compute_holdout_tpr_tnr(
        scores, read_column_by_doc_id(larger_sample_dir, "labels", "toxic")
    )
    assert tpr >= 0.85 and tnr >= 0.97


def test_holdout_labels_do_not_leak_into_model(
    spark, scores, larger_sample_dir, tmp_path
):
    held_out = {row.doc_id: row.held_out for row in scores}
    labels = [
        (n, 1, label ^ held_out[n])
        for n, label in read_column_by_doc_id(
            larger_sample_dir, "labels", "toxic"
        ).items()
    ]
    rows = [
        (n, text, None)
        for n, text in read_column_by_doc_id(
            larger_sample_dir, "documents", "text"
        ).items()
    ]
    assert (
        sorted(
            queries.toxicity_scores(
                spark, write_corpus(tmp_path, rows[::-1], labels)
            ).collect()
        )
        == scores
    )


def test_scores_match_brute_force_reference(spark):
    rng = random.Random(0)
    weights = {"idiot": 0.9, "nincompoop": 0.7, "dolt": 0.5}
    vocabulary = (
        "idiot IDIOT idiom idot nincompop nncmpoop dolt bolt you said".split()
        + prose(0, 90).split()
    )
    texts = [
        [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(3)]
        for _ in range(150)
    ]

    def reference_score(before, quotation, after):
        words = [word.lower().strip(".") for word in (*before, *quotation, *after)]
        hits = {}
        for position, word in enumerate(words):
            candidates = [
                (edit_distance(word, term), term) for term in weights if word != "idiom"
            ]
            for edits, term in (
                match for match in candidates if match[0] <= max_edit_distance(match[1])
            ):
                window = words[max(position - 4, 0) : position + 5]
                is_quoted = 0 <= position - len(before) < len(quotation)
                context_factor = (0.2 if is_quoted else 1) * (
                    0.4 if "said" in window else 1
                )
                context_factor = (
                    1.5 if context_factor == 1 and "you" in window else context_factor
                )
                hits[position] = (
                    weights[term]
                    * (0.6 if len(term) > 4 else 0.45) ** edits
                    * context_factor
                )
        max_passage_weight = max(
            (sum(hits.get(start + n, 0) for n in range(50)) for start in hits),
            default=0,
        )
        margin = (
            -3
            + 2 * math.log1p(max_passage_weight)
            + 1.5 * math.log1p(100 * sum(hits.values()) / (len(words) + 50))
        )
        return 1 / (1 + math.exp(-margin))

    model = ToxicityModel(Lexicon(weights, frozenset({"idiom"})), (-3, 2, 1.5))
    scored_df = model.score(
        make_documents_df(
            spark, ['{} "{}" {}'.format(*map(" ".join, parts)) for parts in texts]
        )
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx([reference_score(*p) for p in texts])
