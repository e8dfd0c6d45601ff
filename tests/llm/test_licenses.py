import math
import random
import re

import pytest

from lapsewise.llm import queries, queries_sql
from lapsewise.llm.__main__ import main
from lapsewise.llm.license_notices import NOTICES, LicenseNotice
from lapsewise.llm.licenses import (
    HALF_CONFIDENCE_WEIGHT,
    POSITION_TOLERANCE,
    LicenseIndex,
)
from tests.llm.corpora import (
    assert_columns_match_sql,
    assert_adds_columns,
    make_documents_df,
    prose,
)

MIT_LICENSE_TEXT = next(
    notice.wording
    for notice in NOTICES
    if notice.wording.startswith("Permission is hereby granted")
)
RESULT_COLUMNS = [
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
    "notices",
]


def scan(spark, texts, **options):
    docs_df = make_documents_df(spark, texts)
    return (
        LicenseIndex.fit(docs_df, **options).scan(docs_df).orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("tables", ["larger_sample_dir", "odd_corpus_dir"])
def test_base_phrases_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_columns_match_sql(
        queries.license_findings(spark, data_dir),
        queries_sql.BASE_LICENSE_PHRASES,
        data_dir,
    )


def test_scan_runs_from_cli(spark, sample_dir, tmp_path):
    main(["license_findings", sample_dir, f"{tmp_path}/result"])
    assert_columns_match_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        queries_sql.BASE_LICENSE_PHRASES,
        sample_dir,
    )


def test_detects_each_notice_at_its_offset_without_matching_similar_licenses(spark):
    rows = scan(
        spark,
        [
            f"{prose(i, 200)} {notice.wording.upper()} {prose(i)}"
            for i, notice in enumerate(NOTICES)
        ],
    )
    for notice, row in zip(NOTICES, rows):
        assert [(match.label, match.first_word) for match in row.notices] == [
            (notice.label, 200)
        ]
        assert row.notices[0].coverage == pytest.approx(1) and set(row.labels) == {
            notice.label,
            *row.base_labels,
        }


def _words(text):
    return re.findall("[a-z0-9]+", text.lower())


def _brute_force_matches(words, idf):
    """Yield (weight, score, label, span) for every notice at every start offset where it matches."""
    for notice in (
        notice
        for notice in NOTICES
        if set(_words(" ".join(notice.key_phrases))) <= set(words)
    ):
        notice_words = _words(notice.wording)
        for start in range(-len(notice_words), len(words)):
            window = range(
                max(start - POSITION_TOLERANCE, 0),
                min(start + len(notice_words) + POSITION_TOLERANCE, len(words)),
            )
            if all(
                any(words[pos : pos + len(phrase)] == phrase for pos in window)
                for phrase in map(_words, notice.key_phrases)
            ):
                candidates = [
                    [
                        (abs(pos - expected_pos), pos)
                        for pos in window
                        if words[pos] == word
                    ]
                    for expected_pos, word in enumerate(notice_words, start)
                ]
                matched_positions = [
                    min(hits)[1]
                    for hits in candidates
                    if hits and min(hits)[0] <= POSITION_TOLERANCE
                ]
                weight = sum(idf(words[pos]) for pos in matched_positions)
                if (coverage := weight / sum(map(idf, notice_words))) >= 0.75:
                    span = set(
                        range(min(matched_positions), max(matched_positions) + 1)
                    )
                    yield weight, coverage * weight / (
                        weight + HALF_CONFIDENCE_WEIGHT
                    ), notice.label, span


def test_labels_and_scores_match_brute_force(spark):
    rng = random.Random(0)

    def perturb_notice(notice):
        """Return a synthetic variant of the notice with random word deletions and insertions."""
        return " ".join(
            rng.choices(["", word, f"{word} acme"], [1, 25, 1])[0]
            for word in notice.wording.split()
        )

    texts = [
        f" {prose(i, 15)} ".join(map(perturb_notice, rng.sample(NOTICES, i % 3)))
        for i in range(90)
    ]
    vocabularies = [set(_words(text)) for text in texts]

    def idf(word):
        return 1 + math.log(
            (1 + len(texts)) / (1 + sum(word in words for words in vocabularies))
        )

    for row in scan(spark, texts):
        labels = set(row.base_labels)
        score = 0
        covered_positions = set()
        for _, match_score, label, span in sorted(
            _brute_force_matches(_words(row.text), idf), key=lambda match: -match[0]
        ):
            if not span & covered_positions:
                labels = labels | {label}
                score = max(score, match_score)
                covered_positions = covered_positions | span
        assert (row.labels, row.score) == (sorted(labels), pytest.approx(score))


def test_detects_spdx_tags_and_scores_full_notice_above_incidental_phrase(spark):
    spdx_tags = [
        "// SPDX-License-Identifier: MIT",
        "# SPDX-License-Identifier: Apache-2.0",
    ]
    rows = scan(spark, [MIT_LICENSE_TEXT, *spdx_tags, "I sent it cc by mistake"])
    assert [row.labels for row in rows] == [["mit"], ["mit"], ["apache-2.0"], ["cc-by"]]
    assert rows[0].score > 0.7 > rows[1].score > rows[3].score > 0


def test_tolerates_edits_except_to_key_phrases_or_word_order(spark):
    # The altered notices are synthetic test data.
    edited = MIT_LICENSE_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("merge, ", "")
    negated = MIT_LICENSE_TEXT.replace("hereby granted", "hereby not granted")
    reordered = " ".join(sorted(MIT_LICENSE_TEXT.split()))
    rows = scan(
        spark, [edited, negated, reordered, "Komm mit, a license is needed.", prose(0)]
    )
    assert [row.labels for row in rows] == [["mit"], [], [], [], []]
    assert 0.9 < rows[0].notices[0].coverage < 1 and {
        row.score for row in rows[1:]
    } == {0}


def test_reports_all_notices_in_long_document(spark):
    (row,) = scan(
        spark,
        [
            f"Licensed under CC BY-NC 4.0. {prose(0, 50_000)} GNU General Public License, version 3."
        ],
    )
    assert row.labels == ["cc-by", "cc-by-nc", "gpl", "gpl-3.0"] and (
        row.first_word,
        row.last_word,
    ) == (2, 50_008)


def test_words_are_weighted_by_idf(spark):
    notices = [LicenseNotice("own", "zeta grant common", ("grant",))]
    rows = scan(
        spark, ["zeta grant", "grant common", *["common"] * 50], notices=notices
    )
    assert [row.labels for row in rows[:2]] == [["own"], []]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = assert_adds_columns(
        LicenseIndex.fit(odd_docs).scan(odd_docs), odd_docs, RESULT_COLUMNS
    )
    assert {row.doc_id: row.labels for row in rows if row.labels} == {
        2**63 - 1: ["cc-by", "reserved"]
    }
    assert {
        (row.n_words, row.first_word, row.score)
        for row in rows
        if row.doc_id in (1, 2, 3)
    } == {(0, None, 0)}
    assert LicenseIndex.fit(no_docs).scan(no_docs).isEmpty()
