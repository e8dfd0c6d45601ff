"""Test token alignment against the tokenizer libraries and a brute-force comparison of all token pairs."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsewise.llm import byte_tokenizers, merge_path, queries
from lapsewise.llm.alignment import (
    COLUMNS,
    TokenAligner,
    project_values_to_b,
    count_token_links,
    with_link_support,
)
from lapsewise.llm.byte_tokenizers import ByteTokenizer
from lapsewise.llm.vocabularies import vocabulary_path
from lapsewise.runtime import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_adds_columns,
    make_documents_df,
    prose,
    make_fuzz_texts,
    read_column_by_doc_id,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df, collect_tuples

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


class ReferenceAligner:
    """Reference implementation that encodes each full text with both tokenizer libraries."""

    def __init__(self):
        self.a = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILES[0]))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=vocabulary_path(TOKENIZER_FILES[1]))

    def _piece_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokens(self, text):
        """Return the token IDs and end offsets for tokenizers A and B."""
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self._piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        a_ends, b_ends = (
            list(accumulate(map(len, tokens)))
            for tokens in (a_encoding.tokens, map(self._piece_bytes, b_ids))
        )
        return a_encoding.ids, a_ends, b_ids, b_ends

    def groups(self, text):
        a_ids, a_ends, b_ids, b_ends = self.tokens(text)
        a_boundaries, b_boundaries = (
            {end: i for i, end in enumerate([0, *ends])} for ends in (a_ends, b_ends)
        )
        spans = pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
        return [
            (
                a_ids[a_boundaries[start] : a_boundaries[end]],
                b_ids[b_boundaries[start] : b_boundaries[end]],
            )
            for start, end in spans
        ]

    def report(self, rows):
        doc_groups = [(doc_id, self.groups(text)) for doc_id, text, *_ in rows]
        link_counts = Counter(
            (a[-1], b[-1]) for _, groups in doc_groups for a, b in groups
        )
        max_counts = defaultdict(int)
        for (_, b_id), count in link_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        return Counter(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(groups),
                sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
                sum(link_counts[a[-1], b[-1]] for a, b in groups),
                sha256(_format_groups(groups).encode()).hexdigest() if groups else "",
            )
            for doc_id, groups in doc_groups
        )


def _format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def _brute_force_overlaps(a_ends, b_ends):
    shared_boundaries = set(a_ends) & set(b_ends)
    return [
        (
            a,
            b,
            min(a_end, b_end) - max(a_start, b_start),
            sum(boundary <= a_start for boundary in shared_boundaries),
        )
        for a, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for b, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]


@pytest.fixture(scope="module")
def by_hand():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(
        *(ByteTokenizer.load(vocabulary_path(name)) for name in TOKENIZER_FILES),
        steps_per_piece=7,
    )


@pytest.mark.parametrize("steps_per_piece", [1, 2, 3, 16, 1_000])
def test_merge_path_matches_brute_force_for_any_segment_size(steps_per_piece):
    rng = random.Random(steps_per_piece)
    boundary_cases = [
        [sorted(rng.sample(range(1, 60), rng.randrange(60))) for _ in "ab"]
        for _ in range(100)
    ]
    boundary_cases += [
        [range(1, 60, 2), range(2, 60, 2)],
        [[], range(1, 60)],
        [range(1, 60), []],
        [[], []],
    ]
    for a_ends, b_ends in (([*a, 60], [*b, 60]) for a, b in boundary_cases):
        overlaps = merge_path.compute_overlaps(
            np.array(a_ends), np.array(b_ends), steps_per_piece
        )
        assert list(zip(*overlaps[:3])) == [
            (a, b, group) for a, b, _, group in _brute_force_overlaps(a_ends, b_ends)
        ]
        assert np.take(a_ends, overlaps.a[overlaps.links]).tolist() == sorted(
            set(a_ends) & set(b_ends)
        )

        merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
        crossings = merge_path.find_diagonal_crossings(
            np.array(a_ends), np.array(b_ends), np.arange(len(merged) + 1)
        )
        assert crossings.tolist() == list(
            accumulate((side == "a" for _, side in merged), initial=0)
        )


def test_alignment_matches_reference_on_fuzzed_text(spark, aligner, by_hand):
    texts = [
        *make_fuzz_texts(2, 6_000),
        "a▁b",
        " ",
        "x  ",
        "f(x);\r\n  y",
        "a\n\nb \n c",
    ]
    aligned_df = aligner.align(make_documents_df(spark, texts))
    for row in aligned_df.toArrow().to_pylist():
        (a_ids, a_ends, b_ids, b_ends), groups = by_hand.tokens(
            row["text"]
        ), by_hand.groups(row["text"])
        assert (row["a_ids"], row["b_ids"], row["groups"]) == (
            a_ids,
            b_ids,
            _format_groups(groups),
        ), row["text"]
        assert [
            tuple(overlap.values()) for overlap in row["overlaps"]
        ] == _brute_force_overlaps(a_ends, b_ends)
        assert row["links"] == [a[-1] * 2**32 + b[-1] for a, b in groups]
    assert "Exchange" not in get_executed_plan(aligned_df.select("n_groups"))


@pytest.mark.parametrize("side", [0, 2])
def test_encoder_cache_eviction_does_not_change_token_ids(
    aligner, by_hand, monkeypatch, side
):
    monkeypatch.setattr(byte_tokenizers, "_REMEMBERED_STRETCHES", 50)
    encoder = (aligner.b if side else aligner.a).encoder()
    for text in map(prose, range(10)):
        ids, is_exact = encoder.encode(pa.array([text.encode(), b"not \xff UTF-8"]))
        assert ids[0].as_py() == by_hand.tokens(text)[side] and is_exact.tolist() == [
            True,
            False,
        ]


def test_handles_edge_case_rows_and_empty_input(aligner, by_hand, odd_docs, no_docs):
    docs_df = odd_docs.withColumns(
        dict.fromkeys(["links", "link", "count", "n_best"], F.lit("mine"))
    )
    aligned_df = aligner.align(docs_df)
    support_df = with_link_support(aligned_df, count_token_links(aligned_df)).drop(
        "overlaps"
    )
    for row in assert_adds_columns(
        support_df, docs_df, [*COLUMNS.keys() - {"overlaps"}, "n_best", "count_sum"]
    ):
        assert (
            row.groups == _format_groups(by_hand.groups(row.text))
            and row.n_best <= row.n_groups <= row.count_sum
        )
    empty_df = aligner.align(no_docs)
    assert with_link_support(empty_df, count_token_links(empty_df)).collect() == []


def test_tied_links_all_rank_best_and_unseen_links_have_zero_support(spark):
    def make_links_df(*rows):
        packed_rows = [
            (i, row and [a * 2**32 + b for a, b in row]) for i, row in enumerate(rows)
        ]
        return make_df(spark, packed_rows, "n int, links array<long>")

    counts_df = count_token_links(
        make_links_df([(1, 7), (2, 7), (3, 7)], [(1, 7), (2, 7), (3, 0)], None)
    )
    assert_rows_equal(
        counts_df, [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 0, 1, True)]
    )
    support_df = with_link_support(
        make_links_df([(1, 7), (2, 7), (3, 7), (9, 9)], [], None), counts_df
    )
    assert_rows_equal(support_df.drop("links"), [(0, 2, 5), (1, 0, 0), (2, 0, 0)])


@pytest.mark.parametrize("additive", [False, True])
def test_projected_values_match_per_byte_reference(spark, aligner, by_hand, additive):
    docs_df = make_documents_df(
        spark, [*make_fuzz_texts(3, 300), None, "", prose(1, 5_000)]
    )
    loss_df = aligner.align(docs_df, ["a_ids", "overlaps"]).withColumn(
        "a.loss", F.expr("transform(a_ids, n -> n % 17)")
    )
    projected_df = project_values_to_b(loss_df, "a.loss", "b_loss", additive).select(
        "text", "b_loss"
    )
    for text, actual in collect_tuples(projected_df):
        a_ids, a_ends, _, b_ends = by_hand.tokens(text)
        sizes = np.diff([0, *a_ends])
        per_byte_values = [
            token_id % 17 / (size if additive else 1)
            for token_id, size in zip(a_ids, sizes)
            for _ in range(size)
        ]
        expected = [
            (sum if additive else np.mean)(per_byte_values[start:end])
            for start, end in pairwise([0, *b_ends])
        ]
        assert actual == pytest.approx(expected)
    assert "Exchange" not in get_executed_plan(projected_df)


def test_missing_values_nullify_only_affected_tokens_or_rows(spark, aligner, no_docs):
    masks = [[1.0, None, 3.0], [1.0, 2.0], None, [4.0, 5.0, 6.0], [], [1.0] * 4]
    rows = [(i, "one two three", mask) for i, mask in enumerate(masks)]
    aligned_df = aligner.align(
        make_df(spark, rows, "n int, text string, mask array<double>").coalesce(1)
    )
    expected = [[1.0, None, 3.0], None, None, [4.0, 5.0, 6.0], None, None]
    assert_rows_equal(
        project_values_to_b(aligned_df, "mask", "mask").select("n", "mask"),
        list(enumerate(expected)),
    )
    assert_rows_equal(
        project_values_to_b(aligned_df.filter("n = 2"), "mask", "mask").select("mask"),
        [(None,)],
    )
    assert (
        project_values_to_b(aligner.align(no_docs), "a_ids", "carried").collect() == []
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="do not spell out"):
        ByteTokenizer.load(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (20, "lost ▁ in translation", None)],
        [(1, None, None), (2, "", None)],
    ],
)
def test_job_matches_reference_on_edge_case_rows(spark, by_hand, tmp_path, rows):
    assert Counter(
        collect_tuples(queries.tokenizer_alignment(spark, write_corpus(tmp_path, rows)))
    ) == by_hand.report(rows)


def test_job_matches_reference_on_sample_data(spark, by_hand, sample_dir):
    expected = by_hand.report(
        read_column_by_doc_id(sample_dir, "documents", "text").items()
    )
    assert (
        Counter(collect_tuples(queries.tokenizer_alignment(spark, sample_dir)))
        == expected
    )


def test_job_sends_links_to_python_in_small_arrow_batches(spark, tmp_path, monkeypatch):
    @F.arrow_udf("long")
    def batch_bytes(links: pa.Array) -> pa.Array:
        return pa.array([links.nbytes] * len(links), pa.int64())

    def measure_batch_sizes(aligned, counts):
        return aligned.withColumns(
            {"n_best": F.lit(0), "count_sum": batch_bytes("links")}
        )

    monkeypatch.setattr(queries, "with_link_support", measure_batch_sizes)
    rows = [(doc_id, "one two three " * 1_000, None) for doc_id in range(500)]
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        result_df = queries.tokenizer_alignment(spark, write_corpus(tmp_path, rows))
        n_links, max_batch_bytes = result_df.agg(
            F.sum("n_links"), F.max("count_sum")
        ).first()
    assert 8 * n_links > 2**23 > 2**22 > max_batch_bytes
