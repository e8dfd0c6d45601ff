import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewise.llm import queries
from lapsewise.llm.mixing import assign_cyclic_weights, mix_sources, build_mixed_corpus
from tests.llm.corpora import assert_adds_columns, read_column_by_doc_id
from tests.support import make_df

RESULT_COLUMNS = ["size", "source_size", "target", "inclusion", "copies", "taken"]


def reference_targets(sizes: dict) -> dict:
    """Compute targets for cyclic weights 5, 2 and 1, redistributing the excess of capped sources until none remains."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in weights
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def assert_meets_targets(rows, get_text) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.size == len((get_text(row) or "").encode().split())
        assert row.taken == row.copies * row.size <= 2 * row.size
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.copies - target // max(sizes[source], 1) in (0, 1)
            for row in source_rows
        )


def test_each_source_is_within_half_a_document_of_target(
    spark, larger_sample_dir, as_if_large
):
    texts = read_column_by_doc_id(larger_sample_dir, "documents", "text")
    rows = queries.source_mix(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_meets_targets(rows, lambda row: texts[row.doc_id])


def test_sampling_follows_inclusion_probabilities_regardless_of_row_order(spark):
    rows = [
        (i, "hot" if i < 6_000 else "unwanted", (1, 3, 50)[i % 3]) for i in range(7_000)
    ]
    weights_df = make_df(
        spark,
        [("hot", 1.0), ("hot", None), ("absent", 9.0)],
        "source string, weight double",
    )

    def run_mix(input_rows):
        docs_df = make_df(spark, input_rows, "doc_id long, source string, worth int")
        return sorted(
            mix_sources(
                docs_df, weights_df, 4 / 7, size=F.lit(10), priority=F.col("worth")
            ).collect()
        )

    mixed_rows = run_mix(rows)
    assert {(row.worth, round(row.inclusion, 9)) for row in mixed_rows[:6_000]} == {
        (1, 0.25),
        (3, 0.75),
        (50, 1.0),
    }
    sampled_counts = Counter(row.worth for row in mixed_rows if row.copies)
    assert (
        sampled_counts.total() == 4_000
        and sampled_counts[50] == 2_000
        and sampled_counts[1] == pytest.approx(500, abs=50)
    )
    assert not any(row.copies for row in mixed_rows[6_000:])
    assert run_mix(random.Random(0).sample(rows, len(rows))) == mixed_rows


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    weights_df = assign_cyclic_weights(odd_docs, (5, 2, 1))
    rows = assert_adds_columns(
        mix_sources(odd_docs, weights_df, **queries.MIX_OPTIONS),
        odd_docs,
        RESULT_COLUMNS,
    )
    assert_meets_targets(rows, lambda row: row.text)
    assert len({row.copies for row in rows if row.doc_id == 10}) == 1

    corpus_df = build_mixed_corpus(odd_docs, weights_df, **queries.MIX_OPTIONS)
    assert corpus_df.columns == odd_docs.columns
    expected = Counter(
        (row.doc_id, row.text, "my size") for row in rows for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.text, row.size) for row in corpus_df.collect())
        == expected
    )
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, (5, 2, 1))).isEmpty()


def test_selection_matches_reference_pareto_sampling(spark, as_if_large):
    rng = random.Random(1)
    weights = {"big": 1.0, "small": 0.62, None: 0.1}
    rows = [
        (i, rng.choice([*weights, "big", "big"]), rng.randint(1, 20) ** 2)
        for i in range(400)
    ]
    docs_df = make_df(spark, rows, "doc_id long, source string, words long")
    weights_df = make_df(spark, list(weights.items()), "source string, weight double")
    mixed_df = mix_sources(docs_df, weights_df, size=F.col("words")).selectExpr(
        "*", "xxhash64(0L, doc_id, words) AS draw"
    )
    copies, n_certain = {}, 0
    for source, weight in weights.items():
        source_rows = mixed_df.filter(F.col("source").eqNullSafe(source)).collect()
        target = sum(words for *_, words in rows) * weight / sum(weights.values())
        full_epochs, remaining = divmod(target, sum(row.words for row in source_rows))
        scale = 0.0
        for step in (2.0**-bit for bit in range(55)):
            scale += step * (
                sum(
                    row.words * min((scale + step) * row.words**0.5, 1)
                    for row in source_rows
                )
                <= remaining
            )

        def pareto_rank(row):
            uniform = row.draw % 2**64 / 2**64
            inclusion = min(scale * row.words**0.5, 1)
            return uniform / (1 - uniform) * (1 - inclusion) / inclusion

        for row in sorted(source_rows, key=pareto_rank):
            copies[row.doc_id], remaining = (
                row.copies,
                full_epochs + (row.words / 2 <= remaining),
            ), remaining - row.words
            n_certain += pareto_rank(row) == 0
    assert all(actual == expected for actual, expected in copies.values())
    assert n_certain > 0 and {actual for actual, _ in copies.values()} == {0, 1, 2}
