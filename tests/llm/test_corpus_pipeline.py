from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from lapsewise.llm.simhash import compute_simhash
from lapsewise.sources.scratch import materialize
from tests.llm.corpora import (
    assert_adds_columns,
    make_documents_df,
    junk,
    prose,
    write_corpus,
)
from tests.support import get_executed_plan


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: (prose if doc_id % 4 else junk)(doc_id, 100 + 10 * doc_id)
        for doc_id in range(120)
    }
    texts |= {200: texts[1].replace(" ", "  ", 3), 201: texts[119].capitalize()}
    rows = [(doc_id, text, f"source {doc_id % 3}") for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(120)]
    )
    encoded_rows = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == ["doc_id", "text", "source"] for df in stage_dfs)
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    clean_ids = Counter(doc_id for doc_id in range(120) if doc_id % 4)
    assert (filtered_ids, exact_dedup_ids, near_dedup_ids) == (
        clean_ids + Counter([200, 201]),
        clean_ids + Counter([201]),
        clean_ids,
    )

    def count_words(doc_ids: Counter) -> int:
        return sum(len(texts[doc_id].split()) for doc_id in doc_ids.elements())

    assert {mixed_ids[doc_id] for doc_id in clean_ids} == {0, 1, 2} and count_words(
        mixed_ids
    ) == pytest.approx(1.5 * count_words(clean_ids), rel=0.02)
    assert Counter(row.doc_id for row in encoded_rows) == mixed_ids
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        for row in encoded_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, odd_corpus_dir, name, stage
):
    result_df = stage(spark, odd_docs, odd_corpus_dir)
    if stage is corpus_pipeline.encode_byte_pairs:
        assert_adds_columns(
            result_df,
            odd_docs.drop("text"),
            ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"],
        )
    else:
        assert result_df.columns == odd_docs.columns and set() < set(
            result_df.collect()
        ) <= set(odd_docs.collect())
    assert stage(spark, no_docs, odd_corpus_dir).isEmpty()


def test_removes_near_duplicates_within_radius_without_shuffling_text(spark):
    text = prose(0, 400)
    variants = (f"{text} {prose(seed, 12)}" for seed in range(100))
    hash_diffs = (
        (
            compute_simhash(variant.encode(), 3) ^ compute_simhash(text.encode(), 3),
            variant,
        )
        for variant in variants
    )
    near_duplicate = next(
        variant
        for diff_bits, variant in hash_diffs
        if (diff_bits % 2**64).bit_count() == 3
    )
    docs_df = materialize(
        make_documents_df(spark, [text, near_duplicate, text.upper(), prose(1)])
    )
    for radius, expected in [(2, {0, 1, 3}), (3, {0, 3})]:
        deduped_df = corpus_pipeline.remove_near_copies(spark, docs_df, "", radius)
        assert {
            row.doc_id for row in deduped_df.collect()
        } == expected and "Exchange hash" not in get_executed_plan(deduped_df)
