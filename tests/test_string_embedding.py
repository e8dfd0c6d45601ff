"""Test the fitted text embedding against the exact SVD of a dense TF-IDF matrix."""

import random
from datetime import date
from zlib import crc32

import numpy as np
import pytest

from lapsewise.models.classifier import Boosting, ChurnModel, fit_churn_model
from lapsewise.models.string_embedding import N_HASH_BUCKETS, StringEmbedding
from tests.support import make_df, collect_tuples

WORDS = "renewal reminder student offer win-back Summer family été 東京 a of trial upgrade podcast radio gift".split()


def _make_campaign_names(seed, n):
    rng = random.Random(seed)
    return [
        " ".join([*rng.sample(WORDS, rng.randint(1, 3)), str(rng.randrange(300))])
        for _ in range(n)
    ]


def _reference_term_counts(texts):
    counts = np.zeros((len(texts), N_HASH_BUCKETS))
    for row, text in enumerate(texts):
        for word in (f" {word} " for word in text.lower().split()):
            for ngram in (
                word[start : start + n]
                for n in (3, 4)
                for start in range(len(word) - n + 1)
            ):
                counts[row, crc32(ngram.encode()) % N_HASH_BUCKETS] += 1
    return counts


def _reference_tf_idf(texts, train_texts):
    doc_freqs = (_reference_term_counts(train_texts) > 0).sum(axis=0)
    tf_idf = (
        _reference_term_counts(texts)
        * (np.log((1 + len(train_texts)) / (1 + doc_freqs)) + 1)
    )[:, doc_freqs > 0]
    return tf_idf / np.maximum(np.linalg.norm(tf_idf, axis=1, keepdims=True), 1e-300)


def _make_text_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "id int, text string")


def test_embedding_matches_dense_svd(spark, as_if_large):
    train_texts = [
        *_make_campaign_names(0, 400),
        *["renewal\treminder "] * 200,
        "",
        "long " * 3_000,
    ]
    model = StringEmbedding.fit(
        _make_text_df(spark, [*train_texts, None]).repartition(3), "text", size=6
    )
    _, singular_values, components = np.linalg.svd(
        _reference_tf_idf(train_texts, train_texts), full_matrices=False
    )
    components = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:6]]
    )
    np.testing.assert_allclose(model.singular_values, singular_values[:6])

    test_texts = [*_make_campaign_names(1, 30), "", "zzz qqq"]
    expected = _reference_tf_idf(test_texts, train_texts) @ components.T
    actual = sorted(
        collect_tuples(model.embed(_make_text_df(spark, test_texts), "text", "numbers"))
    )
    np.testing.assert_allclose(
        [embedding for *_, embedding in actual], expected, atol=1e-4
    )
    for component_idx, mean_square, *extreme_texts in collect_tuples(
        model.describe(_make_text_df(spark, test_texts), "text")
    ):
        scores = expected[:, component_idx]
        assert [
            mean_square,
            *scores[list(map(test_texts.index, extreme_texts))],
        ] == pytest.approx([np.mean(scores**2), scores.min(), scores.max()], abs=1e-4)


@pytest.mark.parametrize(
    ("texts", "rank"), [([], 0), ([None, ""], 0), (["offer", "OFFER", "trial"], 2)]
)
def test_components_beyond_matrix_rank_are_zero(spark, texts, rank):
    model = StringEmbedding.from_lists(
        StringEmbedding.fit(_make_text_df(spark, texts), "text", size=3).as_lists()
    )
    ((*_, embedding),) = collect_tuples(
        model.embed(_make_text_df(spark, ["trial offer"]), "text", "numbers")
    )
    assert [value != 0 for value in embedding] == [True] * rank + [False] * (3 - rank)


def test_saved_model_generalizes_to_unseen_texts(spark, tmp_path):
    def make_observations(seed):
        rows = [
            (row_id, text, "trial" in text)
            for row_id, text in enumerate(_make_campaign_names(seed, 600))
        ]
        return make_df(spark, rows, "id int, campaign string, churn boolean")

    boosting = Boosting(max_iter=1, max_depth=4, min_leaf_rows=5, tuned=False)
    fit_churn_model(
        make_observations(0), ["campaign"], boosting, key=["id"], embedding_size=16
    ).save(spark, f"{tmp_path}/m")
    scored_df = ChurnModel.load(spark, f"{tmp_path}/m").transform(make_observations(1))
    assert (
        np.mean([(p > 0.5) == churn for *_, churn, p in collect_tuples(scored_df)])
        > 0.96
    )
