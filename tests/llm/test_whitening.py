"""Test whitening against a NumPy reference computed over all rows, without grouping duplicates."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.llm import queries
from lapsewise.llm.whitening import DistinctVectors, Whitening, whiten_embeddings
from tests.support import assert_rows_equal, make_df, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def _make_correlated_vectors(n_rows, dimension):
    rng = np.random.default_rng(0)
    return rng.normal(size=(n_rows, dimension)) @ rng.normal(
        size=(dimension, dimension)
    )


def _reference_whitening(train_vectors, test_vectors, n_components):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(train_vectors.T, bias=True))
    top_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(top_eigenvalues))]
    )
    return (test_vectors - train_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(
        top_eigenvalues
    ), top_eigenvalues / eigenvalues.sum()


@pytest.mark.parametrize("count_copies", [True, False])
def test_heavily_duplicated_vector_matches_reference(spark, as_if_large, count_copies):
    distinct_vectors = _make_correlated_vectors(900, 6) + 1e7
    vectors = np.concatenate(
        [
            distinct_vectors,
            distinct_vectors[:100],
            np.tile(distinct_vectors[0], (500, 1)),
        ]
    )
    df = make_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    ).repartition(5)
    actual = sorted(
        collect_tuples(whiten_embeddings(df, n_components=4, count_copies=count_copies))
    )
    expected, _ = _reference_whitening(
        vectors if count_copies else distinct_vectors, vectors, 4
    )
    np.testing.assert_allclose(
        [whitened for _, _, whitened in actual], expected, atol=1e-6
    )


def test_fitted_model_whitens_unseen_rows(spark):
    vectors = _make_correlated_vectors(80, 3)
    train_df, test_df = (
        make_df(spark, list(enumerate(split.tolist())), EMBEDDINGS_SCHEMA)
        for split in np.split(vectors, [60])
    )
    model = Whitening.fit(DistinctVectors.of(train_df, "embedding"))
    whitened = model.whiten(DistinctVectors.of(test_df, "embedding"))
    expected, explained_variance_ratio = _reference_whitening(
        vectors[:60], vectors[60:], 3
    )
    actual = sorted(
        collect_tuples(whitened.join_back(test_df, "embedding", "embedding"))
    )
    np.testing.assert_allclose([vector for _, vector in actual], expected, atol=1e-9)
    np.testing.assert_allclose(model.explained, explained_variance_ratio)
    assert whitened.moments().identity_error == pytest.approx(
        np.abs(np.cov(expected.T, bias=True) - np.eye(3)).max()
    )
    with pytest.raises(ValueError, match="have 2 entries"):
        model.whiten(
            DistinctVectors.of(test_df.selectExpr("slice(embedding, 1, 2) AS v"), "v")
        )


def test_saved_model_applies_same_transform_to_stream(spark, tmp_path):
    vectors = _make_correlated_vectors(80, 3)
    train_vectors = DistinctVectors.of(
        make_df(spark, list(enumerate(vectors[:60].tolist())), EMBEDDINGS_SCHEMA),
        "embedding",
    )
    Whitening.fit(train_vectors, n_components=2).save(spark, f"{tmp_path}/model.npz")
    model = Whitening.load(spark, f"{tmp_path}/model.npz")

    invalid_vectors = [None, [], [1.0, 2.0], [None, 1.0, 1.0], [math.nan, 1.0, 1.0]]
    input_df = make_df(
        spark,
        list(enumerate([*invalid_vectors, *vectors[60:].tolist()])),
        EMBEDDINGS_SCHEMA,
    )
    input_df.coalesce(1).write.parquet(f"{tmp_path}/inbox")
    writer = model.apply(
        spark.readStream.schema(EMBEDDINGS_SCHEMA).parquet(f"{tmp_path}/inbox")
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/done"
    ).awaitTermination()
    actual = [
        whitened
        for _, _, whitened in sorted(
            collect_tuples(spark.read.parquet(f"{tmp_path}/out"))
        )
    ]
    assert actual[:5] == [None] * 5
    np.testing.assert_allclose(
        actual[5:], _reference_whitening(vectors[:60], vectors[60:], 2)[0], atol=1e-9
    )
    assert_rows_equal(
        model.apply(input_df.filter("vec_id < 2")).drop("embedding"),
        [(0, None), (1, None)],
    )


def test_integer_sums_stay_exact_beyond_64_bits(spark, tmp_path):
    vectors = [[2**63 - 1, -(2**63), 7]] * 5 + [[2**62 + 1, -3, -7], [1, 1, 1]]
    df = make_df(spark, [(vector,) for vector in vectors], "v array<long>")
    Whitening.fit(DistinctVectors.of(df, "v")).save(spark, f"{tmp_path}/model.npz")
    assert Whitening.load(spark, f"{tmp_path}/model.npz").moments.sums == list(
        map(sum, zip(*vectors))
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [0.0, 5.0]),
        (1, [0.0, 5.0]),
        (None, [-0.0, 5.0]),
        *[(2, [4.0, 5.0])] * 3,
    ]
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [None, 1.0],
                [math.nan, 1.0],
                [1.0, -math.inf],
                [1.0],
                [1.0] * 9_000,
            ],
            3,
        )
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "digest", "_digest", "_found", "multiplicity", "whitened"],
        F.lit("mine"),
    )
    df = make_df(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_rows_equal(
        DistinctVectors.of(df, "embedding").table.drop("digest"),
        [([0.0, 5.0], 3), ([4.0, 5.0], 3)],
    )
    whitened_df = whiten_embeddings(df)
    assert whitened_df.columns == df.columns
    expected = [(n, [vector[0] / 2 - 1]) for n, vector in valid_rows] + [
        (n, None) for n, _ in invalid_rows
    ]
    assert_rows_equal(
        whitened_df.drop("embedding"),
        [(n, *["mine"] * 5, result) for n, result in expected],
    )


def test_tied_eigenvalues_single_distinct_vector_and_empty_input(spark):
    def whiten(vectors):
        df = make_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
        return [row.whitened for row in whiten_embeddings(df).collect()]

    whitened = np.array(whiten([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]))
    np.testing.assert_allclose(whitened.T @ whitened / 4, np.eye(2), atol=1e-12)
    assert (
        whiten([[0.1, 0.7]] * 3) == [[]] * 3
        and whiten([None]) == [None]
        and whiten([]) == []
    )


def _assert_job_matches_reference(spark, data_dir):
    rows = collect_tuples(
        pq.read_table(f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"])
    )
    rows = [
        (n, v)
        for n, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    x = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in vector] for _, vector in rows]
    )
    whitened, explained_variance_ratio = _reference_whitening(x, x, 32)
    deviations = ((len(x) * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    actual_df = queries.whitened_embeddings(spark, data_dir)
    assert dict(actual_df.dtypes) == dict(
        zip(
            actual_df.columns,
            ["bigint", "int", "bigint", "bigint", "double", "double", "double"],
        )
    )
    expected = [
        (
            vec_id,
            component + 1,
            len(x),
            deviation if deviation < 2**63 else None,
            value,
            float(explained_variance_ratio[component]),
            0.0,
        )
        for (vec_id, _), deviation, values in zip(rows, deviations, whitened.tolist())
        for component, value in enumerate(values)
    ]
    assert_rows_equal(actual_df, expected)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    _assert_job_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("scale", [1, 1e6])
def test_job_handles_edge_case_rows_and_int64_overflow(spark, tmp_path, scale):
    vectors = [
        *(scale * _make_correlated_vectors(30, 4)).tolist() * 2,
        None,
        [None, 1, 1, 1],
        [math.nan] * 4,
        [1, 1, 1, math.inf],
    ]
    df = make_df(spark, list(enumerate(vectors)), "vec_id long, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    _assert_job_matches_reference(spark, str(tmp_path))


def test_job_handles_empty_input(spark, tmp_path):
    make_df(spark, [], EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
