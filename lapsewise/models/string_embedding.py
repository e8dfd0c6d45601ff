"""Text embedding based on character n-gram TF-IDF and truncated singular value decomposition (SVD).

N-grams are hashed into `N_HASH_BUCKETS` columns, so none are dropped and the model size is bounded regardless of the
data size. Each distinct text is one row of the TF-IDF matrix A, weighted by its frequency. A is never collected to the
driver: each pass multiplies a small block of vectors by A'A on the executors, and block Krylov iteration (Musco and
Musco, 2015) computes the leading singular vectors from those products.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import char_wb_ngrams
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_library

N_HASH_BUCKETS = 2**14

_N_OVERSAMPLES = 10
_MAX_PASSES = 12

# The residual tolerance for convergence and the cutoff for numerical zero, relative to the largest eigenvalue of A'A.
_TOLERANCE, _NOISE = 1e-7, 1e-12


def _hash_ngrams(column: str) -> Column:
    return F.transform(
        char_wb_ngrams(F.col(column)),
        lambda ngram: (F.crc32(ngram) % N_HASH_BUCKETS).cast("int"),
    )


def _tf_idf(
    texts: pa.ListArray, slots: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF in COO format (rows, columns, values), ignoring hash buckets not in `slots`."""
    bucket_to_column = np.full(N_HASH_BUCKETS, -1)
    bucket_to_column[slots] = np.arange(len(slots))
    rows = pc.list_parent_indices(texts).to_numpy()
    columns = bucket_to_column[texts.flatten().to_numpy()]
    flat_indices, counts = np.unique(
        (rows * N_HASH_BUCKETS + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, N_HASH_BUCKETS)
    values = counts * idf[columns]
    return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True, eq=False)
class StringEmbedding:
    """A fitted TF-IDF and truncated SVD model.

    Attributes:
        slots: the n-gram hash buckets seen in training.
        idf: the smoothed inverse document frequency of each bucket.
        components: one row of bucket weights per embedding dimension, with its largest-magnitude weight positive.
            If the training matrix has too low a rank, the trailing rows and `singular_values` are zero.
    """

    slots: np.ndarray
    idf: np.ndarray
    components: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, column: str, size: int, seed: int = 0
    ) -> "StringEmbedding":
        """Fit `size` components on all non-null texts in `column`."""
        ship_library(rows.sparkSession)
        texts = materialize(
            _count_by_text(rows, column).select(
                _hash_ngrams("text").alias("_slots"), "_copies"
            ),
            "texts",
        )
        # Add sentinel bucket -1 to every text so that the same aggregation yields the total document count.
        occurrences = texts.selectExpr(
            "explode(array_union(_slots, array(-1))) AS slot", "_copies"
        )
        doc_freqs = np.array(
            sorted(occurrences.groupBy("slot").sum("_copies").collect()), np.int64
        ).reshape(-1, 2)
        slots = doc_freqs[1:, 0]
        idf = np.log((1 + doc_freqs[:1, 1].sum()) / (1 + doc_freqs[1:, 1])) + 1

        eigenvalues, vectors = _leading_eigenvectors(
            partial(_multiply_by_gram_matrix, texts, slots, idf), len(slots), size, seed
        )
        signs = np.array(
            [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
        )
        padding = (0, size - len(vectors))
        return cls(
            slots,
            idf,
            np.pad(vectors * signs[:, None], (padding, (0, 0))),
            np.pad(eigenvalues**0.5, padding),
        )

    @classmethod
    def from_lists(cls, state: dict[str, list]) -> "StringEmbedding":
        """Restore a model from the output of `as_lists`."""
        return cls(
            **{
                name: np.array(values, int if name == "slots" else float)
                for name, values in state.items()
            }
        )

    def as_lists(self) -> dict[str, list]:
        """Return the model as a JSON-serializable dict."""
        return {name: values.tolist() for name, values in vars(self).items()}

    def embed(self, texts: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the embedding of `column` as an array column. Texts with no n-gram seen in training get a zero vector."""
        ship_library(texts.sparkSession)

        @F.arrow_udf("array<double>")
        def project(slots: pa.Array) -> pa.Array:
            rows, columns, values = _tf_idf(slots, self.slots, self.idf)
            projections = [
                np.bincount(rows, values * weights[columns], len(slots))
                for weights in self.components
            ]
            return _to_list_array(np.array(projections, float).T)

        return texts.withColumn(output_col, project(_hash_ngrams(column)))

    def describe(self, rows: DataFrame, column: str) -> DataFrame:
        """Summarize each zero-based `component`: its `share` of the squared TF-IDF norm, and `lowest` and `highest` text.

        On new data, a drop in the sum of the shares indicates drift from the training texts.
        """
        embedded = self.embed(_count_by_text(rows, column), "text", "numbers")
        projections = embedded.select(
            "text", "_copies", F.posexplode("numbers").alias("component", "x")
        )
        return projections.groupBy("component").agg(
            F.expr("sum(_copies * x * x) / sum(_copies) AS share"),
            F.expr("min(struct(x, text)).text AS lowest"),
            F.expr("max(struct(x, text)).text AS highest"),
        )


def _count_by_text(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("text"))
        .agg(F.count("*").alias("_copies"))
    )


def _multiply_by_gram_matrix(
    texts: DataFrame, slots: np.ndarray, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Multiply each row of `directions` by A'A in one pass, summing the per-partition results by hash bucket."""
    directions_bc = texts.sparkSession.sparkContext.broadcast(directions)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(directions_bc.value.shape)
        for batch in batches:
            rows, columns, values = _tf_idf(batch["_slots"], slots, idf)
            weighted = values * batch["_copies"].to_numpy()[rows]
            for product, direction in zip(products, directions_bc.value):
                projections = np.bincount(rows, values * direction[columns])
                product += np.bincount(
                    columns, weighted * projections[rows], len(slots)
                )
        nonzero_columns = np.flatnonzero(products.any(axis=0))
        yield pa.record_batch(
            {
                "column": nonzero_columns,
                "products": _to_list_array(products.T[nonzero_columns]),
            }
        )

    partials = texts.mapInArrow(
        multiply_partition, "column long, products array<double>"
    ).groupBy("column")
    sums = partials.agg(
        F.expr(
            f"array({', '.join(f'sum(products[{i}])' for i in range(len(directions)))})"
        )
    ).toArrow()
    result = np.zeros(directions.shape)
    result[:, sums[0].to_numpy()] = (
        pc.list_flatten(sums[1]).to_numpy().reshape(-1, len(directions)).T
    )
    directions_bc.destroy()
    return result


def _leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    n_components: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest positive eigenvalues and their eigenvectors (as rows) of the symmetric operator `matmul`."""
    basis = products = vectors = np.zeros((0, dimension))
    eigenvalues = np.zeros(0)
    block = np.random.default_rng(seed).normal(
        size=(n_components + _N_OVERSAMPLES, dimension)
    )
    for _ in range(_MAX_PASSES):
        block = _orthonormalize_against_basis(block, basis)
        if not len(block):
            break
        basis = np.vstack([basis, block])
        block = matmul(block)
        products = np.vstack([products, block])
        eigenvalues, coeffs = np.linalg.eigh(basis @ products.T)
        top_indices = np.flatnonzero(eigenvalues > _NOISE * eigenvalues[-1])[::-1][
            :n_components
        ]
        eigenvalues = eigenvalues[top_indices]
        coeffs = coeffs.T[top_indices]
        vectors = coeffs @ basis
        if (
            np.linalg.norm(
                coeffs @ products - eigenvalues[:, None] * vectors, axis=1
            ).max()
            < _TOLERANCE * eigenvalues[0]
        ):
            break
    return eigenvalues, vectors


def _orthonormalize_against_basis(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows that span the component of `block` orthogonal to the orthonormal `basis`."""
    _, singular_values, directions = np.linalg.svd(
        block - block @ basis.T @ basis, full_matrices=False
    )
    directions = directions[singular_values > 100 * _NOISE * np.linalg.norm(block)]
    # Reorthogonalize against the basis, because directions with small singular values are dominated by rounding error.
    return np.linalg.qr((directions - directions @ basis.T @ basis).T)[0].T
