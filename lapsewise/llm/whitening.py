"""PCA whitening for embeddings: centre them, project onto the principal components, and scale to unit variance.

Vectors are deduplicated first, so one that appears in a third of the rows costs no more than any other. Only the
sums and a single dimension-by-dimension matrix are collected to the driver.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapsewise.functions.text import quoted
from lapsewise.llm.ragged import build_list_array
from lapsewise.llm.rows import unused_column_name
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_library

# A vector is a hot key if it appears in more than 1 in N rows, so there are always fewer than N hot vectors.
_HOT_VECTOR_ONE_IN = 500

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-11


def _valid_vector_or_null(df: DataFrame, column: str) -> Column:
    """Cast the vector to longs or doubles, or return null if it is null, empty, or has a null or non-finite element."""
    quoted_name = quoted(column)
    if isinstance(df.schema[column].dataType.elementType, IntegralType):
        return F.expr(
            f"if(size({quoted_name}) > 0 AND forall({quoted_name}, x -> x IS NOT NULL), {quoted_name}::array<bigint>, NULL)"
        )
    all_finite = f"forall({quoted_name}, x -> coalesce(abs(x) < double('inf'), false))"
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same representation.
    return F.expr(
        f"if(size({quoted_name}) > 0 AND {all_finite}, transform({quoted_name}, x -> double(x) + 0), NULL)"
    )


def _digest(vector: Column) -> Column:
    return F.unhex(F.sha2(vector.cast("string"), 256))


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _weighted_sums(weighted_df: DataFrame, dimension: int) -> list[int] | list[float]:
    """Return the per-dimension sum of `vector` times `weight`. Integer sums are exact, even beyond 64 bits."""
    is_integral = isinstance(
        weighted_df.schema["vector"].dataType.elementType, IntegralType
    )
    total_type, arrow_type = (
        ("decimal(38, 0)", pa.decimal128(38, 0))
        if is_integral
        else ("double", pa.float64())
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dimension)
            weights = batch["weight"].to_numpy()
            if (
                is_integral
                and np.abs(vectors, dtype=float).max(initial=0) * weights.sum() > 2**62
            ):
                vectors = vectors.astype(object)
                weights = weights.astype(object)
            yield pa.record_batch(
                {
                    "i": range(dimension),
                    "total": pa.array((weights @ vectors).tolist(), arrow_type),
                }
            )

    totals = (
        weighted_df.mapInArrow(compute_partial_sums, f"i long, total {total_type}")
        .groupBy("i")
        .sum("total")
    )
    return [
        int(total) if is_integral else total for _, total in sorted(totals.collect())
    ]


@dataclass(frozen=True, eq=False)
class Moments:
    """Total weight `n`, per-dimension `sums` (exact for integers) and population `covariance` of a set of vectors."""

    n: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The weighted mean vector."""
        return np.array([total / self.n for total in self.sums])

    @property
    def identity_error(self) -> float:
        """The whitening error: the maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))


@dataclass(frozen=True)
class DistinctVectors:
    """A materialized table of each distinct `vector` of one `dimension`, its `digest` and `multiplicity` (row count)."""

    table: DataFrame
    dimension: int
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "DistinctVectors":
        """Deduplicate a numeric array column. Equal vectors, including duplicate rows, are combined before the shuffle.

        Vectors are dropped if they are null or empty, have a null or non-finite element, or differ from the most
        common length. Ties between lengths go to the longest.
        """
        vector_counts = df.groupBy(
            _valid_vector_or_null(df, column).alias("vector")
        ).agg(F.count("*").alias("multiplicity"))
        table = materialize(
            vector_counts.withColumn("digest", _digest(F.col("vector"))), "vectors"
        ).dropna()
        length_counts = table.groupBy(F.size("vector").alias("length")).agg(
            F.sum("multiplicity").alias("n_rows")
        )
        dimension, n_rows = length_counts.orderBy(
            F.desc("n_rows"), F.desc("length")
        ).first() or (0, 0)
        return cls(table.filter(F.size("vector") == dimension), dimension, n_rows)

    def moments(self, count_copies: bool = True) -> Moments:
        """Compute the moments, weighting each vector by its multiplicity if `count_copies` is set, otherwise by one.

        Each partition computes the scatter matrix of its centred vectors, and these are summed element-wise.
        """
        ship_library(self.table.sparkSession)
        dimension = self.dimension
        n = self.n_rows if count_copies else self.table.count()
        weighted_df = self.table.select(
            "vector",
            (F.col("multiplicity") if count_copies else F.lit(1)).alias("weight"),
        )
        sums = _weighted_sums(weighted_df, dimension)
        mean = np.array([total / n for total in sums])

        def compute_partial_scatter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((dimension, dimension))
            for batch in batches:
                centred = _to_matrix(batch["vector"], dimension) - mean
                scatter += (centred.T * batch["weight"].to_numpy()) @ centred
            flat_indices = np.flatnonzero(np.triu(scatter))
            yield pa.record_batch(
                {"place": flat_indices, "product": scatter.ravel()[flat_indices]}
            )

        scatter_df = (
            weighted_df.mapInArrow(
                compute_partial_scatter, "place long, product double"
            )
            .groupBy("place")
            .sum("product")
        )
        flat_indices, scatter_values = (
            column.to_numpy() for column in scatter_df.toArrow().columns
        )
        upper_triangle = np.zeros((dimension, dimension))
        upper_triangle.flat[flat_indices] = scatter_values / n
        return Moments(n, sums, upper_triangle + np.triu(upper_triangle, 1).T)

    def join_back(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add `output_column` with this table's vector for each original in `column`, or null if that was dropped.

        Hot vectors are broadcast to avoid skew, so their rows are not shuffled, nor are rows with an invalid vector.
        The remaining rows are joined on the digest.
        """
        digest_col = unused_column_name(df, "digest")
        match_col = unused_column_name(df, "found")
        keyed_df = df.withColumn(digest_col, _digest(_valid_vector_or_null(df, column)))

        def select_vectors(condition: Column) -> DataFrame:
            return self.table.filter(condition).select(
                F.col("digest").alias(digest_col), F.col("vector").alias(match_col)
            )

        is_hot = F.col("multiplicity") > self.n_rows / _HOT_VECTOR_ONE_IN
        hot_joined_df = keyed_df.join(
            F.broadcast(select_vectors(is_hot)), digest_col, "left"
        )
        # Use a single comparison: Spark would push a digest-only predicate down to the scan and hash each row twice.
        is_resolved = F.isnull(match_col) == F.isnull(digest_col)
        remaining_df = (
            hot_joined_df.filter(~is_resolved)
            .drop(match_col)
            .join(select_vectors(~is_hot), digest_col, "left")
        )
        joined_df = (
            hot_joined_df.filter(is_resolved)
            .unionByName(remaining_df)
            .select(*map(quoted, df.columns), match_col)
        )
        return joined_df.withColumn(output_column, F.col(match_col)).drop(match_col)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening model: the training `moments`, with unit eigenvectors as the columns of `components`.

    Components are sorted by descending eigenvalue, and signed so that their largest-magnitude entry is positive.
    Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace.
    """

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DistinctVectors,
        n_components: int | None = None,
        count_copies: bool = True,
    ) -> "Whitening":
        """Fit up to `n_components` components (default: all). If `count_copies` is false, duplicates count once.

        Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors yield none.
        """
        moments = vectors.moments(count_copies)
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            eigenvalues > _VARIANCE_TOLERANCE * eigenvalues.max(initial=0)
        )[::-1][:n_components]
        if len(top_indices) and vectors.table.limit(2).count() < 2:
            top_indices = top_indices[:0]
        signs = [
            np.sign(eigenvector[np.abs(eigenvector).argmax()])
            for eigenvector in eigenvectors.T[top_indices]
        ]
        return cls(
            moments, eigenvalues[top_indices], eigenvectors[:, top_indices] * signs
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)

    def whiten(self, vectors: DistinctVectors) -> DistinctVectors:
        """Whiten each distinct vector once and materialize the result, keyed by the original vector's digest."""
        dimension = len(self.moments.sums)
        if vectors.n_rows and vectors.dimension != dimension:
            raise ValueError(
                f"these vectors have {vectors.dimension} entries, and the fitted ones had {dimension}"
            )
        ship_library(vectors.table.sparkSession)
        table = materialize(
            vectors.table.withColumn("vector", self._projected(F.col("vector"))),
            "whitened",
        )
        return DistinctVectors(table, len(self.eigenvalues), vectors.n_rows)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` column row by row without a shuffle, for streaming or for queries against a whitened index.

        The result is null if the vector is null, has a null or non-finite element, or does not match the fitted
        dimension. Other columns pass through, except that an existing `whitened` column is replaced.
        """
        ship_library(df.sparkSession)
        matches_dimension = F.size(quoted(column)) == len(self.moments.sums)
        return df.withColumn(
            "whitened",
            self._projected(
                F.when(matches_dimension, _valid_vector_or_null(df, column))
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model to a new file, so that future vectors can be projected into the same space."""
        buffer = io.BytesIO()
        totals_json = json.dumps([self.moments.n, self.moments.sums])
        np.savez(
            buffer,
            totals_json,
            self.moments.covariance,
            self.eigenvalues,
            self.components,
        )
        Location(spark, path).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, with no loss of precision."""
        totals_json, covariance, eigenvalues, components = np.load(
            io.BytesIO(Location(spark, path).read_bytes())
        ).values()
        return cls(
            Moments(*json.loads(totals_json.item()), covariance),
            eigenvalues,
            components,
        )

    def _projected(self, vector: Column) -> Column:
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.eigenvalues)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null().to_numpy(zero_copy_only=False)
            whitened = _to_list_array(
                (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            )
            return whitened.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

        return project(vector)


def whiten_embeddings(
    df: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    count_copies: bool = True,
) -> DataFrame:
    """Fit a `Whitening` on all rows and add a `whitened` column, null where `DistinctVectors.of` drops the vector.

    Each input row yields exactly one output row, including duplicates and rows with a null id. Other columns pass
    through, except that an existing `whitened` column is replaced. Empty input produces empty output.
    """
    vectors = DistinctVectors.of(df, column)
    return (
        Whitening.fit(vectors, n_components, count_copies)
        .whiten(vectors)
        .join_back(df, column, "whitened")
    )
