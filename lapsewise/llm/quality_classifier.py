"""Document quality classifier: kernel ridge regression on document statistics using random Fourier features."""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.learning import fit_isotonic, sample_labelled_docs
from lapsewise.llm.text_counts import SYMBOLS, WHITE_SPACE
from lapsewise.llm.workers import map_text_blocks, map_texts
from lapsewise.sources.scratch import materialize

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE,
    b"\n",
    b".",
    b",;:",
    b"!?",
    SYMBOLS,
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], dtype=float
)
N_STATISTICS = len(_BYTE_CLASSES) + 11

# Floor the scale so that small deviations in a statistic with near-zero training variance do not look like outliers.
_MIN_SCALE = 0.05
_SCORE_DECIMALS = 3
_MATMUL_BATCH_ROWS = 2_000


def document_statistics(text: bytes) -> np.ndarray:
    """Compute character, word, line and repetition statistics, each roughly in [0, 1]; all zeros for blank text."""
    words = text.lower().split()
    if not words:
        return np.zeros(N_STATISTICS)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_lengths = np.fromiter(map(len, words), np.int64)
    word_counts = Counter(words).values()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    return np.array(
        [
            *np.sqrt(_BYTE_CLASS_MATRIX @ byte_freqs),
            -(nonzero_freqs @ np.log2(nonzero_freqs)) / 8,
            math.log(len(words)) / 10,
            math.log(word_lengths.mean()) / 3,
            np.mean(word_lengths <= 3),
            np.mean(word_lengths >= 15),
            len(word_counts) / len(words),
            math.sqrt((max(word_counts) - 1) / len(words)),
            1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
            1 - len(set(lines)) / len(lines),
            math.log(len(words) / len(lines)) / 10,
            sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        ]
    )


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_frequencies: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        return cls(
            np.random.default_rng(seed).normal(size=(len(length_scales), n_frequencies))
            / length_scales[:, None]
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Ridge regression on `FourierFeatures` of `document_statistics`, with isotonic probability calibration."""

    features: FourierFeatures
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_training_rows: int = 50_000,
        n_frequencies: int = 192,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on at most `max_training_rows` labelled documents. With none, every non-blank text scores 0.5.

        Each partition computes partial sums of the normal equations, and only the total is collected to the driver.
        Calibration uses each row's exact leave-one-out score, so no holdout set is needed.
        """
        sample = sample_labelled_docs(docs, labels, label, max_training_rows, seed)
        stats_df = map_texts(
            sample,
            lambda text: (document_statistics(text),),
            "statistics array<double>",
        )
        examples = materialize(
            stats_df.select("statistics", "label"), "quality-examples"
        )
        stddevs = examples.select(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS))
        ).first()
        scales = np.array([max(stddev or 0, _MIN_SCALE) for stddev in stddevs])
        features = FourierFeatures.draw(
            scales * math.sqrt(N_STATISTICS), n_frequencies, seed
        )
        if stddevs[0] is None:
            return cls(
                features, np.zeros(2 * n_frequencies), (np.zeros(1), np.full(1, 0.5))
            )

        equations = _compute_normal_equations(examples, features)
        inverse_gram = np.linalg.inv(
            equations[:, :-1] + penalty * np.eye(2 * n_frequencies)
        )
        weights = inverse_gram @ equations[:, -1]
        return cls(
            features,
            weights,
            fit_isotonic(
                _leave_one_out_score_bins(examples, features, weights, inverse_gram)
            ),
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each text is high quality, without a shuffle.

        Null or blank text scores 0. Texts are never truncated. Duplicate rows and rows with a null id are scored
        like any other, other columns pass through, and empty input produces empty output.
        """

        def score_batch(texts: list[bytes]) -> list[tuple]:
            statistics = np.array(list(map(document_statistics, texts)))
            probabilities = np.interp(
                self.features(statistics) @ self.weights, *self.knots
            )
            return list(zip(probabilities * statistics.any(axis=1)))

        return map_text_blocks(docs, score_batch, f"{output_col} double")


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            rows = batch.slice(start, _MATMUL_BATCH_ROWS)
            yield features(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            ), rows["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix Z'[Z y] over all examples, for design matrix Z and labels y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            design.T @ np.column_stack([design, labels])
            for design, labels in _iter_design_matrices(batches, features)
        )
        if np.ndim(total):
            yield pa.record_batch({"row": np.arange(len(total)), "sums": list(total)})

    partial_sums = examples.mapInArrow(sum_partition, "row long, sums array<double>")
    totals = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([totals[row].toArray() for row in range(len(totals))])


def _leave_one_out_score_bins(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Bin examples by rounded leave-one-out score and return (score, positive count, row count) for each bin."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for design, labels in _iter_design_matrices(batches, features):
            leverage = np.sum((design @ inverse_gram) * design, axis=1)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(0, 1).round(_SCORE_DECIMALS), "label": labels}
            )

    scored = examples.mapInArrow(score_partition, "score double, label int")
    return scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
