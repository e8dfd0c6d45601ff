"""Quality filtering: count-based rules reject short or repetitive texts, and a hashed n-gram model filters the rest."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from lapsewise.llm.learning import fit_logistic, sample_labelled_docs, minimize, sigmoid
from lapsewise.llm.ragged import unpack_binary_array
from lapsewise.llm.text_counts import TextCounts, count_text
from lapsewise.llm.workers import iter_block_slices, map_texts
from lapsewise.sources.scratch import checkpoint, materialize

HASH_BITS = 18
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (3, 4)

# Fibonacci hashing: the odd integer nearest to 2^32 divided by the golden ratio mixes any input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)

_CALIBRATION_MODULUS = 5

# Partition sizing for the gradient computation. Each task sends a 1 MB gradient to the driver.
_EXAMPLES_PER_TASK, _MAX_TASKS = 3_000, 64

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in TextCounts._fields)


class NGramVector(NamedTuple):
    """An L2-normalized sparse vector."""

    slots: np.ndarray
    values: np.ndarray


def _rolling_hashes(
    symbols: np.ndarray, ngram_sizes: tuple[int, ...]
) -> Iterator[np.ndarray]:
    hashes = np.zeros(len(symbols) + 1, dtype=np.uint32)
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + symbols[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in ngram_sizes:
            yield hashes


def hashed_ngrams(text: bytes) -> NGramVector:
    """Return normalized log counts of case-sensitive word and character n-grams, hashed into 2 ** `HASH_BITS` slots."""
    word_hashes = np.fromiter(map(xxh32_intdigest, text.split()), np.uint32)
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    hashes = np.concatenate(
        [
            *_rolling_hashes(word_hashes, WORD_NGRAMS),
            *_rolling_hashes(code_points, CHARACTER_NGRAMS),
        ]
    )
    slots, counts = np.unique(hashes >> (32 - HASH_BITS), return_counts=True)
    values = np.log1p(counts, dtype=np.float32)
    return NGramVector(slots, values / (np.sqrt(values @ values) or 1))


@dataclass(frozen=True, eq=False)
class NGramModel:
    """Logistic regression on `hashed_ngrams`, calibrated with Platt scaling."""

    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_training_rows: int = 20_000,
        penalty: float = 1e-4,
        tolerance: float = 1e-6,
    ) -> "NGramModel":
        """Train on at most `max_training_rows` labelled documents, holding out a fifth of them for calibration.

        The objective is the mean log loss on the training split plus `penalty` / 2 times the squared L2 norm of the
        weights. The weights converge to within `tolerance` / `penalty` of the optimum, regardless of sample size or
        text length. With no usable labels, every probability is 0.5.
        """
        sample = sample_labelled_docs(
            docs, labels, label, max_training_rows
        ).withColumn("draw", F.xxhash64("text"))
        sample = materialize(sample, "ngram-sample")
        is_calibration = F.pmod("draw", F.lit(_CALIBRATION_MODULUS)) == 0
        objective = partial(
            _regularized_loss_and_gradient,
            _featurize_examples(sample.filter(~is_calibration)),
            penalty,
        )
        uncalibrated = cls(
            minimize(objective, 2**HASH_BITS, tolerance).astype(np.float32)
        )

        margins_df = map_texts(
            sample.filter(is_calibration),
            lambda text: (uncalibrated.margin(text),),
            "margin double",
        )
        margins, is_positive = (
            np.array(sorted(margins_df.select("margin", "label").collect()))
            .reshape(-1, 2)
            .T
        )
        n_positive = is_positive.sum()
        n_negative = (1 - is_positive).sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls(
            uncalibrated.weights,
            *fit_logistic(margins, targets, prior=(0.0, 1.0), penalty=0.1).tolist(),
        )

    def margin(self, text: bytes) -> float:
        """Return the log odds that a text is high quality."""
        slots, values = hashed_ngrams(text)
        return self.intercept + self.slope * float(self.weights[slots] @ values)


def _featurize_examples(training_df: DataFrame) -> DataFrame:
    """Return each example's `label` with its n-gram vector serialized to binary `slots` and `values` columns.

    Rows are repartitioned and sorted by hash so that floating-point sums do not depend on the input partitioning.
    """

    def serialize_ngrams(text: bytes) -> tuple:
        return tuple(array.tobytes() for array in hashed_ngrams(text))

    n_tasks = min(training_df.count() // _EXAMPLES_PER_TASK + 1, _MAX_TASKS)
    partitioned = training_df.repartitionById(
        n_tasks, F.pmod(F.hash("draw"), F.lit(n_tasks))
    )
    featurized = map_texts(
        partitioned.sortWithinPartitions("draw", "label"),
        serialize_ngrams,
        "slots binary, values binary",
    )
    return checkpoint(featurized.select("slots", "values", "label"))


def _regularized_loss_and_gradient(
    examples: DataFrame, penalty: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularized log loss and its gradient in a single pass, using per-partition partial sums."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_examples = 0
        loss = 0.0
        gradient = np.zeros(2**HASH_BITS)
        for batch in batches:
            for block in map(
                batch.__getitem__,
                iter_block_slices(pc.binary_length(batch["slots"]).to_numpy()),
            ):
                (offsets, slots), (_, values) = unpack_binary_array(
                    block["slots"]
                ), unpack_binary_array(block["values"])
                slots = slots.view("<u4").astype(int)
                values = values.view("<f4")
                labels = block["label"].to_numpy()
                margins = np.add.reduceat(
                    broadcast_weights.value.take(slots) * values, offsets[:-1] // 4
                )
                n_examples = n_examples + len(block)
                loss = loss + np.sum(np.logaddexp(0, margins) - labels * margins)
                np.add.at(
                    gradient,
                    slots,
                    np.repeat(sigmoid(margins) - labels, np.diff(offsets) // 4)
                    * values,
                )
        yield pa.record_batch(
            {
                "n": [n_examples],
                "loss": [loss],
                "gradient": [gradient.astype("<f4").tobytes()],
            }
        )

    partial_sums = examples.mapInArrow(
        sum_partition, "n long, loss double, gradient binary"
    ).collect()
    broadcast_weights.destroy()
    n_examples = max(sum(row.n for row in partial_sums), 1)
    gradient = sum(
        (np.frombuffer(row.gradient, "<f4") for row in partial_sums),
        np.zeros(len(weights)),
    )
    mean_loss = sum(row.loss for row in partial_sums) / n_examples
    return (
        mean_loss + penalty / 2 * weights @ weights,
        gradient / n_examples + penalty * weights,
    )


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds on word count, repetition and predicted quality."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5

    def apply(self, docs: DataFrame, model: NGramModel) -> DataFrame:
        """Add the `TextCounts` columns, `base_failed`, the model `score` and the `kept` flag, without a shuffle.

        A text fails the base rules if it has too few words, or too many words in repeated trigrams. It is kept if it
        passes them and scores at least `min_probability`. Null or empty text has counts of 0 and fails. Texts are
        never truncated. Duplicate rows and rows with a null id are evaluated like any other, and empty input
        produces empty output. Other columns pass through unless they share a name with an output column.
        """

        def evaluate_text(text: bytes) -> tuple:
            counts = count_text(text)
            score = float(sigmoid(model.margin(text)))
            is_repetitive = (
                100 * counts.n_repeat_words > self.max_repeated_percent * counts.n_words
            )
            base_failed = counts.n_words < self.min_words or is_repetitive
            return (
                *counts,
                base_failed,
                score,
                not base_failed and score >= self.min_probability,
            )

        return map_texts(
            docs,
            evaluate_text,
            f"{_COUNTS_SCHEMA}, base_failed boolean, score double, kept boolean",
        )
