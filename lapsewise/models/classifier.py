"""The churn model: a feature encoder followed by gradient-boosted trees trained with log loss."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_int_below
from lapsewise.functions.text import quoted
from lapsewise.models.boosting import Fit, as_mllib_model, boost
from lapsewise.models.encoding import (
    EMBEDDING_SIZE,
    ENCODED,
    FEATURES,
    TableEncoder,
    TableEncoderModel,
    Vectorizer,
)
from lapsewise.models.histograms import NUMBERS, BinnedRows, binned
from lapsewise.models.leaf_masks import LeafMasks
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.training import LISTENING_COLUMNS, OBSERVATION_KEY
from lapsewise.runtime import run_concurrently
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import checkpoint_and_clean_shuffles, materialize

_BASE_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000

# Tree training caches four bytes per row and feature, plus about as much again for labels, weights and residuals.
_CACHED_INPUTS_PER_CORE = 80_000_000
_MAX_CONCURRENT_FITS = 16

# Hold out 1/N of the training data as the validation set for hyperparameter tuning.
_VALIDATION_ONE_IN = 5


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the gradient-boosted trees.

    Attributes:
        max_iter: the number of trees. Each costs one pass over the data per level.
        tuned: if True, `max_iter` and `max_depth` are upper bounds for tuning by `TrainingSet.settle`.
    """

    learning_rate: float = 0.1
    max_iter: int = 100
    max_depth: int = 5
    tuned: bool = True
    min_leaf_rows: int = 50
    max_bins: int = 32
    seed: int = 0

    def on(self, rows: BinnedRows, validating: bool = False) -> Fit:
        """Create a `Fit` on `rows` with these hyperparameters, to be trained by `boost`."""
        return Fit(
            rows,
            self.max_iter,
            self.max_depth,
            self.learning_rate,
            self.min_leaf_rows,
            validating,
        )


DEFAULT_BOOSTING_PARAMS = Boosting()


class ChurnModel(Model):
    """A fitted encoder, which holds the feature names, and the trees trained on its output. Adds the probability `p`.

    Attributes:
        trees: None if the training data had a single class, in which case that class is always predicted.
        positive_share: the fraction of training rows with a positive label.
        leaf_masks: the same trees optimised for repeated scoring. Only set for newly trained trees that fit the format.
    """

    def __init__(
        self,
        encoder: TableEncoderModel,
        trees: GBTClassificationModel | None,
        positive_share: float,
        leaf_masks: LeafMasks | None = None,
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.trees = trees
        self.positive_share = positive_share
        self.leaf_masks = leaf_masks

    @property
    def positive_weight(self) -> float:
        """The positive class weight, which is the factor by which the trees inflate the predicted odds."""
        return _positive_class_weight(self.positive_share)

    def used_columns(self) -> set[str]:
        """Return the input columns used in at least one split. Other columns cannot affect predictions."""
        if self.trees is None:
            return set()
        sources = self.encoder.feature_sources
        return {
            sources[index % len(sources)]
            for index in self.trees.featureImportances.toArray().nonzero()[0]
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.trees is None:
            return dataset.withColumn("p", F.lit(self.positive_share))
        weighted_probs = vector_to_array("probability")
        p = weighted_probs[1] / (
            weighted_probs[1] + weighted_probs[0] * self.positive_weight
        )
        scored_df = self.trees.transform(
            Vectorizer().transform(self.encoder.transform(dataset))
        )
        return scored_df.withColumn("p", p).drop(
            ENCODED, FEATURES, "rawPrediction", "probability", "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, then the encoder and its feature names. `path` must not already exist."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
        Location(spark, f"{path}/model.json").write_json(
            {
                "recipes": self.encoder.getOrDefault("recipes"),
                "feature_names": self.encoder.feature_names,
                "positive_share": self.positive_share,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a model written by `save`."""
        metadata = Location(spark, f"{path}/model.json").read_json()
        encoder = TableEncoderModel(metadata["recipes"])
        positive_share = metadata["positive_share"]
        if encoder.feature_names != metadata["feature_names"]:
            raise ValueError(
                f"the trees in {path} expect other features than its encoding now yields"
            )
        return cls(
            encoder,
            (
                GBTClassificationModel.load(f"{path}/trees")
                if 0 < positive_share < 1
                else None
            ),
            positive_share,
        )


def _positive_class_weight(positive_share: float) -> float:
    """Return the class weight that halves the imbalance in log odds. Predicted odds are later divided by it.

    The trees take plain gradient steps, which would otherwise converge slowly when one class is rare.
    """
    return math.sqrt((1 - positive_share) / positive_share)


def repartition_for_training(
    examples: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition `examples` to suit the hundreds of short passes that tree training makes.

    MLlib samples by partition and row position. Partitioning and sorting by the unique `key`, with a partition count
    that depends only on `n_rows`, makes training deterministic for any input order and on any cluster.
    """
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / _BASE_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK, 1)
    )
    return examples.repartition(n_partitions, *key).sortWithinPartitions(*key)


def choose_fit_parallelism(table: DataFrame, features_per_row: int) -> int:
    """Return the number of fits to run concurrently on a materialized table.

    Small fits need concurrency to use all cores. Large ones saturate the cores alone, and together would spill to disk.
    """
    cache_capacity = (
        table.sparkSession.sparkContext.defaultParallelism * _CACHED_INPUTS_PER_CORE
    )
    return max(
        min(
            cache_capacity // max(table.count() * features_per_row, 1),
            _MAX_CONCURRENT_FITS,
        ),
        1,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, encoded and checkpointed once for reuse across fits. Rows with null features are kept.

    Attributes:
        examples: None if the data has a single class.
        can_validate: whether the training and validation splits each contain both classes.
    """

    encoder: TableEncoderModel
    examples: DataFrame | None
    positive_share: float
    can_validate: bool

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        *,
        key: Sequence[str] = OBSERVATION_KEY,
        label: str = "churn",
        embedding_size: int = EMBEDDING_SIZE,
    ) -> "TrainingSet | None":
        """Fit an encoder for `columns` and encode the rows with a boolean or 0/1 label. Return None if there are none."""
        labelled_df = train_df.select(
            *dict.fromkeys([*key, *columns]), F.col(label).cast("double").alias("label")
        )
        labelled_df = labelled_df.filter("label IS NOT NULL")
        labelled_df = labelled_df.withColumn(
            "validates", _is_validation_row(labelled_df, key)
        )
        class_counts = (
            labelled_df.groupBy("validates", "label")
            .agg(F.count("*").alias("n"))
            .collect()
        )
        if not class_counts:
            return None
        n_rows = sum(row.n for row in class_counts)
        positive_share = sum(row.n * row.label for row in class_counts) / n_rows
        encoder = TableEncoder(columns, embedding_size=embedding_size).fit(labelled_df)
        if positive_share in (0, 1):
            return cls(encoder, None, positive_share, can_validate=False)

        features_sql = ", ".join(
            f"coalesce({ENCODED}.{quoted(name)}, double('nan'))"
            for name in encoder.feature_names
        )
        partitioned_df = repartition_for_training(
            encoder.transform(labelled_df), key, n_rows
        )
        examples = checkpoint_and_clean_shuffles(
            partitioned_df.selectExpr(
                f"array({features_sql}) AS {NUMBERS}", "label", "validates"
            )
        )
        return cls(
            encoder, examples, positive_share, can_validate=len(class_counts) == 4
        )

    def _binned(
        self, boosting: Boosting, validating: bool, n_sets: int
    ) -> AbstractContextManager[BinnedRows]:
        weight = _positive_class_weight(self.positive_share)
        return binned(
            self.examples, weight, boosting.max_bins, boosting.seed, validating, n_sets
        )

    def settle(self, boosting: Boosting) -> Boosting:
        """Tune the depth and number of trees, using only this training set.

        Tries both full and half depth, with early stopping on the validation loss.
        """
        return _resolve_boosting_params([(self, boosting)])[0]

    def fit(self, boosting: Boosting) -> ChurnModel:
        """Train a model on all rows, including the validation split."""
        if self.examples is None:
            return ChurnModel(self.encoder, None, self.positive_share)
        (fit,) = _train_trees([(self, self.settle(boosting))])
        return self._model(fit)

    def _model(self, fit: Fit) -> ChurnModel:
        trees = as_mllib_model(self.examples.sparkSession, fit.trees, fit.rows.splits)
        return ChurnModel(
            self.encoder,
            trees,
            self.positive_share,
            LeafMasks.of(fit.trees, fit.rows.splits),
        )


_FitTask = tuple[TrainingSet, Boosting]


def _train_trees(tasks: Sequence[_FitTask], validating: bool = False) -> list[Fit]:
    """Train all tasks in shared passes. Tasks with the same training set and binning settings share binned rows."""
    if not tasks:
        return []
    bin_keys = [
        (id(training_set), boosting.max_bins, boosting.seed)
        for training_set, boosting in tasks
    ]
    task_by_key = dict(zip(bin_keys, tasks))
    with ExitStack() as stack:

        def bin_rows(task: _FitTask) -> BinnedRows:
            return stack.enter_context(
                task[0]._binned(task[1], validating, len(task_by_key))
            )

        rows = dict(
            zip(
                task_by_key,
                run_concurrently(
                    tasks[0][0].examples.sparkSession, bin_rows, task_by_key.values()
                ),
            )
        )
        fits = [
            boosting.on(rows[bin_key], validating)
            for bin_key, (_, boosting) in zip(bin_keys, tasks)
        ]
        boost(fits)
    return fits


def _resolve_boosting_params(tasks: Sequence[_FitTask]) -> list[Boosting]:
    """Tune the hyperparameters of each task, as described in `TrainingSet.settle`."""
    trials = [
        (index, (training_set, replace(boosting, max_depth=depth)))
        for index, (training_set, boosting) in enumerate(tasks)
        if boosting.tuned and training_set.can_validate
        for depth in {math.ceil(boosting.max_depth / 2), boosting.max_depth}
    ]
    fits = _train_trees([task for _, task in trials], validating=True)
    results = [
        (round(fit.loss, 12), fit.depth, len(fit.trees), index)
        for (index, _), fit in zip(trials, fits)
    ]
    best_params = [replace(boosting, tuned=False) for _, boosting in tasks]
    for _, depth, n_trees, index in sorted(results, reverse=True):
        best_params[index] = replace(
            best_params[index], max_depth=depth, max_iter=n_trees
        )
    return best_params


def fit_models_batched(tasks: Sequence[_FitTask]) -> list[ChurnModel]:
    """Fit one model per task in shared Spark jobs. Results match calling `TrainingSet.fit` on each."""
    trainable = [
        index
        for index, (training_set, _) in enumerate(tasks)
        if training_set.examples is not None
    ]
    if len(trainable) < 2:
        return [training_set.fit(boosting) for training_set, boosting in tasks]
    best_params = _resolve_boosting_params(tasks)
    fits = dict(
        zip(
            trainable,
            _train_trees(
                [(tasks[index][0], best_params[index]) for index in trainable]
            ),
        )
    )

    def build_model(index: int) -> ChurnModel:
        training_set, boosting = tasks[index]
        return (
            training_set._model(fits[index])
            if index in fits
            else training_set.fit(boosting)
        )

    return run_concurrently(
        tasks[trainable[0]][0].examples.sparkSession, build_model, range(len(tasks))
    )


def _is_validation_row(rows: DataFrame, key: Sequence[str]) -> Column:
    """Flag the validation split: the latest dates if `key` includes `observation_date`, otherwise a random sample."""
    if "observation_date" not in key:
        return random_int_below(_VALIDATION_ONE_IN, 0, F.lit("validation"), *key) == 0
    dates = sorted(
        date for (date,) in rows.select("observation_date").distinct().collect()
    )
    return F.col("observation_date").isin(
        dates[-math.ceil(len(dates) / _VALIDATION_ONE_IN) :]
    )


class ChurnClassifier(Estimator):
    """Pipeline estimator that fits a `ChurnModel` with the given input columns, hyperparameters and embedding size."""

    def __init__(
        self,
        columns: Sequence[str] = LISTENING_COLUMNS,
        boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
        embedding_size: int = EMBEDDING_SIZE,
    ) -> None:
        super().__init__()
        self.columns = tuple(columns)
        self.boosting = boosting
        self.embedding_size = embedding_size

    def _fit(self, dataset: DataFrame) -> ChurnModel:
        model = fit_churn_model(
            dataset, self.columns, self.boosting, embedding_size=self.embedding_size
        )
        if model is None:
            raise ValueError("there are no labelled rows to learn from")
        return model


def fit_churn_model(
    train_df: DataFrame,
    columns: Sequence[str],
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    **options,
) -> ChurnModel | None:
    """Fit the encoder and trees, passing `options` to `TrainingSet.prepare`. Return None if no rows are labelled."""
    training_set = TrainingSet.prepare(train_df, columns, **options)
    return training_set and training_set.fit(boosting)


def with_predictions(model: ChurnModel | None, rows: DataFrame) -> DataFrame:
    """Add the predicted probability `p`, which is null if `model` is None."""
    return (
        model.transform(rows)
        if model
        else rows.withColumn("p", F.lit(None).cast("double"))
    )


def out_of_fold_scores(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    key: str,
    label: str,
    n_folds: int = 5,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Assign each key to a random `fold`, and add `p` from a model trained on the other folds."""
    folds_df = materialize(
        rows.withColumn("fold", random_int_below(n_folds, boosting.seed, key) + 1),
        "folds",
    )

    def prepare_fold(fold: int) -> TrainingSet | None:
        return TrainingSet.prepare(
            folds_df.filter(F.col("fold") != fold), columns, key=[key], label=label
        )

    def score_fold(fold: int) -> DataFrame:
        return materialize(
            with_predictions(models.get(fold), folds_df.filter(F.col("fold") == fold)),
            "scores",
        )

    spark = rows.sparkSession
    folds = range(1, n_folds + 1)
    training_sets = {
        fold: data
        for fold, data in zip(folds, run_concurrently(spark, prepare_fold, folds))
        if data
    }
    models = dict(
        zip(
            training_sets,
            fit_models_batched([(data, boosting) for data in training_sets.values()]),
        )
    )
    return union_by_name(run_concurrently(spark, score_fold, folds))
