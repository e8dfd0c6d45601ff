"""Tests for churn models, on synthetic data with a known signal and as queries over the sample tables."""

import random
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from lapsewise.models.classifier import (
    Boosting,
    ChurnModel,
    TrainingSet,
    fit_churn_model,
    repartition_for_training,
    out_of_fold_scores,
)
from lapsewise.models.encoding import TableEncoder
from lapsewise.operators.training import LISTENING_FEATURES
from lapsewise.sources.scratch import materialize
from tests.support import assert_rows_equal, make_df, collect_tuples

FAST_BOOSTING = Boosting(max_iter=2, max_depth=3, tuned=False)
FEATURE_COLUMNS = ("signal", "noise", "constant", "plan")


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic observations where churn is likely if `signal` is low or null. The other features are uninformative."""
    rng = random.Random(0)

    def make_observation(index):
        signal = None if rng.random() < 0.1 else rng.random()
        churn = rng.random() < (0.8 if signal is None or signal < 0.2 else 0.05)
        month = 1 + index % 3
        plan = rng.choice(["basic", "family", None] + ["new in March"] * (month == 3))
        return f"s{index}", date(2016, month, 1), signal, rng.random(), 1, plan, churn

    schema = "session_id string, observation_date date, signal double, noise double, constant int, plan string"
    return materialize(
        make_df(
            spark, list(map(make_observation, range(2400))), f"{schema}, churn boolean"
        )
    )


def test_save_and_load_preserves_predictions(spark, planted, tmp_path):
    model = fit_churn_model(planted, FEATURE_COLUMNS, FAST_BOOSTING)
    model.save(spark, f"{tmp_path}/model")
    loaded_model = ChurnModel.load(spark, f"{tmp_path}/model")
    assert loaded_model.encoder.feature_names == [
        "signal",
        "noise",
        "constant",
        "plan_code",
    ]
    assert_rows_equal(loaded_model.transform(planted), model.transform(planted))
    mean_p = dict(
        collect_tuples(loaded_model.transform(planted).groupBy("churn").avg("p"))
    )
    assert mean_p[True] > 0.6 > 0.25 > mean_p[False]


@pytest.mark.parametrize("only_class", [False, True])
def test_single_class_training_data_is_predicted_exactly(planted, only_class):
    model = fit_churn_model(
        planted.filter(F.col("churn") == only_class), FEATURE_COLUMNS, FAST_BOOSTING
    )
    assert collect_tuples(model.transform(planted).select("p").distinct()) == [
        (float(only_class),)
    ]


def test_tree_depth_and_count_are_tuned_on_latest_training_dates(planted):
    training_set = TrainingSet.prepare(planted, FEATURE_COLUMNS)
    assert training_set.examples.filter("validates").count() == 800
    best_params = training_set.settle(Boosting(learning_rate=0.5, max_iter=30))
    assert (best_params.max_depth, best_params.tuned) == (
        3,
        False,
    ) and 1 < best_params.max_iter < 30
    assert training_set.fit(best_params).trees.getNumTrees == best_params.max_iter


def test_training_partitioning_is_independent_of_cluster_size(planted):
    def get_partition_assignments(n_cores):
        with patch.object(SparkContext, "defaultParallelism", n_cores):
            repartitioned_df = repartition_for_training(
                planted, ["session_id"], 160_000
            )
        return collect_tuples(
            repartitioned_df.select(F.spark_partition_id(), "session_id")
        )

    assert (
        get_partition_assignments(1) == get_partition_assignments(1_000)
        and len({partition for partition, _ in get_partition_assignments(1)}) == 3
    )


def test_fit_returns_none_for_empty_input(planted):
    assert fit_churn_model(planted.limit(0), FEATURE_COLUMNS) is None


def test_out_of_fold_scores_do_not_leak_labels(planted):
    def compute_scores(df):
        return out_of_fold_scores(
            df,
            FEATURE_COLUMNS,
            key="session_id",
            label="churn",
            n_folds=2,
            boosting=FAST_BOOSTING,
        )

    baseline_df = compute_scores(planted)
    flipped_df = compute_scores(
        baseline_df.withColumn("churn", F.col("churn") != (F.col("fold") == 1)).drop(
            "fold", "p"
        )
    )
    assert_rows_equal(
        flipped_df.filter("fold = 1").select("session_id", "p"),
        baseline_df.filter("fold = 1").select("session_id", "p"),
    )


def test_text_is_ordinal_encoded_up_to_39_values_and_embedded_above(spark):
    def get_feature_names(n_values, **options):
        text_df = spark.range(n_values).selectExpr("string(id) AS text")
        return TableEncoder(["text"], **options).fit(text_df).feature_names

    assert (
        get_feature_names(39)
        == get_feature_names(40, embedding_size=0)
        == ["text_code"]
    )
    assert len(get_feature_names(40)) == 30
