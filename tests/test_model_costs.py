"""Model fitting and explanation jobs clean up their shuffle files, and large jobs do not run concurrently."""

import os
import threading
from pathlib import Path
from unittest.mock import patch

import pytest

from lapsewise.models import classifier
from lapsewise.models.classifier import Boosting, ChurnClassifier, TrainingSet
from lapsewise.models.encoding import TableEncoder, Vectorizer
from lapsewise.sources.scratch import materialize
from tests.support import get_executed_plan

N_ROWS = 3_000
FEATURE_COLUMNS = [f"x{i}" for i in range(8)]
INPUT_BYTES = 8 * len(FEATURE_COLUMNS) * N_ROWS
STUMP_CLASSIFIER = ChurnClassifier(
    FEATURE_COLUMNS, Boosting(max_iter=1, max_depth=1, tuned=False)
)


@pytest.fixture(scope="module")
def observations(spark):
    key_exprs = (
        "string(id) AS session_id",
        "add_months(DATE '2016-01-01', int(id % 3)) AS observation_date",
    )
    outcome_exprs = (
        "id % 4 = 0 AS churn",
        "bigint(id % 4 = 0) AS event",
        "id % 50 AS duration",
    )
    feature_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURE_COLUMNS)
    )
    return materialize(
        spark.range(N_ROWS, numPartitions=2).selectExpr(
            *key_exprs, *outcome_exprs, *feature_exprs
        )
    )


def _measure_leftover_shuffle_bytes(spark, job):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    job()
    return sum(
        os.path.getsize(file)
        for file in list_shuffle_files() - files_before
        if file.exists()
    )


def _count_calling_threads(target, method_name, job):
    thread_ids = set()
    original_method = getattr(target, method_name)

    def record_thread(*args):
        thread_ids.add(threading.get_ident())
        return original_method(*args)

    with patch.object(target, method_name, record_thread), patch.object(
        classifier, "_CACHED_INPUTS_PER_CORE", 1
    ):
        job()
    return len(thread_ids)


def test_training_set_cleans_up_shuffle_files(spark, observations):
    assert (
        _measure_leftover_shuffle_bytes(
            spark, lambda: TrainingSet.prepare(observations, FEATURE_COLUMNS)
        )
        < INPUT_BYTES / 10
    )


def test_vectorizer_avoids_interpreted_lambda_expressions(observations):
    encoded_df = TableEncoder(FEATURE_COLUMNS).fit(observations).transform(observations)
    assert "lambda" not in get_executed_plan(
        Vectorizer().transform(encoded_df).select("features")
    )
