"""Test that models fitted together share passes over the data and match models fitted independently."""

from unittest.mock import patch

import pytest
from pyspark import RDD
from lapsewise.models.classifier import Boosting, fit_churn_model, out_of_fold_scores
from lapsewise.sources.scratch import materialize
from tests.support import assert_rows_equal

FEATURE_COLUMNS = ["plays", "share"]


@pytest.fixture(scope="module")
def observations(spark):
    df = spark.range(3_000, numPartitions=2).selectExpr(
        "string(id) AS session_id",
        "add_months(DATE '2016-01-01', int(id % 4)) AS observation_date",
        "if(rand(1) < 0.2, NULL, floor(rand(2) * 40)) AS plays",
        "randn(3) AS share",
    )
    return materialize(
        df.selectExpr(
            "*", "rand(4) < 0.1 + 0.5 * int(plays < 9 <=> true) + share / 9 AS churn"
        )
    )


def _run_and_count_passes(job):
    with patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as mock_collect:
        return job(), mock_collect.call_count


def test_random_folds_are_tuned_and_fitted_in_shared_passes(observations):
    boosting = Boosting(0.5, 3, 2)
    options = {"key": "session_id", "label": "churn"}
    scored_df, n_passes = _run_and_count_passes(
        lambda: out_of_fold_scores(
            observations, FEATURE_COLUMNS, boosting=boosting, **options
        )
    )
    assert 0 < n_passes <= (3 * 2 + 1) + 3 * 2
    folds_df = scored_df.drop("p")
    standalone_model = fit_churn_model(
        folds_df.filter("fold != 2"), FEATURE_COLUMNS, boosting, key=["session_id"]
    )
    assert_rows_equal(
        scored_df.filter("fold = 2"),
        standalone_model.transform(folds_df.filter("fold = 2")),
    )
