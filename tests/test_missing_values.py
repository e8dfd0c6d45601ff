"""Tests for learning which side of a split missing values are assigned to."""

import math
import random

import numpy as np
import pytest

from lapsewise.models.classifier import Boosting, fit_churn_model
from lapsewise.models.splits import find_best_splits
from tests.support import assert_rows_equal, make_df, measuring, collect_tuples


def _compute_split_stats(values, labels, threshold, null_side):
    """Return each side's row count and positive rate, and the Brier score reduction, or None if a side is empty."""
    is_low = np.where(np.isnan(values), null_side == "low", values <= threshold)
    if is_low.all() or not is_low.any():
        return None
    positive_rates = labels[is_low].mean(), labels[~is_low].mean()
    return (
        is_low.sum(),
        (~is_low).sum(),
        *positive_rates,
        labels.var() - np.mean((labels - np.where(is_low, *positive_rates)) ** 2),
    )


def _assert_optimal_splits(best_splits, values_by_column):
    labels = np.array(values_by_column["churn"], float)
    for feature, n_rows, n_null, threshold, null_side, *split_stats in collect_tuples(
        best_splits
    ):
        values = np.array(values_by_column[feature], float)
        candidates = [
            _compute_split_stats(values, labels, value, side)
            for value in np.unique(values)
            for side in ("low", "high")
        ]
        assert (n_rows, n_null) == (len(values), np.isnan(values).sum())
        assert split_stats == pytest.approx(
            _compute_split_stats(values, labels, threshold, null_side)
        )
        assert split_stats[-1] == pytest.approx(
            max(candidate[-1] for candidate in candidates if candidate)
        )


def test_splits_are_optimal_over_all_thresholds_and_null_sides(spark, as_if_large):
    rng = random.Random(0)

    def make_row():
        x = rng.randrange(40) / 4
        is_missing = rng.random() < 0.2
        churn = rng.random() < (0.8 if is_missing or x > 7 else 0.1)
        features = [None, math.nan, None] if is_missing else [x, -x, 5.0]
        return *features, rng.random(), churn

    rows = [make_row() for _ in range(500)]
    columns = ["rising", "falling", "constant", "noise", "churn"]
    df = make_df(
        spark,
        [*rows, (1.0, 1.0, 1.0, 1.0, None)],
        " double, ".join(columns) + " boolean",
    )
    best_splits = find_best_splits(df, columns[:-1]).toArrow()
    _assert_optimal_splits(best_splits, dict(zip(columns, zip(*rows))))
    split_by_feature = {
        feature: (threshold, null_side)
        for feature, _, _, threshold, null_side, *_ in collect_tuples(best_splits)
    }
    assert [split_by_feature[name] for name in columns[:3]] == [
        (7.125, "high"),
        (-7.125, "low"),
        (5.5, "high"),
    ]


def test_all_null_and_constant_features_have_no_split(spark):
    df = make_df(
        spark,
        [(None, 0.0, True), (None, -0.0, False)],
        "absent int, same double, churn boolean",
    )
    assert_rows_equal(
        find_best_splits(df, ["absent", "same"]),
        [("absent", 2, 2, *[None] * 7), ("same", 2, 0, *[None] * 7)],
    )


@pytest.mark.parametrize("churns", ["x > 6", "x < 3"])
def test_decision_stump_routes_missing_values_to_side_with_same_label(spark, churns):
    df = spark.range(1_100).selectExpr(
        "id", "nullif(id % 11, 10) AS x", f"coalesce({churns}, true) AS churn"
    )
    stump = fit_churn_model(
        df, ["x"], Boosting(max_iter=1, max_depth=1, tuned=False), key=["id"]
    )
    assert stump.transform(df).filter("(p > 0.5) != churn").isEmpty()


def test_only_values_near_best_threshold_are_shuffled_individually(spark):
    rng, n_rows = random.Random(1), 6_000

    def make_row():
        x = 100 + 20 * rng.random()
        is_missing = rng.random() < 0.1
        return *([None, None] if is_missing else [x, -x]), rng.random() < (
            0.6 if is_missing or x > 113.1 else 0.1
        )

    rows = [make_row() for _ in range(n_rows)]
    df = make_df(spark, rows, "rising double, falling double, churn boolean").coalesce(
        2
    )
    with measuring(spark) as metrics:
        best_splits = find_best_splits(df, ["rising", "falling"]).toArrow()
    _assert_optimal_splits(best_splits, dict(zip(df.columns, zip(*rows))))
    assert metrics["shuffled"] < n_rows
