"""Backtest folds, the constant baseline, and evaluation metrics for externally supplied predictions."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.backtest import choose_cutoffs, with_fold_roles
from lapsewise.operators.metrics import (
    binned_ranking_metrics,
    brier_scores,
    exact_metrics,
    summarize_folds,
)
from lapsewise.plans.modelling import store_baseline_backtest
from lapsewise.queries.inputs import load_observations
from lapsewise.sources.scratch import materialize, resolve_output_dir
from lapsewise.sources.tables import read_table

_FOLD_KEY = ("model_name", "cutoff_date")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the backtest cutoffs and assign every observation to the train or test set of each fold."""
    observations = materialize(
        load_observations(spark, data_dir).select(
            "session_id", "observation_date", "churn"
        )
    )
    folds = with_fold_roles(observations, choose_cutoffs(observations))
    return folds.select(
        "cutoff_date", "session_id", "observation_date", "fold", "role", "churn"
    )


def backtest_constant_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a baseline model that always predicts the training churn rate."""
    observations = materialize(
        load_observations(spark, data_dir).select("observation_date", "churn")
    )
    return store_baseline_backtest(observations, resolve_output_dir(spark, output_dir))


def _load_exact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_metrics(read_table(spark, data_dir, "holdout_scores"), _FOLD_KEY)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score (mean squared error of the predicted probabilities) per model and fold."""
    return brier_scores(read_table(spark, data_dir, "holdout_scores"), _FOLD_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and fold."""
    return _load_exact_metrics(spark, data_dir).select(
        *_FOLD_KEY, "n_rows", "n_positive", "auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision per model and fold, a ranking metric suited to imbalanced churn labels."""
    return _load_exact_metrics(spark, data_dir).select(
        *_FOLD_KEY, "n_rows", "n_positive", "avg_precision"
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by the mean and standard deviation of each metric across folds."""
    return summarize_folds(_load_exact_metrics(spark, data_dir), ["model_name"])


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision to within 0.005 without sorting the predictions."""
    approx_metrics = binned_ranking_metrics(
        read_table(spark, data_dir, "holdout_scores"), _FOLD_KEY
    )
    return approx_metrics.withColumnsRenamed(
        {"auc": "approx_auc", "avg_precision": "approx_avg_precision"}
    )
