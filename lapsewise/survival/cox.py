"""Proportional-hazards regression (Cox, 1972) with Breslow's method for ties.

Each Newton step is one distributed pass over the spells, pre-aggregated by duration and covariates. Only one
row is collected to the driver: the log-likelihood and its first and second derivatives.
"""

from collections.abc import Callable, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_literal_df, union_by_name
from lapsewise.operators.ordering import (
    SLICE_COLUMNS,
    sort_into_slices,
    with_preceding_totals,
)
from lapsewise.sources.scratch import checkpoint
from lapsewise.survival.spells import has_ended, usable_spells

_MAX_ITERATIONS = 60
_MAX_STEP_LENGTH = 5.0
_CONVERGENCE_TOLERANCE = 1e-6

# The information matrix of the standardized covariates is treated as singular if an eigenvalue, per event, is below this.
_SINGULARITY_TOLERANCE = 1e-10


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_proportional_hazards(
    spells: DataFrame, covariates: Mapping[str, Column]
) -> DataFrame:
    """Fit an all-cause Cox model and return one row per `covariate`, with its `coefficient` and `hazard_ratio`.

    Only valid spells with no null covariates are used; `n_spells` and `n_events` count those. The estimates
    are null if the likelihood has no unique finite maximum, as with collinearity or perfect separation.
    """
    covariate_cols = [f"x{index}" for index in range(len(covariates))]
    covariate_exprs = [
        value.cast("double").alias(name)
        for name, value in zip(covariate_cols, covariates.values())
    ]
    complete_cases = (
        usable_spells(spells).select("duration", "event", *covariate_exprs).dropna()
    )
    stats = complete_cases.agg(
        F.count("*").alias("n_spells"),
        F.count_if(has_ended()).alias("n_events"),
        F.array(*map(F.avg, covariate_cols)).alias("means"),
        F.array(*map(F.stddev_pop, covariate_cols)).alias("scales"),
        F.array(
            *(F.avg(F.when(has_ended(), F.col(name))) for name in covariate_cols)
        ).alias("event_means"),
    ).first()

    coefficients = [None] * len(covariate_cols)
    if stats.n_events and min(stats.scales) > 0:
        means = np.array(stats.means)
        scales = np.array(stats.scales)
        standardized_exprs = {
            name: (F.col(name) - mean) / scale
            for name, mean, scale in zip(covariate_cols, stats.means, stats.scales)
        }
        risk_set_df = _build_risk_set_table(
            complete_cases.withColumns(standardized_exprs), covariate_cols
        )
        event_sums = (np.array(stats.event_means) - means) / scales * stats.n_events
        beta_hat = _maximize_likelihood(
            lambda beta: _compute_partial_likelihood(
                risk_set_df, covariate_cols, event_sums, beta
            ),
            len(covariate_cols),
            stats.n_events,
        )
        if beta_hat is not None:
            coefficients = (beta_hat / scales).tolist()

    return create_literal_df(
        spells.sparkSession,
        zip(covariates, coefficients),
        "covariate string, coefficient double",
    ).select(
        "*",
        F.exp("coefficient").alias("hazard_ratio"),
        F.lit(stats.n_spells).cast("long").alias("n_spells"),
        F.lit(stats.n_events).cast("long").alias("n_events"),
    )


def _build_risk_set_table(spells: DataFrame, covariate_cols: list[str]) -> DataFrame:
    """Return spell counts in descending duration order, with an event-count row after each duration that has events.

    The rows preceding an event-count row form its risk set, even when one duration spans many slices.
    """
    spell_counts = spells.groupBy("duration", *covariate_cols).agg(
        F.count("*").alias("n_spells")
    )
    event_counts = (
        spells.filter(has_ended())
        .groupBy("duration")
        .agg(F.count("*").alias("n_ended"))
    )
    sliced_df = sort_into_slices(
        union_by_name([spell_counts, event_counts]),
        [F.desc("duration"), F.asc_nulls_first("n_ended")],
    )
    # Checkpoint with the partitioning and order the running sums need, so no Newton step has to shuffle or sort again.
    slice_col, position_col = SLICE_COLUMNS
    return checkpoint(
        sliced_df.repartition(
            sliced_df.rdd.getNumPartitions(), slice_col
        ).sortWithinPartitions(slice_col, position_col)
    )


def _compute_partial_likelihood(
    risk_set_df: DataFrame,
    covariate_cols: list[str],
    event_sums: np.ndarray,
    beta: np.ndarray,
) -> _Likelihood:
    indices = range(len(covariate_cols))
    index_pairs = list(combinations_with_replacement(indices, 2))
    risk_sql = f"n_spells * exp({' + '.join(f'{weight!r}D * {name}' for weight, name in zip(beta.tolist(), covariate_cols))})"
    moment_exprs = {
        "s": "risk",
        **{f"s_{i}": f"risk * {covariate_cols[i]}" for i in indices},
        **{
            f"s_{i}_{j}": f"risk * {covariate_cols[i]} * {covariate_cols[j]}"
            for i, j in index_pairs
        },
    }
    risk_set_sums = with_preceding_totals(
        risk_set_df.selectExpr("*", f"{risk_sql} AS risk"), [], moment_exprs
    )

    def sum_over_events(expr: str) -> str:
        """Return SQL that sums `expr` over events. If a large step underflows a risk set, yield NaN rather than skip it."""
        return f"sum(n_ended * if(s > 0, {expr}, double('NaN')))"

    mean_exprs = (sum_over_events(f"s_{i} / s") for i in indices)
    covariance_exprs = (
        sum_over_events(f"s_{i}_{j} / s - (s_{i} / s) * (s_{j} / s)")
        for i, j in index_pairs
    )
    sums = risk_set_sums.selectExpr(
        f"{sum_over_events('ln(s)')} AS log_risk",
        f"array({', '.join(mean_exprs)}) AS expected",
        f"array({', '.join(covariance_exprs)}) AS covariances",
    ).first()
    information = np.zeros((len(covariate_cols), len(covariate_cols)))
    for (i, j), covariance in zip(index_pairs, sums.covariances):
        information[i, j] = information[j, i] = covariance
    return _Likelihood(
        beta @ event_sums - sums.log_risk,
        event_sums - np.array(sums.expected),
        information,
    )


def _maximize_likelihood(
    likelihood_fn: Callable[[np.ndarray], _Likelihood], n_covariates: int, n_events: int
) -> np.ndarray | None:
    """Run damped Newton-Raphson. Return None if the information matrix is singular or the estimates do not converge."""
    beta = np.zeros(n_covariates)
    likelihood, damping = likelihood_fn(beta), 1.0
    for _ in range(_MAX_ITERATIONS):
        if (
            np.linalg.eigvalsh(likelihood.information)[0]
            < _SINGULARITY_TOLERANCE * n_events
        ):
            return None
        step = np.linalg.solve(likelihood.information, likelihood.gradient)
        step_length = np.abs(step).max()
        if step_length < _CONVERGENCE_TOLERANCE:
            return beta + step
        next_beta = beta + step * damping * min(1.0, _MAX_STEP_LENGTH / step_length)
        next_likelihood = likelihood_fn(next_beta)
        if np.isfinite(
            next_likelihood.information
        ).all() and next_likelihood.value >= likelihood.value - 1e-12 * abs(
            likelihood.value
        ):
            beta = next_beta
            likelihood = next_likelihood
            damping = 1.0
        else:
            damping /= 2
    return None
