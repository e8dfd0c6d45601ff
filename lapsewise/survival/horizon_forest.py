"""Individual cumulative incidence curves in continuous time, trained on sampled horizons (Alberge et al., 2025).

Each spell is expanded into several training examples, each with a random horizon as an extra feature and the event
status at that horizon as the label. Examples censored before their horizon have no label and are dropped. Inverse
probability of censoring weighting (IPCW) of the remaining examples compensates for them. One random forest per event
then estimates its incidence directly by least squares.

The censoring distribution is estimated over all spells together, so censoring must be independent of the features.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_int_below
from lapsewise.models.classifier import repartition_for_training
from lapsewise.models.encoding import ENCODED, FEATURES, tree_inputs
from lapsewise.operators.frames import explode_literals
from lapsewise.operators.ordering import sort_into_slices, with_preceding_totals
from lapsewise.operators.skew import repartition_without_coalescing
from lapsewise.runtime import run_concurrently
from lapsewise.sources.scratch import checkpoint, materialize
from lapsewise.survival.spells import (
    CENSORED,
    class_of_event,
    event_codes,
    has_ended,
    usable_spells,
)

# Tolerance for floating-point error that pushes a sum of probabilities above 1.
_EPSILON = 1e-12


def _features() -> Column:
    """Build the feature vector from a spell's `_inputs` and the horizon's index in the time grid."""
    return array_to_vector(
        F.array_append("_inputs", F.col("_knot").cast("double"))
    ).alias(FEATURES)


def estimate_censoring_survival(spells: DataFrame, n_spells: int) -> DataFrame:
    """Return `n_ended`, `n_ended_before` and `watched` for each `duration`.

    `watched` is the Kaplan-Meier probability of remaining uncensored for at least that long. At tied times, events are
    assumed to occur just before censoring.
    """
    duration_counts = spells.groupBy("duration").agg(
        F.count("*").alias("n_exits"), F.count_if(has_ended()).alias("n_ended")
    )
    sliced_df = sort_into_slices(duration_counts, ["duration"])
    cumulative_counts = materialize(
        with_preceding_totals(
            sliced_df, [], {"n_gone": "n_exits", "n_ended_before": "n_ended"}
        )
    )
    log_factor_sql = (
        f"log1p(try_divide(n_ended - n_exits, {n_spells} - n_gone - n_ended))"
    )
    log_survival_df = with_preceding_totals(
        cumulative_counts, [], {"log_watched": log_factor_sql}
    )
    return log_survival_df.selectExpr(
        "duration", "n_ended", "n_ended_before", "exp(log_watched) AS watched"
    )


class HorizonForest(Estimator):
    """Fits full incidence curves to spells encoded by a `TableEncoder`. The time grid is derived from the data.

    Args:
        key: the columns that identify a training spell.
        n_steps: the approximate number of points in the time grid, spaced at equal event counts.
        n_horizons: the number of horizons sampled per spell, one from each of that many strata of the grid.
    """

    def __init__(
        self,
        key: Sequence[str],
        n_steps: int = 64,
        n_horizons: int = 8,
        n_trees: int = 10,
        max_depth: int = 8,
        min_leaf_rows: int = 50,
        seed: int = 0,
    ) -> None:
        super().__init__()
        if min(n_steps, n_horizons) < 1:
            raise ValueError("n_steps and n_horizons must be positive")
        self.key = list(key)
        self.n_steps = n_steps
        self.n_horizons = n_horizons
        self.seed = seed
        # Use a regressor: MLlib's classifiers merge leaves that predict the same class, which would flatten the curves.
        # Every split considers the horizon feature, and there are enough bins to separate any two grid points.
        self.forest = RandomForestRegressor(
            featuresCol=FEATURES,
            weightCol="weight",
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="all",
            maxBins=max(2 * n_steps, 32),
            seed=seed,
        )

    def _fit(self, dataset: DataFrame) -> "HorizonForestModel":
        spells = usable_spells(dataset).withColumn(
            "duration", F.col("duration").cast("double")
        )
        codes = event_codes(spells)
        if not codes:
            return HorizonForestModel([], [], codes)
        n_spells, n_events = spells.agg(F.count("*"), F.count_if(has_ended())).first()
        censoring_curve = materialize(
            estimate_censoring_survival(spells, n_spells), "durations"
        )
        grid = self._grid(censoring_curve, n_events)

        examples = self._examples(
            spells.join(censoring_curve.select("duration", "watched"), "duration"), grid
        )
        # All trees are trained in the same passes, so the cost per example scales with the number of trees.
        training_cost = n_spells * self.n_horizons * self.forest.getNumTrees()
        repartitioned_df = repartition_for_training(
            examples, [*self.key, "_draw"], training_cost
        )
        train_df = checkpoint(repartitioned_df.select(_features(), "event", "weight"))

        def fit_event_forest(code: int) -> RandomForestRegressionModel:
            regressor = self.forest.copy().setPredictionCol(
                f"_incidence_{codes.index(code)}"
            )
            return regressor.fit(
                train_df.withColumn("label", (F.col("event") == code).cast("double"))
            )

        return HorizonForestModel(
            run_concurrently(dataset.sparkSession, fit_event_forest, codes),
            list(grid),
            codes,
        )

    def _grid(self, censoring_curve: DataFrame, n_events: int) -> dict[float, float]:
        """Map exact quantiles of the event times to the probability of remaining uncensored until each.

        If a full step's worth of events is tied at one time, such as a renewal date, the instant just before it is
        added to preserve the jump in the curve.
        """
        is_quantile_sql = f"n_ended_before * {self.n_steps} % {n_events} + n_ended * {self.n_steps} >= {n_events}"
        grid = {}
        for row in sorted(censoring_curve.filter(is_quantile_sql).collect()):
            if row.n_ended * self.n_steps >= n_events and row.n_ended > 1:
                grid.setdefault(math.nextafter(row.duration, 0), row.watched)
            grid[row.duration] = row.watched
        return grid

    def _examples(self, spells: DataFrame, grid: dict[float, float]) -> DataFrame:
        """Return one weighted row per spell and sampled `_knot` at which its status is known, with the `event` by then."""
        stratified_offset = F.col("_draw") * len(grid) + random_int_below(
            len(grid), self.seed, "_draw", *self.key
        )
        sampled_df = spells.withColumn("_inputs", tree_inputs()).withColumn(
            "_draw", explode_literals(range(self.n_horizons), "int")
        )
        sampled_df = sampled_df.withColumn(
            "_knot", F.floor(stratified_offset / self.n_horizons).cast("int")
        )

        horizon, uncensored_prob_at_horizon = (
            F.lit(list(values))[F.col("_knot")] for values in (grid, grid.values())
        )
        has_ended_by_horizon = has_ended() & (F.col("duration") <= horizon)
        return sampled_df.filter(
            has_ended_by_horizon | (F.col("duration") >= horizon)
        ).withColumns(
            {
                "event": F.when(has_ended_by_horizon, F.col("event")).otherwise(
                    CENSORED
                ),
                "weight": 1
                / F.when(has_ended_by_horizon, F.col("watched")).otherwise(
                    uncensored_prob_at_horizon
                ),
            }
        )


class HorizonForestModel(Model):
    """Cumulative incidence model fitted by `HorizonForest`.

    Attributes:
        forests: one fitted forest per event code in `codes`.
        time_grid: the fitted time points. Curves start at 0, are linear between points, and are constant after the last.
        codes: the event codes seen in training.
    """

    def __init__(
        self,
        forests: Sequence[RandomForestRegressionModel],
        time_grid: Sequence[float],
        codes: Sequence[int],
    ) -> None:
        super().__init__()
        self.forests = list(forests)
        self.time_grid = list(time_grid)
        self.codes = list(codes)

    def predict_cumulative_incidence(
        self,
        df: DataFrame,
        times: Sequence[float] | None = None,
        codes: Sequence[int] | None = None,
    ) -> DataFrame:
        """Predict the `incidence` for each row, `event` and `time`, defaulting to the fitted `codes` and `time_grid`.

        Full curves are computed once per distinct feature vector, so no value depends on the other requested times.
        Events not seen in training have incidence 0.
        """
        times = list(
            dict.fromkeys(map(float, self.time_grid if times is None else times))
        )
        if not all(time >= 0 for time in times):
            raise ValueError(f"times must not be negative, unlike some of {times}")
        passthrough_cols = df.drop(ENCODED, "event", "time", "incidence").columns
        incidence = F.lit(0.0)
        if self.forests and times:
            df = df.withColumn("_inputs", tree_inputs())
            interpolated_values = F.expr(
                f"transform(curves, curve -> array({', '.join(map(self._value_at, times))})) AS _values"
            )
            df = df.join(
                self._curves(df).select("_inputs", interpolated_values), "_inputs"
            )
            incidence = F.coalesce(
                F.get("_values", class_of_event(self.codes) - 1)[F.col("_place")],
                incidence,
            )
        return (
            df.withColumn(
                "event",
                explode_literals(self.codes if codes is None else codes, "bigint"),
            )
            .select(
                "*",
                F.posexplode(F.lit(times).cast("array<double>")).alias(
                    "_place", "_time"
                ),
            )
            .select(
                *passthrough_cols,
                "event",
                F.col("_time").alias("time"),
                incidence.alias("incidence"),
            )
        )

    def _curves(self, df: DataFrame) -> DataFrame:
        """Compute the per-event `curves` for each distinct `_inputs`, evaluated at time 0 and at each grid point.

        The forest's estimates may not be monotonic in time. Sorting them (monotone rearrangement) fixes this without
        increasing the error (Chernozhukov et al., 2009). All curves are then truncated at `last`, the last index at
        which they sum to at most 1.
        """
        distinct_inputs = repartition_without_coalescing(
            df.select("_inputs").distinct(), "_inputs"
        )
        features_df = distinct_inputs.withColumn(
            "_knot", explode_literals(range(len(self.time_grid)), "int")
        ).select("_inputs", _features())
        prediction_cols = [forest.getPredictionCol() for forest in self.forests]
        monotonic_exprs = (
            F.expr(f"array_prepend(sort_array(collect_list({name})), 0D) AS {name}")
            for name in prediction_cols
        )
        last_index_sql = f"size(filter(arrays_zip({', '.join(prediction_cols)}), at -> at.{' + at.'.join(prediction_cols)} <= {1 + _EPSILON}D)) - 1"
        curves = (
            PipelineModel(self.forests)
            .transform(features_df)
            .groupBy("_inputs")
            .agg(*monotonic_exprs)
        )
        return materialize(
            curves.selectExpr(
                "_inputs",
                f"array({', '.join(prediction_cols)}) AS curves",
                f"{last_index_sql} AS last",
            )
        )

    def _value_at(self, time: float) -> str:
        """Return SQL that linearly interpolates a `curve` from `_curves` at `time`."""
        knots = [0.0, *self.time_grid]
        left_index = bisect_right(knots, time) - 1
        fraction = (
            (time - knots[left_index]) / (knots[left_index + 1] - knots[left_index])
            if time < knots[-1]
            else 0.0
        )
        low, high = (
            f"curve[least({index}, last)]" for index in (left_index, left_index + 1)
        )
        return f"least({low} + ({high} - {low}) * {fraction!r}D, {high}) * {1 - 2 * _EPSILON}D"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict_cumulative_incidence(dataset)
