"""Features that depend on a history's individual values: lists, sketches and arbitrary aggregates.

Each function takes a history, probes and features, and computes those features for the probes that
have history. Rows are pre-aggregated by value before any per-key step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.history.periods import (
    accumulate_periods,
    expand_to_later_probes,
    assign_probe_periods,
)
from lapsewise.operators.history.spec import DAY, KEY, Feature, History
from lapsewise.operators.history.totals import BaseAggregates

# 4,096 entries: exact up to that many distinct values, with a standard error of 1.6% above that.
_SKETCH_LOG2_ENTRIES = 12


def _first_occurrences(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Deduplicate by key, `_feature` index and value, keeping the period and `_order` of the first occurrence.

    Input columns can differ in type, so each feature has its own value column: `_value_0`, `_value_1` and so on.
    """
    rows = assign_probe_periods(history, probes).withColumn(
        "_feature", F.explode(F.lit(list(range(len(features)))))
    )
    value_columns = (
        F.when(F.col("_feature") == i, F.col(f.column)).alias(f"_value_{i}")
        for i, f in enumerate(features)
    )
    return rows.groupBy(KEY, "_feature", *value_columns).agg(
        F.min(DAY).alias(DAY), F.min(F.struct(*history.order)).alias("_order")
    )


def distinct_lists(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute 'unique' features: the distinct values, including null, in order of first appearance."""

    def collect_values(feature_index: int) -> Column:
        entry = F.when(
            F.col("_feature") == feature_index,
            F.struct("_order", f"_value_{feature_index}"),
        )
        return F.sort_array(F.collect_list(entry))[f"_value_{feature_index}"]

    visible_values = expand_to_later_probes(
        _first_occurrences(history, probes, features), probes
    )
    return visible_values.groupBy(KEY, DAY).agg(
        *(collect_values(i).alias(feature.name) for i, feature in enumerate(features))
    )


def estimated_distinct_counts(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """'approx_n_unique', and any running totals beside it: a sketch per period is shuffled, not the values.

    Theta sketches depend only on the set of values, so repeats and row order never move an estimate.
    Hashing first gives every type, and null, something to count.
    """
    sketch_features = [
        feature for feature in features if feature.operation == "approx_n_unique"
    ]
    totals = BaseAggregates(
        history, [feature for feature in features if feature not in sketch_features]
    )
    sketches = (
        F.theta_sketch_agg(F.xxhash64(f.column), _SKETCH_LOG2_ENTRIES).alias(f.name)
        for f in sketch_features
    )
    periods = (
        assign_probe_periods(history, probes)
        .groupBy(KEY, DAY)
        .agg(*sketches, *totals.aggregates())
    )

    sketch_merges = {
        f.name: lambda sketch: F.theta_union_agg(sketch, _SKETCH_LOG2_ENTRIES)
        for f in sketch_features
    }
    estimates = (F.theta_sketch_estimate(name).alias(name) for name in sketch_merges)
    return accumulate_periods(periods, probes, sketch_merges | totals.merges).select(
        KEY, DAY, *estimates, *totals.results
    )


def whole_history_aggregates(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute 'implode' and custom aggregates, which are not mergeable and so repeat each row per later probe.

    'implode' collects an entire history into one array. Use `unroll_history` if histories can be long.
    """

    def build_aggregate(feature: Feature) -> Column:
        value = F.col(feature.column)
        if feature.operation == "implode":
            return F.sort_array(
                F.collect_list(F.struct(*history.order, value.alias("_value")))
            )["_value"]
        return feature.operation(value)

    rows = expand_to_later_probes(assign_probe_periods(history, probes), probes)
    return rows.groupBy(KEY, DAY).agg(
        *(build_aggregate(feature).alias(feature.name) for feature in features)
    )
