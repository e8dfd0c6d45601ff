"""Features computed with a single shuffle of the history, for the common case of keys with few rows and few probes.

Rows are joined to probes by key, and each probe aggregates the rows visible to it. The joined pairs are never shuffled.
`find_heavy_keys` identifies keys that would produce too many pairs; those use the plans that do not duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.history import value_counts
from lapsewise.operators.history.segments import finish, make_null_safe_merge
from lapsewise.operators.history.spec import (
    DAY,
    KEY,
    ByValue,
    Feature,
    History,
    Mergeable,
    Ordered,
    with_feature_input_columns,
)
from lapsewise.operators.history.totals import FORMULAS, BaseAggregates
from lapsewise.operators.skew import find_large_keys, repartition_without_coalescing

_MAX_PROBES_PER_KEY = 128
_MOST_PROBES_PER_ROW = 32

# Run-length encode the sorted `_values#`: find each run's start index, then pair each value with its negated count.
_RUN_STARTS = "array_compact(transform(_values#, (value, i) -> if(value <=> get(_values#, i - 1), NULL, i)))"
_HISTOGRAM = """transform(_starts#, (place, i) ->
    struct(bigint(place - coalesce(get(_starts#, i + 1), size(_values#))) AS rank, _values#[place] AS value))"""


def _is_total(feature: Feature) -> bool:
    return feature.operation in FORMULAS or isinstance(feature.operation, Mergeable)


def _needs_value_list(feature: Feature) -> bool:
    uses_value_counts = feature.operation in value_counts.OPERATIONS or isinstance(
        feature.operation, ByValue
    )
    return uses_value_counts or feature.quantile_share is not None


def select_pair_join_features(features: Sequence[Feature]) -> list[Feature]:
    """Select the features to compute with `compute_pair_join_features`.

    Return an empty list if the only candidates are full-history totals, which already need just one shuffle.
    """
    supported = [
        f
        for f in features
        if _is_total(f) or _needs_value_list(f) or isinstance(f.operation, Ordered)
    ]
    return (
        supported
        if any(feature.last_days or not _is_total(feature) for feature in supported)
        else []
    )


def _is_seen(age: Column, history: History, features: Sequence[Feature]) -> Column:
    """Return whether a row `age` ticks before its probe falls within any feature's lookback window."""
    window_lengths = [feature.last_days for feature in features]
    return (
        age > 0
        if None in window_lengths
        else age.between(1, max(window_lengths) * history.ticks_per_day)
    )


def find_heavy_keys(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Return keys with many rows, many probes, or a date visible to many probes. May contain duplicates."""
    tick = history.tick(DAY)
    date_window = Window.partitionBy(KEY).orderBy(DAY)
    exceeds_overlap_limit = _is_seen(
        tick - F.lag(tick, _MOST_PROBES_PER_ROW).over(date_window), history, features
    )
    flagged_probes = probes.withColumn(
        "_is_busy",
        exceeds_overlap_limit
        | (F.row_number().over(date_window) > _MAX_PROBES_PER_KEY),
    )
    return (
        flagged_probes.filter("_is_busy")
        .select(KEY)
        .union(find_large_keys(history.rows, history.key))
    )


def compute_pair_join_features(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute the features from `select_pair_join_features` for each probe with at least one visible row."""
    partitioned_rows = repartition_without_coalescing(
        history.rows, history.key, n_rows=history.rows_to_spread()
    )
    history, features = with_feature_input_columns(
        replace(history, rows=partitioned_rows), features
    )
    age = history.tick(DAY) - history.tick("_dated")
    pairs = history.dated_rows().withColumnRenamed(DAY, "_dated").join(probes, KEY)
    window_lengths = dict.fromkeys(feature.last_days for feature in features)
    windows = [
        _WindowExpressions(history, age, [f for f in features if f.last_days == length])
        for length in window_lengths
    ]

    grouped_pairs = pairs.filter(_is_seen(age, history, features)).groupBy(KEY, DAY)
    table = grouped_pairs.agg(
        *(
            aggregate.alias(name)
            for window in windows
            for name, aggregate in window.aggregates.items()
        )
    )
    table = table.withColumns(
        {name: expr for window in windows for name, expr in window.first_steps.items()}
    )
    table = table.withColumns(
        {name: expr for window in windows for name, expr in window.histograms.items()}
    )
    results = [
        result.alias(name)
        for window in windows
        for name, result in window.results.items()
    ]
    by_value_aggregates = [entry for window in windows for entry in window.by_value]
    if not by_value_aggregates:
        return table.select(KEY, DAY, *results)

    histograms = list(dict.fromkeys(histogram for histogram, _ in by_value_aggregates))
    entries = F.inline_outer(F.arrays_zip(*histograms)).alias(*histograms)
    exploded = table.select(
        KEY, DAY, *results, *(window.has_rows for window in windows), entries
    )
    passthrough_columns = (
        F.first(name).alias(name) for window in windows for name in window.results
    )
    return exploded.groupBy(KEY, DAY).agg(
        *passthrough_columns, *(aggregate for _, aggregate in by_value_aggregates)
    )


class _WindowExpressions:
    """Column expressions for features that share a lookback window.

    Attributes:
        has_rows: name of the aggregate that indicates whether the window contains any rows.
        aggregates: aggregates over a probe's pairs. `first_steps`, `histograms` and `results` follow in that order.
        by_value: for each `ByValue` feature, the histogram column name and the aggregate over its entries.
    """

    def __init__(
        self, history: History, age: Column, features: Sequence[Feature]
    ) -> None:
        self._history = history
        self._sees = _is_seen(age, history, features)
        self._suffix = f"_{features[0].last_days or 0}"
        self.has_rows = f"_has_rows{self._suffix}"
        self.aggregates = {self.has_rows: F.bool_or(self._sees)}
        self.first_steps: dict[str, Column] = {}
        self.histograms: dict[str, Column] = {}
        self.results: dict[str, Column] = {}
        self.by_value: list[tuple[str, Column]] = []

        if total_features := list(filter(_is_total, features)):
            self._add_totals(total_features)
        if ordered_features := [
            feature for feature in features if isinstance(feature.operation, Ordered)
        ]:
            self._add_folds(ordered_features)
        columns = [feature.column for feature in features]
        for feature in filter(_needs_value_list, features):
            add_feature = (
                self._add_counted
                if feature.quantile_share is None
                else self._add_quantile
            )
            add_feature(feature, f"{self._suffix}_{columns.index(feature.column)}")

    def _sorted(self, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(self._sees, value)))

    def _add_totals(self, features: Sequence[Feature]) -> None:
        totals = BaseAggregates(self._history, features)
        struct_name = f"_totals{self._suffix}"
        fields = (
            totals.merges[name](F.when(self._sees, F.expr(term))).alias(name)
            for name, term in totals.terms.items()
        )
        self.aggregates[struct_name] = F.struct(*fields)
        self.results |= {
            f.name: F.when(F.col(self.has_rows), totals.result(f, within=struct_name))
            for f in features
        }

    def _add_folds(self, features: Sequence[Feature]) -> None:
        array_name = f"_run{self._suffix}"
        features_by_alias = {
            f"_summary{self._suffix}_{i}": f for i, f in enumerate(features)
        }
        summaries = (
            F.col(feature.column).alias(name)
            for name, feature in features_by_alias.items()
        )
        self.aggregates[array_name] = self._sorted(
            F.struct(F.struct(*self._history.order).alias("_order"), *summaries)
        )
        for name, feature in features_by_alias.items():
            summary_type = (
                self._history.rows.select(feature.column)
                .schema.toNullable()[0]
                .dataType
            )
            merge = make_null_safe_merge(feature.operation, summary_type)
            self.first_steps[name] = F.aggregate(
                F.col(array_name)[name], F.lit(None).cast(summary_type), merge
            )
            self.results[feature.name] = finish(F.col(name), feature)

    def _add_quantile(self, feature: Feature, suffix: str) -> None:
        array_name = f"_numbers{suffix}"
        self.aggregates[array_name] = self._sorted(F.col(feature.column).cast("double"))
        position = (F.size(array_name) - 1) * float(feature.quantile_share)
        lower, upper = (
            F.get(array_name, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        self.results[feature.name] = F.when(lower == upper, lower).otherwise(
            lower * (1 - position % 1) + upper * (position % 1)
        )

    def _add_counted(self, feature: Feature, suffix: str) -> None:
        value = F.col(feature.column)
        histogram = f"_histogram{suffix}"
        self.aggregates[f"_values{suffix}"] = self._sorted(value)
        self.first_steps[f"_starts{suffix}"] = F.expr(_RUN_STARTS.replace("#", suffix))
        if feature.operation == "n_unique":
            self.aggregates[f"_has_null{suffix}"] = F.bool_or(
                self._sees & value.isNull()
            )
            distinct_count = F.size(f"_starts{suffix}") + F.col(
                f"_has_null{suffix}"
            ).cast("long")
            self.results[feature.name] = F.nullifzero(distinct_count)
            return

        self.histograms[histogram] = F.expr(_HISTOGRAM.replace("#", suffix))
        if feature.operation == "mode":
            self.results[feature.name] = F.array_min(histogram)["value"]
        else:
            aggregate = feature.operation.aggregate(
                F.col(histogram)["value"], -F.col(histogram)["rank"]
            )
            self.by_value.append(
                (
                    histogram,
                    F.when(F.bool_or(self.has_rows), aggregate).alias(feature.name),
                )
            )
