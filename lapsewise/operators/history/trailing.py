"""Features over a trailing window of days before each probe, rather than its full history.

The window boundaries split each key's timeline into segments. All rows in a segment enter the windows at the same probe
and expire at the same later probe, so a single range join assigns a row to its windows for every window length.

- Totals are pre-aggregated per segment, then merged with a sliding window frame over the segments.
- Quantiles, modes and distinct counts process a value twice regardless of window length: on entry and on expiry.
  Sketches do not support deletion, so 'approx_n_unique' is computed exactly. `ByValue` aggregates use the same counts.
- Ordered aggregates, including dispersion and decayed means, process each row once per window length; see `segments`.
- Lists and plain functions treat each window as a separate history, which duplicates a row for every window it is in.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.asof import join_spans
from lapsewise.operators.frames import explode_literals, union_by_name
from lapsewise.operators.history import value_counts
from lapsewise.operators.history.periods import EXPIRY_COLUMN
from lapsewise.operators.history.segments import compute_windowed_ordered_aggregates
from lapsewise.operators.history.spec import (
    DAY,
    KEY,
    ByValue,
    Feature,
    History,
    Mergeable,
    Ordered,
    Quantile,
)
from lapsewise.operators.history.totals import FORMULAS, BaseAggregates
from lapsewise.operators.skew import repartition_without_coalescing, clear_partitioning
from lapsewise.sources.scratch import materialize

_FullHistoryAggregator = Callable[
    [History, DataFrame, Sequence[Feature]], Iterable[DataFrame]
]

_PROBE_ROW_NUMBER = f"row_number() OVER (PARTITION BY {KEY} ORDER BY {DAY})"


def compute_trailing_features(
    history: History,
    probes: DataFrame,
    features: Sequence[Feature],
    aggregate_full_history: _FullHistoryAggregator,
) -> Iterator[DataFrame]:
    """Yield DataFrames that together hold the `last_days` features for probes with non-empty windows."""
    ordered_features = [
        feature for feature in features if isinstance(feature.operation, Ordered)
    ]
    for window_days in sorted({feature.last_days for feature in ordered_features}):
        yield compute_windowed_ordered_aggregates(
            history,
            probes,
            [f for f in ordered_features if f.last_days == window_days],
            window_days,
        )
    if other_features := [
        _with_exact_distinct_count(feature)
        for feature in features
        if feature not in ordered_features
    ]:
        yield from _compute_segment_features(
            history, probes, other_features, aggregate_full_history
        )


def _with_exact_distinct_count(feature: Feature) -> Feature:
    is_approximate = feature.operation == "approx_n_unique"
    return (
        replace(feature, operation="n_unique", alias=feature.name)
        if is_approximate
        else feature
    )


def _is_value_count_feature(feature: Feature) -> bool:
    return feature.operation in value_counts.OPERATIONS or isinstance(
        feature.operation, (Quantile, ByValue)
    )


def _compute_segment_features(
    history: History,
    probes: DataFrame,
    features: Sequence[Feature],
    aggregate_full_history: _FullHistoryAggregator,
) -> Iterator[DataFrame]:
    segmented_df = _assign_window_segments(
        history, probes, {feature.last_days for feature in features}
    )
    if mergeable_features := [
        f
        for f in features
        if f.operation in FORMULAS or isinstance(f.operation, Mergeable)
    ]:
        yield _compute_sliding_totals(history, segmented_df, probes, mergeable_features)
    if value_count_features := list(filter(_is_value_count_feature, features)):
        yield _compute_from_expiring_counts(segmented_df, probes, value_count_features)
    other_features = [
        feature
        for feature in features
        if feature not in mergeable_features + value_count_features
    ]
    for window_days in sorted({feature.last_days for feature in other_features}):
        window_features = [
            feature.of_whole_history()
            for feature in other_features
            if feature.last_days == window_days
        ]
        yield from _compute_per_window(
            history,
            segmented_df,
            probes,
            window_days,
            window_features,
            aggregate_full_history,
        )


def _is_in_any_window(window_days: int) -> Column:
    """Return whether a segment falls in at least one window of the given length."""
    return F.col("_enters.no") < F.col(f"_expires_{window_days}.no")


def _assign_window_segments(
    history: History, probes: DataFrame, window_lengths: set[int]
) -> DataFrame:
    """Return the rows that fall in at least one window, with their segment's end tick in `_stretch`.

    `_enters` is the first probe after a row, and `_expires_<length>` is the first probe whose window starts after it.
    Both are structs of the probe's `no` and `day`. A row that never expires gets the last probe number plus one and a null day.
    """
    probe = F.struct(F.expr(_PROBE_ROW_NUMBER).alias("no"), F.col(DAY).alias("day"))
    n_probes = F.count("*").over(Window.partitionBy(KEY)).cast("int")
    sentinel_probe = F.struct(
        (n_probes + 1).alias("no"), F.lit(None).cast(history.time_type).alias("day")
    )
    numbered_probes = repartition_without_coalescing(probes, KEY).withColumns(
        {"_probe": probe, "_never": sentinel_probe}
    )
    boundaries = numbered_probes.withColumn(
        "_length", explode_literals([0, *window_lengths], "bigint")
    )
    boundaries = boundaries.withColumn(
        "_until", history.tick(DAY) - F.col("_length") * history.ticks_per_day
    )

    asc_window, desc_window = (
        Window.partitionBy(KEY).orderBy(sort_fn("_until"))
        for sort_fn in (F.asc, F.desc)
    )

    def next_probe(window_days: int) -> Column:
        return F.min(
            F.when(F.col("_length") == window_days, F.col("_probe")).otherwise(
                F.col("_never")
            )
        ).over(desc_window)

    probe_bounds = {
        "_enters": next_probe(0),
        **{
            f"_expires_{window_days}": next_probe(window_days)
            for window_days in window_lengths
        },
    }
    intervals = boundaries.withColumns(
        {**probe_bounds, "_from": F.lag("_until").over(asc_window)}
    )
    segments = intervals.filter("_from IS DISTINCT FROM _until").select(
        F.col(KEY).alias("_span_key"),
        F.row_number().over(asc_window).alias("_span_no"),
        "_from",
        "_until",
        F.when(
            _is_in_any_window(max(window_lengths)),
            F.struct(F.col("_until").alias("_stretch"), *probe_bounds),
        ).alias("_value"),
    )
    dated_df = history.dated_rows().withColumn("_tick", history.tick(DAY))
    hot_keys = history.keys_to_spread()
    n_rows = history.rows_to_spread()
    joined_df = join_spans(
        dated_df,
        materialize(segments, "stretches"),
        key=KEY,
        date="_tick",
        hot=hot_keys,
        n_rows=n_rows,
    )
    return clear_partitioning(
        joined_df.filter("_value IS NOT NULL")
        .select("*", "_value.*")
        .drop("_tick", "_span_no", "_value")
    )


def _compute_sliding_totals(
    history: History,
    segmented_df: DataFrame,
    probes: DataFrame,
    features: Sequence[Feature],
) -> DataFrame:
    base_aggs = BaseAggregates(history, features)
    segment_totals = segmented_df.groupBy(KEY, "_stretch").agg(
        F.lit(True).alias("_has_rows"), *base_aggs.aggregates()
    )
    timeline = union_by_name(
        [segment_totals, probes.withColumn("_stretch", history.tick(DAY))]
    )

    def merge_over_window(window_days: int) -> Column:
        window = (
            Window.partitionBy(KEY)
            .orderBy("_stretch")
            .rangeBetween(1 - window_days * history.ticks_per_day, 0)
        )
        window_features = [
            feature for feature in features if feature.last_days == window_days
        ]
        fields = (
            base_aggs.merges[name](name).over(window).alias(name)
            for name in base_aggs.needed_by(window_features)
        )
        return F.when(F.max("_has_rows").over(window), F.struct(*fields)).alias(
            f"_last_{window_days}"
        )

    window_totals = timeline.select(
        KEY, DAY, *map(merge_over_window, {feature.last_days for feature in features})
    )
    feature_cols = (
        F.when(
            F.isnotnull(f"_last_{f.last_days}"),
            base_aggs.result(f, within=f"_last_{f.last_days}"),
        ).alias(f.name)
        for f in features
    )
    return window_totals.filter(F.isnotnull(DAY)).select(KEY, DAY, *feature_cols)


def _compute_from_expiring_counts(
    segmented_df: DataFrame, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    column_windows = list(
        dict.fromkeys((feature.column, feature.last_days) for feature in features)
    )
    entry_structs = (
        F.when(
            _is_in_any_window(window_days),
            F.struct(
                F.lit(i).alias("_column"),
                F.col(f"_expires_{window_days}.day").alias(EXPIRY_COLUMN),
            ),
        )
        for i, (_, window_days) in enumerate(column_windows)
    )
    entries = segmented_df.withColumn(DAY, F.col("_enters.day")).select(
        "*", F.inline(F.array(*entry_structs))
    )
    index_by_feature = {
        feature: column_windows.index((feature.column, feature.last_days))
        for feature in features
    }
    return value_counts.aggregate_entries(
        entries.filter("_column IS NOT NULL"),
        probes,
        index_by_feature,
        [DAY, EXPIRY_COLUMN],
    )


def _compute_per_window(
    history: History,
    segmented_df: DataFrame,
    probes: DataFrame,
    window_days: int,
    features: Sequence[Feature],
    aggregate_full_history: _FullHistoryAggregator,
) -> Iterator[DataFrame]:
    window_key = F.expr(f"_probe_no || ':' || string({KEY})")
    probe_numbers = F.explode(
        F.sequence("_enters.no", F.col(f"_expires_{window_days}.no") - 1)
    )
    exploded_df = (
        segmented_df.filter(_is_in_any_window(window_days))
        .withColumn("_probe_no", probe_numbers)
        .withColumn("_window", window_key)
    )
    window_history = History(
        exploded_df, "_window", history.date, history.same_day_order
    )

    numbered_probes = probes.withColumn("_probe_no", F.expr(_PROBE_ROW_NUMBER))
    window_probes = numbered_probes.select(
        F.col(KEY).alias("_owner"), window_key.alias(KEY), DAY
    )
    for feature_df in aggregate_full_history(
        window_history, window_probes.drop("_owner"), features
    ):
        yield feature_df.join(window_probes, [KEY, DAY]).drop(KEY).withColumnRenamed(
            "_owner", KEY
        )
