"""Features derived from value counts: distinct counts, quantiles, modes and `ByValue` aggregates.

The history is scanned once to get a count per key, value and period. Only `ByValue` aggregates need the full histogram
for each probe; all others scale with the number of counts plus the number of probes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.frames import explode_literals, union_by_name
from lapsewise.operators.history.periods import (
    EXPIRY_COLUMN,
    accumulate_periods,
    compute_scan_offsets,
    assign_probe_periods,
    with_expiry_deltas,
)
from lapsewise.operators.history.quantiles import running_quantiles
from lapsewise.operators.history.spec import DAY, KEY, Feature, History, Quantile
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize

# Maps each feature to its column index. Column types differ, so values are stored in `_value_0`, `_value_1` and so on.
_FeatureColumnIndex = Mapping[Feature, int]


def from_value_counts(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute value-count features for each probe that has a history."""
    columns = list(dict.fromkeys(feature.column for feature in features))
    entries = assign_probe_periods(history, probes).withColumn(
        "_column", explode_literals(range(len(columns)), "int")
    )
    return aggregate_entries(
        entries,
        probes,
        {feature: columns.index(feature.column) for feature in features},
        [DAY],
    )


def aggregate_entries(
    entries: DataFrame,
    probes: DataFrame,
    features: _FeatureColumnIndex,
    period_cols: Sequence[str],
) -> DataFrame:
    """Compute value-count features from history rows already assigned to a period and exploded by `_column` index."""
    columns_by_index = {index: feature.column for feature, index in features.items()}
    value_cols = (
        F.when(F.col("_column") == i, F.col(column)).alias(f"_value_{i}")
        for i, column in columns_by_index.items()
    )
    aggregated_df = entries.groupBy(KEY, *period_cols, "_column", *value_cols).agg(
        F.count("*").alias("_n")
    )
    counts = materialize(aggregated_df, "value-counts")

    features_by_handler = defaultdict(dict)
    for feature, index in features.items():
        handler = (
            _compute_quantiles
            if isinstance(feature.operation, Quantile)
            else OPERATIONS.get(feature.operation, _compute_by_value_aggregates)
        )
        features_by_handler[handler][feature] = index
    feature_dfs = (
        handler(counts.filter(F.col("_column").isin(*subset.values())), probes, subset)
        for handler, subset in features_by_handler.items()
    )
    return (
        union_by_name(feature_dfs)
        .groupBy(KEY, DAY)
        .agg(*(F.first(f.name, ignorenulls=True).alias(f.name) for f in features))
    )


def _get_value_key_columns(counts: DataFrame) -> list[str]:
    return [
        KEY,
        "_column",
        *(name for name in counts.columns if name.startswith("_value_")),
    ]


def _compute_running_counts(counts: DataFrame) -> DataFrame:
    """Return the delta `_n` and running count `_n_rows` for each value and period in which its count changes."""
    value_key_cols = _get_value_key_columns(counts)
    if EXPIRY_COLUMN in counts.columns:
        counts = (
            with_expiry_deltas(counts)
            .repartition(*value_key_cols)
            .groupBy(*value_key_cols, DAY)
            .agg(F.sum("_n").alias("_n"))
        )
    return counts.withColumn(
        "_n_rows", F.sum("_n").over(Window.partitionBy(value_key_cols).orderBy(DAY))
    )


def _numbered(probes: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(KEY)
    position_cols = {
        "_probe_no": F.row_number().over(key_window.orderBy(DAY)),
        "_n_probes": F.count("*").over(key_window),
    }
    return clear_partitioning(probes.withColumns(position_cols))


def _compute_count_intervals(
    counts: DataFrame, numbered_probes: DataFrame
) -> DataFrame:
    """Return each positive running count with its validity interval, from probe `_probe_no` to `_last` inclusive."""
    next_change = F.lead("_probe_no").over(
        Window.partitionBy(_get_value_key_columns(counts)).orderBy(DAY)
    )
    joined_df = clear_partitioning(_compute_running_counts(counts)).join(
        numbered_probes, [KEY, DAY]
    )
    intervals = joined_df.withColumn(
        "_last", F.coalesce(next_change - 1, F.col("_n_probes").cast("int"))
    )
    return intervals.filter("_n_rows > 0").drop(DAY, "_n_probes")


def _compute_distinct_counts(
    counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    """Count distinct values, including null, by counting each in the period in which it first appears."""
    if EXPIRY_COLUMN in counts.columns:
        return _compute_windowed_distinct_counts(
            _compute_running_counts(counts), probes, features
        )
    first_seen = counts.groupBy(_get_value_key_columns(counts)).agg(
        F.min(DAY).alias(DAY)
    )
    count_aggs = (
        F.count_if(F.col("_column") == index).alias(feature.name)
        for feature, index in features.items()
    )
    return accumulate_periods(
        first_seen.groupBy(KEY, DAY).agg(*count_aggs),
        probes,
        {feature.name: F.sum for feature in features},
    )


def _compute_windowed_distinct_counts(
    running_counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    """Count distinct values per window: +1 when a value's running count becomes positive, -1 when it returns to 0."""
    delta_sql = "int(_n_rows > 0) - int(_n_rows > _n)"
    delta_aggs = (
        F.expr(f"sum(if(_column = {index}, {delta_sql}, 0))").alias(f.name)
        for f, index in features.items()
    )
    cumulative_df = accumulate_periods(
        running_counts.groupBy(KEY, DAY).agg(*delta_aggs),
        probes,
        {feature.name: F.sum for feature in features},
    )
    return cumulative_df.withColumns(
        {feature.name: F.nullifzero(feature.name) for feature in features}
    )


def _compute_quantiles(
    counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    value = F.coalesce(
        *(F.col(f"_value_{index}").cast("double") for index in features.values())
    )
    other_cols = (name for name in counts.columns if not name.startswith("_value_"))
    numeric_counts = counts.select(*other_cols, value.alias("_value")).filter(
        "_value IS NOT NULL"
    )
    quantile_specs = {
        f.name: (index, 0.5 if f.operation == "median" else f.operation.share)
        for f, index in features.items()
    }
    return running_quantiles(numeric_counts, probes, quantile_specs)


def _mode_sort_key(index: int) -> Column:
    """Build a sort key over a column's running counts whose minimum is the mode. Null values are excluded."""
    return F.expr(
        f"nvl2(_value_{index}, struct(-_n_rows AS rank, _value_{index} AS value), NULL)"
    )


def _compute_modes(
    counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    """Compute the mode for each probe. Without expiry counts only grow, so the highest count so far identifies it."""
    if EXPIRY_COLUMN in counts.columns:
        return _compute_windowed_modes(counts, probes, features)
    mode_aggs = (
        F.min(_mode_sort_key(index)).alias(feature.name)
        for feature, index in features.items()
    )
    cumulative_df = accumulate_periods(
        _compute_running_counts(counts).groupBy(KEY, DAY).agg(*mode_aggs),
        probes,
        {f.name: F.min for f in features},
    )
    return cumulative_df.withColumns(
        {feature.name: F.col(feature.name)["value"] for feature in features}
    )


def _compute_windowed_modes(
    counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    """Compute each probe's mode as the minimum sort key over the intervals containing it, without exploding them per probe.

    Uses a reverse sparse table: each interval is covered by two overlapping blocks whose width is a power of two.
    Starting from the widest, each block propagates its minimum to its two halves until the blocks are single probes.
    """
    numbered_probes = _numbered(probes)
    widths = compute_scan_offsets(probes, KEY) or [1]
    column_indices = sorted(set(features.values()))
    width = F.expr("shiftleft(1, length(bin(_last - _probe_no)) - 1)")
    blocks = _compute_count_intervals(counts, numbered_probes).withColumn(
        "_width", width
    )
    blocks = blocks.withColumn(
        "_probe_no",
        F.expr("explode(array_distinct(array(_probe_no, _last - _width + 1)))"),
    )
    block_minima = (
        F.min(F.when(F.col("_width") == w, _mode_sort_key(i))).alias(f"_claim_{i}_{w}")
        for i in column_indices
        for w in widths
    )
    sparse_table = (
        union_by_name([blocks, numbered_probes])
        .groupBy(KEY, "_probe_no")
        .agg(F.max(DAY).alias(DAY), *block_minima)
    )

    def propagate_minimum(index: int, half_width: int) -> Column:
        parent_col = f"_claim_{index}_{2 * half_width}"
        lagged_parent = F.lag(parent_col, half_width).over(
            Window.partitionBy(KEY).orderBy("_probe_no")
        )
        return F.least(f"_claim_{index}_{half_width}", parent_col, lagged_parent)

    for half_width in reversed(widths[:-1]):
        sparse_table = sparse_table.withColumns(
            {
                f"_claim_{index}_{half_width}": propagate_minimum(index, half_width)
                for index in column_indices
            }
        )
    return sparse_table.select(
        KEY,
        DAY,
        *(
            F.col(f"_claim_{index}_1.value").alias(f.name)
            for f, index in features.items()
        ),
    )


def _compute_by_value_aggregates(
    counts: DataFrame, probes: DataFrame, features: _FeatureColumnIndex
) -> DataFrame:
    """Compute `ByValue` aggregates by forward-filling each value's running count to every probe until it next changes."""
    numbered_probes = _numbered(probes)
    probe_counts = _compute_count_intervals(counts, numbered_probes).withColumn(
        "_probe_no", F.explode(F.sequence("_probe_no", "_last"))
    )

    def build_aggregate(feature: Feature) -> Column:
        value = F.col(f"_value_{features[feature]}")
        has_rows = F.bool_or(F.col("_column") == features[feature])
        result = feature.operation.aggregate(
            value, F.when(value.isNotNull(), F.col("_n_rows"))
        )
        return F.when(has_rows, result).alias(feature.name)

    return (
        clear_partitioning(probe_counts.join(numbered_probes, [KEY, "_probe_no"]))
        .groupBy(KEY, DAY)
        .agg(*map(build_aggregate, features))
    )


OPERATIONS = {
    "n_unique": _compute_distinct_counts,
    "median": _compute_quantiles,
    "mode": _compute_modes,
}
