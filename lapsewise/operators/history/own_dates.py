"""Expanding quantiles and `Ordered` aggregates at each date in a history, for keys that fit in one task.

The dates come from the history itself, so no probe table or join is needed. Rows are shuffled once by key, features
are computed over each row's preceding rows, and the first row of each date is kept.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.history.periods import compute_scan_offsets
from lapsewise.operators.history.rank_search import with_expanding_quantiles
from lapsewise.operators.history.segments import (
    finish,
    prefix_scan_summaries,
    make_null_safe_merge,
)
from lapsewise.operators.history.spec import (
    DAY,
    KEY,
    Feature,
    History,
    Ordered,
    with_feature_input_columns,
)
from lapsewise.operators.skew import repartition_without_coalescing


def suits(feature: Feature) -> bool:
    """Return whether `running_features` supports the feature."""
    return not feature.last_days and (
        isinstance(feature.operation, Ordered) or feature.quantile_share is not None
    )


def running_features(history: History, features: Sequence[Feature]) -> DataFrame:
    """Compute features for each key and date in the history, using only strictly earlier rows."""
    partitioned_history, features = with_feature_input_columns(
        replace(
            history, rows=repartition_without_coalescing(history.rows, history.key)
        ),
        features,
    )
    ordered_features = {
        f"_summary_{i}": f
        for i, f in enumerate(features)
        if isinstance(f.operation, Ordered)
    }
    quantile_features = {
        f"_value_{i}": f
        for i, f in enumerate(features)
        if not isinstance(f.operation, Ordered)
    }
    summaries = (
        F.col(feature.column).alias(name) for name, feature in ordered_features.items()
    )
    values = (
        F.col(feature.column).cast("double").alias(name)
        for name, feature in quantile_features.items()
    )
    sort_window = Window.partitionBy(KEY).orderBy(
        *partitioned_history.order,
        *(feature.column for feature in ordered_features.values()),
    )
    rows = partitioned_history.dated_rows().select(
        KEY, DAY, F.row_number().over(sort_window).alias("_place"), *summaries, *values
    )

    position_window = Window.partitionBy(KEY).orderBy("_place")
    is_first_of_day = ~F.lag(DAY).over(position_window).eqNullSafe(F.col(DAY))
    rows = rows.withColumns(
        {
            "_opens_day": is_first_of_day,
            **{name: F.lag(name).over(position_window) for name in ordered_features},
        }
    )
    if ordered_features:
        schema = rows.schema.toNullable()
        merges = {
            name: make_null_safe_merge(feature.operation, schema[name].dataType)
            for name, feature in ordered_features.items()
        }
        rows = prefix_scan_summaries(
            rows, merges, "_place", compute_scan_offsets(history.dated_rows(), KEY)
        )
    rows = rows.select(
        KEY,
        DAY,
        "_place",
        "_opens_day",
        *quantile_features,
        *(finish(F.col(name), f) for name, f in ordered_features.items()),
    )
    if quantile_features:
        rows = with_expanding_quantiles(
            rows,
            "_place",
            {name: f.quantile_share for name, f in quantile_features.items()},
        )
    daily_rows = rows.filter("_opens_day").drop("_place", "_opens_day")
    return daily_rows.withColumnsRenamed(
        {name: feature.name for name, feature in quantile_features.items()}
    )
