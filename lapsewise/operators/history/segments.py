"""`Ordered` aggregates: summaries of consecutive rows, combined in order by a user-defined merge function.

Each period's rows are folded into one summary; oversized periods use a tree reduction over short runs. A prefix scan
with doubling offsets then merges each period with all earlier ones. No collected list exceeds the run size, and no row
is joined to every later probe.

For trailing windows, time is split into blocks of the window length (van Herk, 1992; Gil and Werman, 1993). Every
window is then a suffix of one block plus a prefix of the next, which two scans compute. Nothing is ever subtracted from
a summary, and the cost does not grow with the number of windows that contain a row.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history.periods import (
    compute_scan_offsets,
    assign_periods,
    assign_probe_periods,
)
from lapsewise.operators.history.spec import DAY, KEY, Feature, History, Ordered
from lapsewise.operators.ordering import number_rows
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize

_SUMMARIES_PER_RUN = 512

_MergeFunction = Callable[[Column, Column], Column]


def ordered_aggregates(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute the `Ordered` features for each probe."""
    rows, merges = _build_row_summaries(
        assign_probe_periods(history, probes), history, features
    )
    periods = _summarize_periods(union_by_name([rows, probes]), merges)
    return _finalize_summaries(
        prefix_scan_summaries(periods, merges, DAY, compute_scan_offsets(probes, KEY)),
        merges,
        features,
    )


def prefix_scan_summaries(
    rows: DataFrame,
    merges: Mapping[str, _MergeFunction],
    order: str,
    offsets: list[int],
) -> DataFrame:
    """Merge each summary with all preceding summaries of its key, sorted by `order`.

    Runs one pass for each of the `offsets`, as returned by `compute_scan_offsets`.
    """
    key_window = Window.partitionBy(KEY).orderBy(order)
    for offset in offsets:
        paired = rows.withColumn(
            "_earlier", F.lag(F.struct(*merges), offset).over(key_window)
        )
        rows = paired.withColumns(
            {
                name: merge(F.col("_earlier")[name], F.col(name))
                for name, merge in merges.items()
            }
        )
    return rows


def compute_windowed_ordered_aggregates(
    history: History, probes: DataFrame, features: Sequence[Feature], last_days: int
) -> DataFrame:
    """Compute the `Ordered` features over the `last_days` days before each probe."""
    window_ticks = last_days * history.ticks_per_day
    boundaries = materialize(
        _build_segment_boundaries(probes, history.tick(DAY), window_ticks), "cuts"
    )
    dated = history.dated_rows().withColumn(DAY, history.tick(DAY))
    period_rows = assign_periods(dated, boundaries, F.col("_is_seen"), history)
    rows, merges = _build_row_summaries(period_rows, history, features)

    def merge_structs(earlier: str, later: str) -> Column:
        a, b = F.col(earlier), F.col(later)
        return F.struct(
            *(merge(a[name], b[name]).alias(name) for name, merge in merges.items())
        )

    # After the scans, `_head` covers the block's prefix up to each boundary and `_tail` the remaining suffix.
    block_window = Window.partitionBy(KEY, "_block").orderBy(DAY)
    periods = boundaries.join(_summarize_periods(rows, merges), [KEY, DAY], "left")
    periods = periods.withColumns(
        {
            "_head": F.struct(*merges),
            "_tail": F.lead(F.struct(*merges)).over(block_window),
        }
    )
    for offset in compute_scan_offsets(boundaries, KEY, "_block"):
        shifted_cols = {
            "_before": F.lag("_head", offset),
            "_after": F.lead("_tail", offset),
        }
        paired = periods.withColumns(
            {name: shifted.over(block_window) for name, shifted in shifted_cols.items()}
        )
        periods = paired.withColumns(
            {
                "_head": merge_structs("_before", "_head"),
                "_tail": merge_structs("_tail", "_after"),
            }
        )

    window_parts = periods.selectExpr(
        KEY,
        f"stack(2, _opens, _tail, NULL, _closes, NULL, _head) AS ({DAY}, _tail, _head)",
    )
    part_aggs = (
        F.first(part, ignorenulls=True).alias(part) for part in ("_tail", "_head")
    )
    windows = (
        window_parts.filter(F.isnotnull(DAY))
        .groupBy(KEY, DAY)
        .agg(*part_aggs)
        .withColumn("_whole", merge_structs("_tail", "_head"))
    )
    return _finalize_summaries(windows.select(KEY, DAY, "_whole.*"), merges, features)


def _build_segment_boundaries(
    probes: DataFrame, tick: Column, window_ticks: int
) -> DataFrame:
    """Return, as `DAY`, each tick at which a key's window of `window_ticks` starts, crosses into a new block or ends.

    `_opens` and `_closes` hold the dates of the probes whose windows start and end at the boundary. For the period
    ending at the boundary, `_block` is the start tick of its block and `_is_seen` is true if any window contains it.
    """

    def block_start_sql(end: str) -> str:
        return f"{end} - 1 - pmod({end} - 1, {window_ticks})"

    stack_args = f"_end - {window_ticks}, {DAY}, NULL, {block_start_sql('_end')}, NULL, NULL, _end, NULL, {DAY}"
    stacked = probes.withColumn("_end", tick).selectExpr(
        KEY, f"stack(3, {stack_args}) AS ({DAY}, _opens, _closes)"
    )
    boundaries = stacked.groupBy(KEY, DAY).agg(
        F.max("_opens").alias("_opens"), F.max("_closes").alias("_closes")
    )
    preceding_window = (
        Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    )
    is_in_any_window = F.count("_opens").over(preceding_window) > F.count(
        "_closes"
    ).over(preceding_window)
    return boundaries.withColumns(
        {"_block": F.expr(block_start_sql(DAY)), "_is_seen": is_in_any_window}
    )


def _build_row_summaries(
    period_rows: DataFrame, history: History, features: Sequence[Feature]
) -> tuple[DataFrame, dict[str, _MergeFunction]]:
    """Return the materialized per-row summaries, one column per feature, and each column's merge function."""
    features_by_column = {
        f"_summary_{index}": feature for index, feature in enumerate(features)
    }
    summaries = (
        F.col(feature.column).alias(name)
        for name, feature in features_by_column.items()
    )
    rows = materialize(
        period_rows.select(
            KEY, DAY, F.struct(*history.order).alias("_order"), *summaries
        ),
        "summaries",
    )
    return rows, {
        name: make_null_safe_merge(f.operation, rows.schema[name].dataType)
        for name, f in features_by_column.items()
    }


def finish(summary: Column, feature: Feature) -> Column:
    """Compute an `Ordered` feature's final value from the summary of a full history."""
    return F.when(summary.isNotNull(), feature.operation.finish(summary)).alias(
        feature.name
    )


def _finalize_summaries(
    summaries: DataFrame, names: Iterable[str], features: Sequence[Feature]
) -> DataFrame:
    return summaries.select(
        KEY,
        DAY,
        *(finish(F.col(name), feature) for name, feature in zip(names, features)),
    )


def make_null_safe_merge(operation: Ordered, summary_type: DataType) -> _MergeFunction:
    """Return a function that merges two summaries, either of which may be null."""

    def merge(earlier: Column, later: Column) -> Column:
        merged = operation.merge(earlier, later).cast(summary_type)
        return (
            F.when(earlier.isNull(), later)
            .when(later.isNull(), earlier)
            .otherwise(merged)
        )

    return merge


def _summarize_periods(
    rows: DataFrame, merges: Mapping[str, _MergeFunction]
) -> DataFrame:
    """Reduce the summaries to one row per key and period.

    The rows of an oversized period are numbered with a range-partitioned sort and folded across multiple tasks.
    """
    oversized_periods = materialize(
        rows.groupBy(KEY, DAY).count().filter(F.col("count") > _SUMMARIES_PER_RUN),
        "crowded",
    )
    (max_period_rows,) = oversized_periods.agg(F.max("count")).first()
    if max_period_rows is None:
        return _folded(rows, merges)

    regular_rows, runs = (
        clear_partitioning(rows.join(oversized_periods, [KEY, DAY], how))
        for how in ("left_anti", "left_semi")
    )
    runs = number_rows(runs, [KEY, DAY, "_order", *merges], "_order")
    while max_period_rows > _SUMMARIES_PER_RUN:
        runs = _folded(
            runs, merges, F.expr(f"_order div {_SUMMARIES_PER_RUN} AS _order")
        )
        max_period_rows = max_period_rows // _SUMMARIES_PER_RUN + 2
    return union_by_name([_folded(regular_rows, merges), _folded(runs, merges)])


def _folded(
    rows: DataFrame, merges: Mapping[str, _MergeFunction], *run: Column
) -> DataFrame:
    """Merge the summaries of each key, period and `run`, sorted by `_order`."""
    collected = rows.groupBy(KEY, DAY, *run).agg(
        F.sort_array(F.collect_list(F.struct("_order", *merges))).alias("_run")
    )
    folds = {
        name: F.aggregate(
            F.col("_run")[name], F.lit(None).cast(rows.schema[name].dataType), merge
        )
        for name, merge in merges.items()
    }
    return collected.withColumns(folds).drop("_run")
