"""Split each key's timeline into periods at its probe dates. A probe's history is all periods up to its own.

Each history row is aggregated once, into its period, and the periods are then merged cumulatively. The
cost scales with rows plus probes rather than with their product.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.asof import join_spans
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history.spec import DAY, KEY, History
from lapsewise.operators.skew import clear_partitioning

# For trailing windows: the date of the first probe whose window no longer includes a row, or null if there is none.
EXPIRY_COLUMN = "_expires"


def filter_visible_rows(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep rows dated before their key's latest probe, i.e. those visible to at least one probe."""
    latest_probes = probes.groupBy(F.col(KEY).alias("_asker")).agg(
        F.max(DAY).alias("_as_of")
    )
    return rows.join(
        latest_probes, F.expr(f"{KEY} = _asker AND {DAY} < _as_of"), "left_semi"
    )


def assign_probe_periods(history: History, probes: DataFrame) -> DataFrame:
    """Set each history row's `DAY` to that of its key's next probe, dropping rows with no later probe."""
    return assign_periods(history.dated_rows(), probes, F.lit(True), history)


def assign_periods(
    rows: DataFrame, period_ends: DataFrame, period_filter: Column, history: History
) -> DataFrame:
    """Set each row's `DAY` to its key's next date in `period_ends`.

    Rows are dropped if there is no later period end or the next one does not satisfy `period_filter`.
    """
    date_window = Window.partitionBy(KEY).orderBy(DAY)
    periods = period_ends.select(
        F.col(KEY).alias("_span_key"),
        F.row_number().over(date_window).alias("_span_no"),
        F.lag(DAY).over(date_window).alias("_from"),
        F.col(DAY).alias("_until"),
        F.when(period_filter, F.col(DAY)).alias("_value"),
    )
    hot_keys = history.keys_to_spread()
    n_rows = history.rows_to_spread()
    assigned_rows = join_spans(
        rows, periods, key=KEY, date=DAY, hot=hot_keys, n_rows=n_rows
    ).filter("_value IS NOT NULL")
    return clear_partitioning(
        assigned_rows.drop(DAY, "_span_no").withColumnRenamed("_value", DAY)
    )


def with_expiry_deltas(counts: DataFrame) -> DataFrame:
    """Append a negated count `_n` at each `EXPIRY_COLUMN` date, so that running sums give trailing-window counts."""
    if EXPIRY_COLUMN not in counts.columns:
        return counts
    expiry_deltas = counts.filter(F.isnotnull(EXPIRY_COLUMN)).withColumns(
        {DAY: F.col(EXPIRY_COLUMN), "_n": -F.col("_n")}
    )
    return union_by_name([counts, expiry_deltas]).drop(EXPIRY_COLUMN)


def accumulate_periods(
    periods: DataFrame, probes: DataFrame, merges: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """For each probe that has history, aggregate the columns in `merges` over its own and all earlier `periods`."""
    cumulative_window = (
        Window.partitionBy(KEY)
        .orderBy(DAY, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_columns = {
        name: merge(name).over(cumulative_window) for name, merge in merges.items()
    }
    return (
        union_by_name(
            [
                periods.withColumn("_is_probe", F.lit(False)),
                probes.withColumn("_is_probe", F.lit(True)),
            ]
        )
        .withColumns(
            {
                **cumulative_columns,
                "_only_probes": F.min("_is_probe").over(cumulative_window),
            }
        )
        .filter("_is_probe AND NOT _only_probes")
        .select(KEY, DAY, *merges)
    )


def compute_scan_offsets(periods: DataFrame, *group_columns: str) -> list[int]:
    """Return the offsets (1, 2, 4, ...) a prefix scan needs to cover the largest group by `group_columns`."""
    (max_group_size,) = (
        periods.groupBy(*group_columns).count().agg(F.max("count")).first()
    )
    return [2**step for step in range(((max_group_size or 1) - 1).bit_length())]


def expand_to_later_probes(periods: DataFrame, probes: DataFrame) -> DataFrame:
    """Repeat each row of a period for every probe of its key dated on or after the end of that period."""
    joined = clear_partitioning(periods.withColumnRenamed(DAY, "_seen")).join(
        probes, KEY
    )
    return clear_partitioning(joined.filter(F.col("_seen") <= F.col(DAY)))
