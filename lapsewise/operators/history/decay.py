"""Exponentially weighted means over irregularly spaced rows.

The mean starts as the first non-null value. Each later non-null x, g days after the previous one, updates
it to w * y + (1 - w) * x with w = 0.5 ** (g / half-life). A second value on the same date therefore has
zero weight, and no decay is applied after the last row. If the last row's value is null, so is the mean.

With growth(t) = 2 ** (t / half-life), the recurrence unrolls into a sum that Spark can aggregate:

    y_n = sum(x_i * (growth(t_i) - growth(t_(i-1)))) / growth(t_n)

Growth would overflow after 1,024 half-lives, so it resets at each epoch of 256 half-lives. A mean needs
only the current and previous epochs, because older weights are far below double precision.

Finding t_(i-1) requires a window over each key's rows. Rows and probes are therefore unioned into one
timeline, so the same window also assigns periods and running totals need no second shuffle. For a hot key,
the number of calendar dates bounds the window size. Timestamps have no such bound; see `sequences` for those.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import union_by_name, with_sql_columns
from lapsewise.operators.history.periods import filter_visible_rows
from lapsewise.operators.history.spec import DAY, KEY, Feature, History
from lapsewise.operators.history.totals import BaseAggregates
from lapsewise.operators.packing import BytePacker
from lapsewise.operators.skew import (
    repartition_without_coalescing,
    split_hot_keys,
    clear_partitioning,
)

_HALF_LIVES_PER_EPOCH = 256
_MAX_EPOCH_LENGTH = 2**60
_TICK_SQL = f"unix_date({DAY})"


@dataclass(frozen=True)
class _DecayedMeanSql:
    """SQL expression builder for one time-decayed mean. Time is measured in ticks (days since 1970)."""

    name: str
    column: str
    column_no: int
    half_life: float

    @property
    def era_length(self) -> int:
        return min(math.ceil(self.half_life * _HALF_LIVES_PER_EPOCH), _MAX_EPOCH_LENGTH)

    @property
    def era(self) -> str:
        """Name of the column holding the first tick of the epoch that contains `_latest`."""
        return f"_era_{self.era_length}"

    def _growth(self, tick: str) -> str:
        return f"exp(({tick} - {self.era}) * {math.log(2) / self.half_life!r}D)"

    def of_period(self) -> str:
        """Return the SQL that aggregates timeline rows into a period's partial weighted sum."""
        weight = f"{self._growth('_latest')} - coalesce({self._growth(f'_since_{self.column_no}')}, 0)"
        return f"sum({quoted(self.column)} * ({weight}))"

    def so_far(self) -> str:
        """Return the window SQL that combines the partial sums into the mean at the end of each period."""
        sum_over = f"sum({quoted(self.name)}) OVER"
        current_epoch_sum = (
            f"{sum_over} (PARTITION BY {KEY}, {self.era} ORDER BY _period)"
        )
        previous_epoch_frame = (
            f"RANGE BETWEEN {self.era_length}L PRECEDING AND 1L PRECEDING"
        )
        previous_epoch_sum = f"{sum_over} (PARTITION BY {KEY} ORDER BY {self.era} {previous_epoch_frame})"
        weighted_sum = f"{current_epoch_sum} + coalesce({previous_epoch_sum}, 0) * {0.5 ** (self.era_length / self.half_life)!r}D"
        return f"if(_last_value_{self.column_no} = _last_row, ({weighted_sum}) / {self._growth('_latest')}, NULL)"


def decayed_means(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """'ewm_mean' features, and any running totals beside them, for each probe that has a history."""
    ewm_features = [feature for feature in features if feature.operation == "ewm_mean"]
    totals = BaseAggregates(
        history, [feature for feature in features if feature not in ewm_features]
    )
    columns = list(dict.fromkeys(feature.column for feature in ewm_features))
    means = [
        _DecayedMeanSql(f.name, f.column, columns.index(f.column), f.half_life_days)
        for f in ewm_features
    ]
    epoch_exprs = {
        mean.era: f"_latest - pmod(_latest, {mean.era_length}L)" for mean in means
    }
    last_position_exprs = {
        "_last_row": "max(if(_is_probe, NULL, _place))",
        **{
            f"_last_value_{i}": f"max(nvl2({quoted(name)}, _place, NULL))"
            for i, name in enumerate(columns)
        },
    }

    timeline = _with_timeline_positions(
        _build_timeline(history, probes, columns, totals),
        history.same_day_order,
        columns,
    )
    periods = (
        with_sql_columns(timeline, epoch_exprs)
        .groupBy(KEY, "_period", *epoch_exprs)
        .agg(
            F.expr(f"max(if(_is_probe, {DAY}, NULL)) AS {DAY}"),
            F.expr("max(_latest) AS _latest"),
            *_to_aliased_columns(
                last_position_exprs | {mean.name: mean.of_period() for mean in means}
            ),
            *(
                merge(_row_contribution(totals, name)).alias(name)
                for name, merge in totals.merges.items()
            ),
        )
    )

    cumulative_window = (
        Window.partitionBy(KEY)
        .orderBy(*epoch_exprs, "_period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merges = totals.merges | dict.fromkeys(last_position_exprs, F.max)
    return (
        periods.withColumns(
            {
                name: merge(name).over(cumulative_window)
                for name, merge in merges.items()
            }
        )
        .select(
            KEY,
            DAY,
            *totals.results,
            *_to_aliased_columns({mean.name: mean.so_far() for mean in means}),
        )
        .filter(f"{DAY} IS NOT NULL")
    )


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def _build_timeline(
    history: History, probes: DataFrame, columns: Sequence[str], totals: BaseAggregates
) -> DataFrame:
    """Union history rows and probes, pre-aggregating each hot key to a few rows per date."""
    regular_rows, hot_rows = split_hot_keys(
        history.rows, history.key, history.hottest_keys()
    )
    dated_regular_rows = (
        replace(history, rows=regular_rows)
        .dated_rows()
        .withColumn("_is_ordinary", F.lit(True))
    )
    if history.mostly_unasked:
        dated_regular_rows = filter_visible_rows(dated_regular_rows, probes)
    rows = union_by_name(
        [
            dated_regular_rows,
            _get_daily_boundary_rows(
                replace(history, rows=clear_partitioning(hot_rows)), columns, totals
            ),
        ]
    )
    timeline = union_by_name(
        [
            rows.withColumn("_is_probe", F.lit(False)),
            probes.withColumn("_is_probe", F.lit(True)),
        ]
    )
    if history.mostly_unasked:
        return timeline
    packer = BytePacker(timeline, [*columns, *history.same_day_order])
    return packer.unpack(
        repartition_without_coalescing(
            packer.pack(timeline), KEY, n_rows=history.rows_to_spread()
        )
    )


def _get_daily_boundary_rows(
    history: History, columns: Sequence[str], totals: BaseAggregates
) -> DataFrame:
    """Return the first and last row for each key, date and pattern of nulls in `columns`.

    No other rows can affect a mean. The first row also holds the `_subtotals` of its whole group.
    """
    row_struct = f"struct({', '.join(map(quoted, dict.fromkeys([*history.same_day_order, *columns])))})"
    grouped = history.dated_rows().groupBy(KEY, DAY, *map(F.isnull, columns))
    subtotals = F.struct(*totals.aggregates()).alias("_subtotals")
    boundaries = grouped.agg(
        F.expr(f"min({row_struct}) AS low"),
        F.expr(f"max({row_struct}) AS high"),
        subtotals,
    )
    explode_sql = "inline(array(struct(low AS row, _subtotals), struct(high AS row, NULL AS _subtotals)))"
    return boundaries.selectExpr(KEY, DAY, explode_sql).select(
        KEY, DAY, "row.*", "_subtotals"
    )


def _row_contribution(totals: BaseAggregates, name: str) -> Column:
    """Return a timeline row's contribution to the named total."""
    return F.expr(f"if(_is_ordinary, {totals.terms[name]}, _subtotals.{name})")


def _with_timeline_positions(
    timeline: DataFrame, same_day_order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each row's position (`_place`), period number (`_period`) and reference ticks.

    `_latest` is the tick of the latest history row, and `_since_<i>` that of column i's previous non-null value.
    Probes sort before rows with the same date, which excludes those rows from their history.
    """
    order_by = ", ".join([DAY, "_is_probe DESC", *map(quoted, same_day_order)])
    over_preceding = f"OVER (PARTITION BY {KEY} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return timeline.selectExpr(
        "*",
        f"count(*) {over_preceding} AS _place",
        f"count_if(_is_probe) {over_preceding} AS _period",
        f"if(_is_probe, max(if(_is_probe, NULL, {_TICK_SQL})) {over_preceding}, {_TICK_SQL}) AS _latest",
        *(
            f"max(nvl2({quoted(name)}, {_TICK_SQL}, NULL)) {over_preceding} AS _since_{i}"
            for i, name in enumerate(columns)
        ),
    ).filter("_latest IS NOT NULL")
