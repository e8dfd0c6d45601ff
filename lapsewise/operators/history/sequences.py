"""Order-dependent features built as plain `Ordered` aggregates, which also serve as examples for custom ones."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.dates import days_between
from lapsewise.operators.history.spec import Feature, History, Ordered


def _build_summary_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def longest_gap(date: str, alias: str = "longest_gap_days") -> Feature:
    """Build a feature for the longest gap in days between consecutive distinct dates; null with fewer than two."""

    def merge(a: Column, b: Column) -> Column:
        return _build_summary_struct(
            start=a.start,
            end=b.end,
            gap=F.greatest(a.gap, days_between(a.end, b.start), b.gap),
        )

    row_summary = _build_summary_struct(
        start=F.col(date), end=F.col(date), gap=F.expr("0L")
    )
    return Feature(
        row_summary,
        Ordered(merge, lambda summary: F.nullifzero(summary.gap)),
        alias=alias,
    )


def longest_streak(date: str, alias: str = "longest_streak_days") -> Feature:
    """Build a feature for the length of the longest run of consecutive calendar days."""

    def merge(a: Column, b: Column) -> Column:
        is_contiguous = days_between(a.end, b.start) <= 1
        return _build_summary_struct(
            start=a.start,
            first_run_end=F.when(
                is_contiguous & (a.first_run_end == a.end), b.first_run_end
            ).otherwise(a.first_run_end),
            last_run_start=F.when(
                is_contiguous & (b.last_run_start == b.start), a.last_run_start
            ).otherwise(b.last_run_start),
            end=b.end,
            days=F.greatest(
                a.days,
                F.when(
                    is_contiguous, days_between(a.last_run_start, b.first_run_end) + 1
                ),
                b.days,
            ),
        )

    day = F.col(date)
    row_summary = _build_summary_struct(
        start=day, first_run_end=day, last_run_start=day, end=day, days=F.expr("1L")
    )
    return Feature(
        row_summary, Ordered(merge, lambda summary: summary.days), alias=alias
    )


def max_drop(column: str, alias: str | None = None) -> Feature:
    """Build a feature for the maximum drawdown: the largest decrease from a value to any later one.

    The result is 0 if the values never decrease, and null if they are all null.
    """

    def merge(a: Column, b: Column) -> Column:
        drawdown = F.greatest(a.fall, a.high - b.low, b.fall)
        return _build_summary_struct(
            high=F.greatest(a.high, b.high), low=F.least(a.low, b.low), fall=drawdown
        )

    value = F.col(column)
    row_summary = F.when(
        value.isNotNull(),
        _build_summary_struct(high=value, low=value, fall=value - value),
    )
    return Feature(
        row_summary,
        Ordered(merge, lambda summary: summary.fall),
        alias=alias or f"{column}_max_drop",
    )


def _get_input_column(feature: Feature) -> Column:
    return F.col(feature.column) if isinstance(feature.column, str) else feature.column


def make_moment_feature(feature: Feature) -> Feature:
    """Convert a 'var', 'std', 'skew' or 'kurtosis' feature to an ordered aggregate for use in windows.

    Each segment stores its count `n`, its `mean` and the sums of powers of deviations from that mean (Pébay, 2008), so
    a very large value causes no rounding error in windows that do not contain it.
    """
    n_moments = {"skew": 2, "kurtosis": 3}.get(feature.operation, 1)
    moment_names = ("m2", "m3", "m4")[:n_moments]

    def shift_moments(summary: Column, shift: Column) -> Iterator[Column]:
        """Yield the sums of powers of deviations from `mean - shift`."""
        m2_correction = summary.n * shift * shift
        yield summary.m2 + m2_correction
        yield summary.m3 + shift * (3 * summary.m2 + m2_correction)
        yield summary.m4 + shift * (
            4 * summary.m3 + shift * (6 * summary.m2 + m2_correction)
        )

    def merge(a: Column, b: Column) -> Column:
        delta_over_n = (b.mean - a.mean) / (a.n + b.n)
        moments = {
            name: x + y
            for name, x, y in zip(
                moment_names,
                shift_moments(a, -b.n * delta_over_n),
                shift_moments(b, a.n * delta_over_n),
            )
        }
        return _build_summary_struct(
            n=a.n + b.n, mean=a.mean + b.n * delta_over_n, **moments
        )

    def finish(summary: Column) -> Column:
        if feature.operation == "skew":
            return F.try_divide(F.sqrt(summary.n) * summary.m3, F.pow(summary.m2, 1.5))
        if feature.operation == "kurtosis":
            return F.try_divide(summary.n * summary.m4, summary.m2 * summary.m2) - 3
        variance = F.try_divide(summary.m2, summary.n - 1)
        return F.sqrt(variance) if feature.operation == "std" else variance

    value = _get_input_column(feature).cast("double")
    row_summary = F.when(
        value.isNotNull(),
        _build_summary_struct(
            n=F.lit(1.0), mean=value, **dict.fromkeys(moment_names, F.lit(0.0))
        ),
    )
    return Feature(
        row_summary,
        Ordered(merge, finish),
        alias=feature.name,
        last_days=feature.last_days,
    )


def make_ewm_mean_feature(history: History, feature: Feature) -> Feature:
    """Convert an 'ewm_mean' feature to an ordered aggregate, for windows and keys with too many timestamps for one task.

    A segment's mean is its `first` value, decayed from `start` to `end`, plus the remainder `rest`. Prepending earlier
    rows changes only the term for that first value, so merging needs no subtraction and cannot overflow.
    """
    tick = history.tick(history.date)
    value = _get_input_column(feature)

    def decay_factor(start: Column, end: Column) -> Column:
        return F.pow(
            0.5, (end - start) / (feature.half_life_days * history.ticks_per_day)
        )

    def merge_ewm_states(a: Column, b: Column) -> Column:
        gap_decay = decay_factor(a.end, b.start)
        remainder = b.rest + decay_factor(b.start, b.end) * (
            (1 - gap_decay) * b.first + gap_decay * a.rest
        )
        merged = _build_summary_struct(
            start=a.start, first=a.first, end=b.end, rest=remainder
        )
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(merged)

    def merge(a: Column, b: Column) -> Column:
        return _build_summary_struct(
            known=merge_ewm_states(a.known, b.known), last_is_known=b.last_is_known
        )

    def finish(summary: Column) -> Column:
        state = summary.known
        return F.when(
            summary.last_is_known,
            state.first * decay_factor(state.start, state.end) + state.rest,
        )

    row_state = F.when(
        value.isNotNull(),
        _build_summary_struct(
            start=tick, first=value.cast("double"), end=tick, rest=F.lit(0.0)
        ),
    )
    row_summary = _build_summary_struct(
        known=row_state, last_is_known=value.isNotNull()
    )
    return Feature(
        row_summary,
        Ordered(merge, finish),
        alias=feature.name,
        last_days=feature.last_days,
    )
