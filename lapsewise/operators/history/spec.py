"""Specifications for a history table and the features to compute from it."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import is_valid_date, is_integer_column, parse_date_int
from lapsewise.operators.skew import find_hot_join_keys, hot_keys

# Internal names for the key and date columns of both the main and history tables. A "probe" is a distinct
# (key, date) pair for which features are requested.
KEY, DAY = "_key", "_day"

_DAYS_PER_UNIT = {"h": 1 / 24, "d": 1.0, "w": 7.0}
_MICROSECONDS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class History:
    """A table of dated rows per key.

    Attributes:
        rows: the table. Rows with a null key or an invalid date are ignored.
        key: the key column.
        date: the date column, holding dates, yyyyMMdd integers or timestamps.
        tie_breakers: the columns that order rows with the same key and date, ascending with nulls first. Defaults to
            all other columns in table order.
        mostly_unasked: a hint that most rows match no probe, as when only a few users are looked up. 'ewm_mean' then
            runs an extra semi join to drop those rows before sorting. Does not affect results.
        known_hot_keys: the keys that are too large for one task. Providing them skips the hot key detection scan.
        long_keys: a hint that the keys are long strings. `attach_history` then runs an extra scan to check for hash
            collisions and, if there are none, shuffles and sorts the hashes instead. Does not affect results. Ignored
            when `known_hot_keys` is set.
    """

    rows: DataFrame
    key: str
    date: str
    tie_breakers: Sequence[str] | None = None
    mostly_unasked: bool = False
    known_hot_keys: Sequence | None = None
    long_keys: bool = False

    @property
    def same_day_order(self) -> list[str]:
        """The sort columns for rows with the same key and date."""
        if self.tie_breakers is not None:
            return list(self.tie_breakers)
        return [name for name in self.rows.columns if name not in (self.key, self.date)]

    @property
    def order(self) -> list[str]:
        """The sort columns for all rows of one key."""
        return [self.date, *self.same_day_order]

    @property
    def time_type(self) -> str:
        """The type used to compare main and history table dates: 'date', unless this table has timestamps."""
        date_type = self.rows.schema[self.date].dataType.simpleString()
        return date_type if date_type.startswith("timestamp") else "date"

    @property
    def ticks_per_day(self) -> int:
        """The number of `tick` units in one day."""
        return 1 if self.time_type == "date" else _MICROSECONDS_PER_DAY

    def tick(self, name: str) -> Column:
        """Convert a `time_type` column to a long: days since the Unix epoch, or microseconds for timestamps."""
        if self.time_type == "timestamp_ntz":
            return F.timestamp_diff(
                "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), name
            )
        return (
            F.unix_micros(name)
            if self.time_type == "timestamp"
            else F.unix_date(name).cast("long")
        )

    def hottest_keys(self) -> list:
        """Return the hot keys, which have too many rows to process in a single task."""
        if self.known_hot_keys is not None:
            return list(self.known_hot_keys)
        return hot_keys(self.rows.filter(F.isnotnull(self.key)), self.key)

    def keys_to_spread(self) -> list:
        """Return the keys that are skewed enough to need spreading across tasks even in a join."""
        return (
            find_hot_join_keys(self.rows, self.key)
            if self.known_hot_keys is None
            else list(self.known_hot_keys)
        )

    def rows_to_spread(self) -> int:
        """Return the row count used to size a join's tasks, or 0 without scanning if `known_hot_keys` is set."""
        return self.rows.count() if self.known_hot_keys is None else 0

    def time_of(self, df: DataFrame, name: str) -> Column:
        """Convert a date column of this table or a main table to `time_type`."""
        parsed = parse_date_int(name) if is_integer_column(df, name) else F.col(name)
        return parsed.try_cast(self.time_type)

    def dated_rows(self) -> DataFrame:
        """Return the rows with a non-null key and a valid date, with the date parsed and `KEY` and `DAY` added."""
        valid_rows = self.rows.filter(
            F.col(self.key).isNotNull() & is_valid_date(self.rows, self.date)
        )
        day = self.time_of(self.rows, self.date)
        return valid_rows.withColumns({self.date: day, KEY: F.col(self.key), DAY: day})


@dataclass(frozen=True)
class Mergeable:
    """A user-defined aggregate computed from partial aggregates, so that each history row is read only once.

    Attributes:
        merge: an aggregate function that can be reapplied to its own results, such as `sum` or `max`. The feature's
            column must be a struct, and each field is merged separately.
        finish: computes the feature value from the struct of merged fields.
    """

    merge: Callable[[Column | str], Column]
    finish: Callable[[Column], Column]


@dataclass(frozen=True)
class Ordered:
    """A user-defined aggregate that depends on row order, such as a longest run.

    The feature's column is the summary of a single row, or null to skip that row. If all rows are skipped, the feature
    is null. Ties in the history's sort order are broken by the summaries themselves.

    Attributes:
        merge: combines the summaries of two adjacent segments of rows, the earlier one first. It must be associative
            and preserve the order of the summary's fields.
        finish: computes the feature value from the summary of a full history.
    """

    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda summary: summary


@dataclass(frozen=True)
class ByValue:
    """A user-defined aggregate over a history's distinct non-null values, given each value and its row count."""

    aggregate: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Quantile:
    """The exact, linearly interpolated quantile of a history's non-null values at level `share`, from 0 to 1."""

    share: float

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"a quantile needs a share from 0 to 1, not {self.share!r}"
            )


Operation = str | Quantile | Mergeable | Ordered | ByValue | Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Feature:
    """An aggregate of one history column, or of an expression over several.

    Attributes:
        column: the name of a history column, or an expression, which requires an `alias`.
        operation: the name of a built-in operation; a `Quantile`, `Mergeable`, `Ordered` or `ByValue`, which require an
            `alias`; or any function from a column to an aggregate, which processes each row once per later probe date.
        half_life: for 'ewm_mean' only; a number of days, or a duration string such as '12h', '3d' or '2w'.
        alias: overrides the default output column name.
        last_days: restricts the aggregate to rows at most this many days before the probe date, instead of all
            earlier rows.
    """

    column: str | Column
    operation: Operation
    half_life: float | str | None = None
    alias: str | None = None
    last_days: int | None = None

    def __post_init__(self) -> None:
        has_default_name = isinstance(self.column, str) and (
            isinstance(self.operation, str) or callable(self.operation)
        )
        if not (self.alias or has_default_name):
            raise ValueError("this feature has no name of its own; give it an alias")
        if self.operation == "ewm_mean" and not 0 < self.half_life_days < math.inf:
            raise ValueError(
                f"ewm_mean needs a positive half-life, not {self.half_life!r}"
            )
        if self.last_days is not None and not (
            isinstance(self.last_days, int) and self.last_days > 0
        ):
            raise ValueError(
                f"a window needs a positive whole number of days, not {self.last_days!r}"
            )

    @property
    def half_life_days(self) -> float:
        """The half-life in days; 0 if it is missing or cannot be parsed."""
        if not isinstance(self.half_life, str):
            return float(self.half_life or 0)
        match = re.fullmatch(r"(\d+(?:\.\d+)?)([hdw])", self.half_life)
        return float(match[1]) * _DAYS_PER_UNIT[match[2]] if match else 0.0

    @property
    def quantile_share(self) -> float | None:
        """The quantile level of a median or a `Quantile`; None for any other operation."""
        if isinstance(self.operation, Quantile):
            return self.operation.share
        return 0.5 if self.operation == "median" else None

    @property
    def name(self) -> str:
        """The output column name, such as `plays_sum`, or `plays_3d` for an 'ewm_mean' (`plays_0_5d` for half a day).

        A trailing window adds a suffix, as in `plays_sum_last_7d`.
        """
        if self.alias:
            return self.alias
        if self.last_days:
            return f"{replace(self, last_days=None).name}_last_{self.last_days}d"
        if self.operation == "ewm_mean":
            half_life = (
                self.half_life
                if isinstance(self.half_life, str)
                else f"{self.half_life:g}d"
            )
            return f"{self.column}_{half_life.replace('.', '_')}"
        operation = (
            self.operation
            if isinstance(self.operation, str)
            else self.operation.__name__
        )
        return f"{self.column}_{operation}"

    def of_whole_history(self) -> "Feature":
        """Return a copy of this feature with the same output name but no trailing window."""
        return replace(self, alias=self.name, last_days=None)


def features(
    columns: Sequence[str],
    operations: Iterable[Operation],
    half_life: float | str | None = None,
    last_days: int | None = None,
) -> list[Feature]:
    """Build a feature for every combination of operation and column, grouped by operation."""
    return [
        Feature(column, op, half_life, last_days=last_days)
        for op in operations
        for column in columns
    ]


def with_feature_input_columns(
    history: History, requested_features: Sequence[Feature]
) -> tuple[History, list[Feature]]:
    """Add each feature's expression to the history as a column, and point the feature at that column.

    Expressions are evaluated after the date column is parsed.
    """
    input_cols = {
        feature: f"_input_{index}"
        for index, feature in enumerate(requested_features)
        if isinstance(feature.column, Column)
    }
    if input_cols:
        dated = history.rows.withColumn(
            history.date, history.time_of(history.rows, history.date)
        )
        rows = dated.withColumns(
            {name: feature.column for feature, name in input_cols.items()}
        )
        history = replace(history, rows=rows, tie_breakers=history.same_day_order)
    return history, [
        replace(feature, column=input_cols.get(feature, feature.column))
        for feature in requested_features
    ]
