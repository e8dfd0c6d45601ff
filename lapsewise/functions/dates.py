"""Date expressions. All operate on plain dates, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapsewise.functions.text import quoted

# Arithmetic on a yyyyMMdd integer is about seven times as fast as parsing it as a string.
_IS_VALID_DATE_INT_SQL = """
    {n} >= 10000101 AND {n} <= 99991231
    AND {n} % 10000 >= 101 AND {n} % 10000 <= 1231
    AND {n} % 100 >= 1 AND {n} % 100 <= 31
    AND {n} % 10000 NOT IN (230, 231, 431, 631, 931, 1131)
    AND ({n} % 10000 <> 229 OR {n} % 4000000 = 229 OR ({n} % 40000 = 229 AND {n} % 1000000 <> 229))
"""
_PARSE_DATE_INT_SQL = "make_date({n} div 10000, {n} div 100 % 100, {n} % 100)"


def is_valid_date_int(name: str) -> Column:
    """Return whether each value of an integer column is a valid eight-digit yyyyMMdd date."""
    return F.expr(_IS_VALID_DATE_INT_SQL.format(n=quoted(name)))


def parse_date_int(name: str) -> Column:
    """Parse a column of yyyyMMdd integers as dates. Invalid values become null."""
    return F.when(
        is_valid_date_int(name), F.expr(_PARSE_DATE_INT_SQL.format(n=quoted(name)))
    )


def to_date_int(day: date) -> int:
    """Convert a date to a yyyyMMdd integer."""
    return day.year * 10000 + day.month * 100 + day.day


def is_integer_column(frame: DataFrame, name: str) -> bool:
    """Return whether a column has an integral type, as unparsed date columns do."""
    return isinstance(frame.schema[name].dataType, IntegralType)


def as_date(frame: DataFrame, name: str) -> Column:
    """Convert a column to dates. Invalid values become null.

    Integers are parsed as yyyyMMdd. Dates, timestamps and ISO strings are cast.
    """
    return (
        parse_date_int(name)
        if is_integer_column(frame, name)
        else F.col(name).try_cast("date")
    )


def is_valid_date(frame: DataFrame, name: str) -> Column:
    """Return whether `as_date` can convert each value of a column to a date."""
    return (
        is_valid_date_int(name)
        if is_integer_column(frame, name)
        else as_date(frame, name).isNotNull()
    )


def parse_date_columns(frame: DataFrame, *names: str) -> DataFrame:
    """Replace the named columns with dates parsed by `as_date`."""
    return frame.withColumns({name: as_date(frame, name) for name in names})


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in days, as a bigint."""
    return F.datediff(end, start).cast("long")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def with_each_month(
    frame: DataFrame, name: str, after: Column | str, before: Column | str
) -> DataFrame:
    """Explode each row into one row per month start strictly between `after` and `before`, stored in column `name`."""
    n_months = F.months_between(
        month_start(F.date_sub(before, 1)), month_start(after)
    ).cast("int")
    month_offsets = F.explode(
        F.when(F.col("_n_months") > 0, F.sequence(F.lit(1), "_n_months"))
    )
    exploded_df = frame.withColumn("_n_months", n_months).withColumn(
        "_step", month_offsets
    )
    return exploded_df.withColumn(name, F.add_months(month_start(after), "_step")).drop(
        "_n_months", "_step"
    )
