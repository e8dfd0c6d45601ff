"""Validate raw rows and report on the rejected ones."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import (
    to_date_int,
    is_valid_date_int,
    is_integer_column,
    parse_date_int,
    parse_date_columns,
)
from lapsewise.rules import (
    DEFAULT_COLUMNS,
    DEFAULT_RULES,
    StudyRules,
    TransactionColumns,
)
from lapsewise.sources.tables import write_table

logger = logging.getLogger(__name__)

VERDICT_KEPT = "kept"


class InvalidDateError(ValueError):
    """Raised in strict mode when an integer date is not a valid calendar date."""


def filter_valid_transactions(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Parse dates and keep transactions that expire after `rules.expiry_floor` and on or after their transaction date."""
    date_columns = (columns.date, columns.expiry)
    transaction_date, expiry_date = map(F.col, date_columns)
    if all(is_integer_column(transactions, name) for name in date_columns):
        # Valid integer dates sort chronologically, and only predicates on the raw integers are pushed down to Parquet.
        filtered = transactions.filter(
            (expiry_date > to_date_int(rules.expiry_floor))
            & (transaction_date <= expiry_date)
        )
        return parse_date_columns(
            filtered.filter(
                is_valid_date_int(columns.date) & is_valid_date_int(columns.expiry)
            ),
            *date_columns,
        )
    return parse_date_columns(transactions, *date_columns).filter(
        (expiry_date > F.lit(rules.expiry_floor)) & (transaction_date <= expiry_date)
    )


def with_validation_verdict(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Add a `verdict` column to raw transactions: 'kept', or the first validation check that the row fails."""
    transaction_date = F.col(columns.date)
    expiry_date = F.col(columns.expiry)
    verdict = (
        F.when(transaction_date.isNull() | expiry_date.isNull(), "missing_date")
        .when(
            ~(is_valid_date_int(columns.date) & is_valid_date_int(columns.expiry)),
            "invalid_date",
        )
        .when(expiry_date <= to_date_int(rules.expiry_floor), "expired_before_study")
        .when(expiry_date < transaction_date, "expires_before_transaction")
        .otherwise(VERDICT_KEPT)
    )
    return transactions.withColumn("verdict", verdict)


def report_invalid_dates(
    df: DataFrame, date_columns: Sequence[str], report_path: str, strict: bool = False
) -> int:
    """Write rows with an invalid integer date to `report_path` and return their count.

    Null dates are not considered invalid. With `strict`, any invalid row raises `InvalidDateError` after the report
    is written.
    """
    invalid_conditions = [
        ~is_valid_date_int(name) for name in date_columns if is_integer_column(df, name)
    ]
    n_invalid = write_table(
        df.filter(reduce(or_, invalid_conditions, F.lit(False))), report_path
    ).count()
    if n_invalid:
        message = f"{n_invalid} rows have an invalid {' or '.join(date_columns)}; see {report_path}"
        if strict:
            raise InvalidDateError(message)
        logger.warning(message)
    return n_invalid


def summarize_date_validity(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Return one row per integer date column with its null, invalid and valid counts and the range of valid dates."""

    def summarize_column(name: str) -> Column:
        date_int = F.col(name)
        valid_date_int = F.when(is_valid_date_int(name), date_int)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(date_int.isNull()).alias("n_null"),
            (F.count(date_int) - F.count(valid_date_int)).alias("n_invalid"),
            F.count(valid_date_int).alias("n_valid"),
            F.min(valid_date_int).alias("min_date"),
            F.max(valid_date_int).alias("max_date"),
        )

    summary = df.agg(
        F.array(*map(summarize_column, date_columns)).alias("tallies")
    ).select(F.inline("tallies"))
    return summary.withColumns(
        {name: parse_date_int(name) for name in ("min_date", "max_date")}
    )
