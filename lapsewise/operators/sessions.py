"""Sessionize payment and cancellation transactions into subscription sessions.

A transaction is flagged as churn if the user's next transaction, or the study end, is more than the churn
threshold after its expiry. It then closes its session, and the next transaction starts a new one.

A valid transaction never expires before its own date, so only the last transaction of a day can churn.
Sessions are therefore built from one summary row per user and day. The summaries are partially aggregated
before the shuffle, and a window partition holds at most one row per calendar day, even for a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.cleaning import filter_valid_transactions
from lapsewise.operators.frames import join_null_safe
from lapsewise.operators.ordering import number_rows
from lapsewise.rules import (
    DEFAULT_COLUMNS,
    DEFAULT_RULES,
    StudyRules,
    TransactionColumns,
)

# Columns of a session in addition to those of its first transaction.
SESSION_COLUMNS = (
    "next",
    "days_without_membership",
    "churn",
    "session",
    "session_id",
    "prev_expire_date",
    "session_start_date",
    "session_end_date",
    "max_transaction_date",
    "duration",
    "days_between_subs",
    "days_from_initial_start",
)


def sessionize(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return one row per session in the raw `transactions`: its first transaction plus `SESSION_COLUMNS`.

    `next` and `days_without_membership` describe the first transaction; `churn` describes the whole session.
    A session ends at its maximum expiry plus the churn threshold, capped at the study end. A cancelled
    long plan can therefore overlap the next session, whose `days_between_subs` is then negative.
    Rows with a null user are treated as a single user, whose sessions have a null `session_id`.
    """
    payment_days = summarize_payment_days(transactions, rules, columns)
    return sessionize_payment_days(payment_days, rules, columns).select(
        *transactions.columns, *SESSION_COLUMNS
    )


def summarize_payment_days(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Aggregate the valid rows of the raw `transactions` by user and day.

    `opening` and `closing` are structs of the remaining columns of the day's first and last transaction.
    """
    user, day, expiry = columns.in_sql
    attributes_struct = f"struct({', '.join(map(quoted, columns.same_day_order(transactions.columns)))})"
    row_summaries = filter_valid_transactions(transactions, rules, columns).selectExpr(
        user,
        day,
        f"{attributes_struct} AS opening",
        f"{attributes_struct} AS closing",
        f"{expiry} AS max_expiry",
        "1 AS n_transactions",
    )
    return merge_payment_days(row_summaries, columns)


def merge_payment_days(
    payment_days: DataFrame, columns: TransactionColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Merge summaries for the same user and day, such as those from separate batches."""
    agg_funcs = {
        "opening": "min",
        "closing": "max",
        "max_expiry": "max",
        "n_transactions": "sum",
    }
    return payment_days.groupBy(columns.user, columns.date).agg(
        *(F.expr(f"{func}({c}) AS {c}") for c, func in agg_funcs.items())
    )


def _session_id(user: str) -> str:
    return f"string({user}) || '_' || string(session)"


def _with_session_boundaries(
    payment_days: DataFrame, rules: StudyRules, columns: TransactionColumns
) -> DataFrame:
    """Add lead/lag columns to each payment day, plus flags for session start (`opens`) and end (`churn`)."""
    user, day, expiry = columns.in_sql
    day_window = f"OVER (PARTITION BY {user} ORDER BY {day})"
    # With the default ordering the last expiry is also the maximum, which lets Spark prune `closing`.
    closing_expiry = f"closing.{expiry}" if columns.tie_breakers else "max_expiry"
    return payment_days.selectExpr(
        "*",
        f"lead({day}, 1, DATE '{rules.study_end}') {day_window} AS next_day",
        f"lead(max_expiry) {day_window} AS next_max_expiry",
        f"lag({closing_expiry}) {day_window} AS prev_expire_date",
        f"sum(n_transactions) {day_window} AS n_so_far",
    ).selectExpr(
        "*",
        f"coalesce(datediff({day}, prev_expire_date) > {rules.churn_threshold_days}, true) AS opens",
        f"datediff(next_day, {closing_expiry}) > {rules.churn_threshold_days} AS churn",
    )


def _number_sessions(flagged_days: DataFrame, columns: TransactionColumns) -> DataFrame:
    user, day, _ = columns.in_sql
    return flagged_days.selectExpr(
        "*", f"count_if(opens) OVER (PARTITION BY {user} ORDER BY {day}) - 1 AS session"
    )


def get_closing_transactions(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return the last valid transaction for each user and day, with its `session_id`."""
    user, day, _ = columns.in_sql
    payment_days = _number_sessions(
        _with_session_boundaries(
            summarize_payment_days(transactions, rules, columns), rules, columns
        ),
        columns,
    )
    return payment_days.selectExpr(
        user, day, "closing.*", f"{_session_id(user)} AS session_id"
    )


def sessionize_payment_days(
    payment_days: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Build the same sessions as `sessionize`, plus `n_transactions` and `closing` (the last transaction)."""
    user, day, expiry = columns.in_sql
    attribute_cols = map(quoted, payment_days.schema["opening"].dataType.names)
    session_aggs = [
        *(f"min_by(opening.{name}, {day}) AS {name}" for name in attribute_cols),
        f"min_by(if(n_transactions > 1, {day}, next_day), {day}) AS next",
        f"min_by(prev_expire_date, {day}) AS prev_expire_date",
        "max(churn) AS churn",
        f"min({day}) AS session_start_date",
        f"least(max(max_expiry) + {rules.churn_threshold_days}, DATE '{rules.study_end}') AS session_end_date",
        f"max({day}) AS max_transaction_date",
        "max(n_so_far) - min(n_so_far - n_transactions) AS n_transactions",
        f"max_by(closing, {day}) AS closing",
    ]
    # Most days are mid-session renewals superseded by a later day, so dropping them does not affect the aggregates.
    relevant_days = _with_session_boundaries(payment_days, rules, columns).filter(
        "opens OR churn OR (max_expiry <= next_max_expiry) IS NOT TRUE"
    )
    sessions = (
        _number_sessions(relevant_days, columns)
        .groupBy(columns.user, "session")
        .agg(*map(F.expr, session_aggs))
    )

    session_window = f"OVER (PARTITION BY {user} ORDER BY session)"
    return sessions.selectExpr(
        "*",
        f"session_start_date AS {day}",
        f"{_session_id(user)} AS session_id",
        f"bigint(datediff(next, {expiry})) AS days_without_membership",
        "bigint(datediff(session_end_date, session_start_date)) AS duration",
        f"bigint(datediff(session_start_date, lag(session_end_date) {session_window})) AS days_between_subs",
        f"bigint(datediff(session_start_date, first(session_start_date) {session_window})) AS days_from_initial_start",
    )


def flag_churn(
    transactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return each valid transaction with its sequence number, the gap after it, its churn flag and its session.

    Row numbers come from a single distributed sort. Consecutive rows with the same user, date, tie-breakers
    and expiry form a run. Lead and lag are computed over runs, and the row number shows whether a row is
    first or last in its run, so no window partition has to hold all of a user's transactions.
    """
    user, day, expiry = columns.in_sql
    sort_cols = [
        columns.user,
        columns.date,
        *columns.same_day_order(transactions.columns),
    ]
    run_key = sort_cols[: sort_cols.index(columns.expiry) + 1]
    numbered_df = number_rows(
        filter_valid_transactions(transactions, rules, columns), sort_cols, "_row"
    )

    run_window = f"OVER (PARTITION BY {user} ORDER BY _first_row)"
    runs = (
        numbered_df.groupBy(*run_key)
        .agg(F.min("_row").alias("_first_row"), F.max("_row").alias("_last_row"))
        .selectExpr(
            "*",
            f"first(_first_row) {run_window} AS _first_row_of_user",
            f"lead({day}, 1, DATE '{rules.study_end}') {run_window} AS _next_day",
            f"lag({expiry}) {run_window} AS _last_expiry",
        )
        .selectExpr(
            "*",
            f"count_if(datediff({day}, _last_expiry) > {rules.churn_threshold_days}) {run_window} AS session",
        )
    )

    next_date = f"if(_row = _last_row, _next_day, {day})"
    return join_null_safe(numbered_df, runs, run_key).selectExpr(
        *map(quoted, transactions.columns),
        "_row - _first_row_of_user + 1 AS tx_no",
        f"{next_date} AS next",
        f"bigint(datediff({next_date}, {expiry})) AS days_without_membership",
        f"datediff({next_date}, {expiry}) > {rules.churn_threshold_days} AS churn",
        "session",
        f"{_session_id(user)} AS session_id",
        f"if(_row = _first_row, _last_expiry, {expiry}) AS prev_expire_date",
    )
