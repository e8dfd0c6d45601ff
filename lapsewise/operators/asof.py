"""As-of joins: match each row to the latest record of a slowly changing table on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_date_columns
from lapsewise.functions.text import quoted
from lapsewise.operators.skew import salted_join, clear_partitioning

_SPANS_PER_PAGE = 32

# A null bound means unbounded. A null date sorts first, so it matches the span with no lower bound.
_COVERS_DATE_SQL = "({0}_from IS NULL OR {0}_from <= _on) AND ({0}_until IS NULL OR _on IS NULL OR _on < {0}_until)"


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    *,
    key: str,
    date: str,
    hot: Sequence = (),
    n_rows: int = 0,
) -> DataFrame:
    """Add `_span_no` and `_value` from the span that matches each row's key and date, or nulls if there is none.

    The spans of a `_span_key` are contiguous half-open date ranges [`_from`, `_until`), numbered in order
    by `_span_no`. They are grouped into pages, and each row is compared first with its key's pages and then
    with the spans of the matching page: about 60 comparisons even for a key that changes daily for two years.
    `df` is only used as the outer side of an equi-join, which Spark never broadcasts and can split.
    Rows with `hot` keys are salted by date. `n_rows` sizes the resulting tasks, as in `salted_join`.
    """
    pages = spans.groupBy(
        "_span_key", F.expr(f"_span_no div {_SPANS_PER_PAGE} AS _page_no")
    ).agg(
        F.expr("min_by(_from, _span_no) AS _page_from"),
        F.expr("max_by(_until, _span_no) AS _page_until"),
        F.expr("collect_list(struct(_span_no, _from, _until, _value)) AS _page"),
    )
    join_condition = F.expr(
        f"{quoted(key)} = _span_key AND {_COVERS_DATE_SQL.format('_page')}"
    )
    left = df.selectExpr("*", f"{quoted(date)} AS _on")
    join_keys = (key, "_span_key")
    joined = salted_join(
        left,
        clear_partitioning(pages),
        join_condition,
        "left",
        keys=join_keys,
        hot=hot,
        by="_on",
        n_rows=n_rows,
    )
    matched = joined.selectExpr("*", "inline_outer(_page)").filter(
        _COVERS_DATE_SQL.format("")
    )
    return matched.drop("_on", "_from", "_until", *pages.columns)


def _build_validity_spans(
    changes: DataFrame, key: str, date: str, columns: Sequence[str]
) -> DataFrame:
    """Convert each key's changes into validity spans with a constant `_value`, which is null before the first change."""
    window_sql = "OVER (PARTITION BY _span_key ORDER BY _from, _value)"
    value_sql = f"struct({', '.join(map(quoted, columns))})"
    spans = (
        changes.selectExpr(
            f"{quoted(key)} AS _span_key",
            f"{quoted(date)} AS _from",
            f"{value_sql} AS _value",
        )
        .filter("_span_key IS NOT NULL AND _from IS NOT NULL")
        .selectExpr(
            "*",
            f"lead(_from) {window_sql} AS _until",
            f"row_number() {window_sql} AS _span_no",
        )
    )
    current_span = "struct(_span_no, _from, _until, _value)"
    initial_span = (
        "struct(0 AS _span_no, NULL AS _from, _from AS _until, NULL AS _value)"
    )
    return spans.selectExpr(
        "_span_key",
        f"inline(if(_span_no = 1, array({initial_span}, {current_span}), array({current_span})))",
    )


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    *,
    key: str,
    date: str,
    changes_key: str | None = None,
    changes_date: str | None = None,
    known_key_flag: str | None = None,
    hot: Sequence = (),
) -> DataFrame:
    """Add `columns` from the latest change for each row's key on or before its date, with no lookback limit.

    All columns come from the same change, including nulls. They are all null if no change matches or the row's
    date is null. `changes` should be unique per key and date; among duplicates, the greatest value is used.
    `known_key_flag` names an optional boolean column indicating whether the key has a change on any date.
    `df` may be a streaming DataFrame. Rows with `hot` keys (see `find_hot_join_keys`) are salted to mitigate skew.
    """
    spans = _build_validity_spans(
        changes, changes_key or key, changes_date or date, columns
    )
    joined = join_spans(df, spans, key=key, date=date, hot=hot).select("*", "_value.*")
    if known_key_flag:
        joined = joined.withColumn(known_key_flag, F.isnotnull("_span_no"))
    return joined.drop("_span_no", "_value")


def with_sessions(
    logs: DataFrame,
    sessions: DataFrame,
    columns: Sequence[str] = ("session_id", "session_start_date"),
    user: str = "msno",
    date: str = "date",
    hot: Sequence = (),
) -> DataFrame:
    """Parse log dates, then add `columns` from the most recently started session and a per-user `has_session` flag."""
    return asof_join(
        parse_date_columns(logs, date),
        sessions,
        columns,
        key=user,
        date=date,
        changes_date="session_start_date",
        known_key_flag="has_session",
        hot=hot,
    )


def tag_logs(
    logs: DataFrame,
    sessions: DataFrame,
    user: str = "msno",
    date: str = "date",
    hot: Sequence = (),
) -> DataFrame:
    """Parse the logs' dates and add `session_id` and `session_start_date` of the last session begun.

    That session may have ended long ago. Logs without a date, or from before the user's first session,
    stay untagged. Logs of users who have no session at all are dropped.
    """
    logs_with_user = logs.filter(F.isnotnull(user))
    return (
        with_sessions(logs_with_user, sessions, user=user, date=date, hot=hot)
        .filter("has_session")
        .drop("has_session")
    )
