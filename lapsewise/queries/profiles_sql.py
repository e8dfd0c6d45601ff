"""DuckDB SQL for the exact results of `profiles`."""

from collections.abc import Mapping, Sequence

from lapsewise.operators.sessions import SESSION_COLUMNS
from lapsewise.queries.inputs_sql import DATED_LOGS, SESSIONS
from lapsewise.queries.profiles import DISCRETE_SESSION_COLUMNS
from lapsewise.sources.schemas import PLAY_COUNTS, TRANSACTIONS_SCHEMA

_LOG_COLUMNS_BY_TYPE = {
    "string": "msno",
    "date": "date",
    "bigint": " ".join(PLAY_COUNTS),
}
_SESSION_COLUMNS_BY_TYPE = {
    "string": "msno session_id",
    "boolean": "churn",
    "date": """transaction_date membership_expire_date next prev_expire_date session_start_date session_end_date
               max_transaction_date""",
    "bigint": """payment_method_id payment_plan_days plan_list_price actual_amount_paid is_auto_renew is_cancel
                 days_without_membership session duration days_between_subs days_from_initial_start""",
}
_NUMERIC_CASTS = {
    "string": "NULL",
    "boolean": "{}::INT",
    "date": "{} - DATE '1970-01-01'",
    "bigint": "{}",
}


def _profile_sql(source_sql: str, columns_by_type: Mapping[str, str]) -> str:
    return f"WITH profiled AS ({source_sql}) " + " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count(v) AS n_null,
               count(DISTINCT v) AS n_distinct, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
               quantile_disc(x, 0.25) AS q25, quantile_disc(x, 0.5) AS q50, quantile_disc(x, 0.75) AS q75, max(x) AS max
        FROM (SELECT {name} AS v, ({_NUMERIC_CASTS[data_type].format(name)})::DOUBLE AS x FROM profiled)
        """ for data_type, names in columns_by_type.items() for name in names.split())


def _unpivot_sql(source_sql: str) -> str:
    return f"(SELECT COLUMNS(*)::VARCHAR FROM ({source_sql})) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"


SESSIONS_PROFILE = _profile_sql(SESSIONS, _SESSION_COLUMNS_BY_TYPE)
LOGS_PROFILE = _profile_sql(DATED_LOGS, _LOG_COLUMNS_BY_TYPE)

FREQUENT_VALUES = f"""
WITH cells AS (
    SELECT 'sessions' AS table_name, * FROM {_unpivot_sql(SESSIONS)} UNION ALL SELECT 'logs', * FROM {_unpivot_sql(DATED_LOGS)}
), counts AS (SELECT table_name, column_name, value, count(*) AS n_rows FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value) AS rank, value, n_rows
FROM counts QUALIFY rank <= 10
"""


def _associations_sql(source_sql: str, columns: Sequence[str]) -> str:
    string_casts = ", ".join(f"{name}::VARCHAR AS {name}" for name in columns)
    return f"""
    WITH discrete AS MATERIALIZED (SELECT row_number() OVER () AS row_no, {string_casts} FROM ({source_sql})),
    cells AS (
        SELECT row_no, name, coalesce(value, 'null') AS value
        FROM discrete UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    ), margins AS (SELECT name, value, count(*) AS n_rows FROM cells GROUP BY ALL),
    observed AS (
        SELECT a.name AS column_a, b.name AS column_b, a.value AS value_a, b.value AS value_b, count(*) AS n_observed
        FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
    ), expected AS (
        SELECT a.name AS column_a, b.name AS column_b, a.value AS value_a, b.value AS value_b,
               n, a.n_rows * b.n_rows / n AS n_expected
        FROM margins a, margins b, (SELECT count(*) AS n FROM discrete)
    ), names AS (SELECT unnest({list(columns)}) AS name, unnest(range({len(columns)})) AS place),
    pairs AS (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.place < b.place)
    SELECT column_a, column_b, count(DISTINCT value_a) AS n_categories_a, count(DISTINCT value_b) AS n_categories_b,
           coalesce(sum((coalesce(n_observed, 0) - n_expected) ** 2 / n_expected), 0) AS chi_square,
           sqrt(chi_square / max(n) / nullif(least(n_categories_a, n_categories_b) - 1, 0)) AS cramers_v
    FROM pairs LEFT JOIN expected USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, value_a, value_b)
    GROUP BY column_a, column_b
    """


def _categorize_sql(source_sql: str, columns_by_type: Mapping[str, str]) -> str:
    count_exprs, category_exprs = [], []
    for data_type, name in (
        (dtype, name)
        for dtype, names in columns_by_type.items()
        for name in names.split()
    ):
        x = f"({_NUMERIC_CASTS[data_type].format(name)})::HUGEINT"
        bin_index = f"if({x} IS NULL, 9, least(9 * ({x} - min({x}) OVER ()) // (max({x}) OVER () - min({x}) OVER ()), 8))"
        capped_rank = (
            f"least(dense_rank() OVER (ORDER BY n_{name} DESC, {name} NULLS FIRST), 10)"
        )
        count_exprs.append(f"count(*) OVER (PARTITION BY {name}) AS n_{name}")
        category_exprs.append(
            f"if(count(DISTINCT {x}) OVER () >= 30, {bin_index}, {capped_rank}) AS {name}"
        )
    return f"SELECT {', '.join(category_exprs)} FROM (SELECT *, {', '.join(count_exprs)} FROM ({source_sql}))"


COLUMN_ASSOCIATIONS = _associations_sql(SESSIONS, DISCRETE_SESSION_COLUMNS)
BINNED_ASSOCIATIONS = _associations_sql(
    _categorize_sql(SESSIONS, _SESSION_COLUMNS_BY_TYPE),
    [*TRANSACTIONS_SCHEMA.names, *SESSION_COLUMNS],
)
