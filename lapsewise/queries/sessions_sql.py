"""DuckDB SQL for the results of `sessions`, beyond those in `inputs_sql`."""

from lapsewise.queries.inputs_sql import (
    ALL_LOGS,
    ALL_TRANSACTIONS,
    DATED_LOGS,
    FEATURE_NAMES,
    LISTENING_AGGREGATES,
    MONTHLY_OBSERVATIONS,
    OBSERVATIONS_WITH_ATTRIBUTES,
    SESSIONS,
    TAGGED_LOGS,
    monthly_observations_sql,
    sessionize_sql,
    tag_logs_sql,
)
from lapsewise.queries.loading_sql import accepted_rows_sql
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS

TRAINING_TABLE = f"""
WITH observations AS ({OBSERVATIONS_WITH_ATTRIBUTES}), features AS (
    SELECT session_id, observation_date, {LISTENING_AGGREGATES}
    FROM observations JOIN ({TAGGED_LOGS}) USING (session_id)
    WHERE date < observation_date GROUP BY session_id, observation_date
)
SELECT observations.* EXCLUDE (churn), {FEATURE_NAMES}, churn
FROM observations LEFT JOIN features USING (session_id, observation_date)
"""

LOGS_PER_SESSION = f"""
SELECT session_id, s.msno, s.session_start_date, session_end_date, churn, count(date) AS n_logs,
       count(DISTINCT date) AS n_days, min(date) AS first_log_date, max(date) AS last_log_date,
       coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum
FROM ({SESSIONS}) s LEFT JOIN ({TAGGED_LOGS}) USING (session_id)
WHERE session_id IS NOT NULL GROUP BY ALL
"""

LISTENING_WITHIN_SESSIONS = f"""
SELECT session_id, s.msno, churn, count(date) AS n_logs, count(DISTINCT date) AS n_days,
       coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum, max(date) AS last_log_date
FROM ({SESSIONS}) s LEFT JOIN ({DATED_LOGS}) l
    ON l.msno = s.msno AND date BETWEEN session_start_date AND session_end_date
WHERE s.msno IS NOT NULL GROUP BY ALL
"""

_OUTPUT_SIZE_TEMPLATE = "SELECT '{}' AS output_name, count(*) AS n_rows, count(DISTINCT msno) AS n_users FROM {}"

STAGE_OUTPUT_SIZES = f"""
WITH {", ".join(f"{table} AS ({accepted_rows_sql(table)})" for table in CSV_TABLE_SCHEMAS)},
observations AS ({MONTHLY_OBSERVATIONS})
{" UNION ALL ".join(_OUTPUT_SIZE_TEMPLATE.format(table, table) for table in CSV_TABLE_SCHEMAS)}
UNION ALL {_OUTPUT_SIZE_TEMPLATE.format("sessionize_transactions", f"({SESSIONS})")}
UNION ALL {_OUTPUT_SIZE_TEMPLATE.format("sessionize_logs", f"({TAGGED_LOGS})")}
UNION ALL {_OUTPUT_SIZE_TEMPLATE.format("training_table", "observations")}
UNION ALL
SELECT unnest(['backtest_constant_baseline', 'backtest_churn_model']),
       greatest(least(count(DISTINCT observation_date) - 1, 5), 0), NULL
FROM observations
"""

_STRICTER_SESSIONS = sessionize_sql(
    ALL_TRANSACTIONS, study_end="2017-04-01", threshold=15
)

MONTHS_UNDER_STRICTER_RULES = f"""
WITH observations AS ({monthly_observations_sql(_STRICTER_SESSIONS)}), listening AS (
    SELECT observation_date, sum(num_unq) AS total
    FROM observations JOIN ({tag_logs_sql(ALL_LOGS, _STRICTER_SESSIONS)}) USING (session_id)
    WHERE date < observation_date GROUP BY observation_date
)
SELECT observation_date, count(*) AS n_observations, count(*) FILTER (churn) AS n_positive, count(city) AS n_with_city,
       coalesce(max(total), 0)::BIGINT AS num_unq_total
FROM observations LEFT JOIN members USING (msno) LEFT JOIN listening USING (observation_date) GROUP BY observation_date
"""

REQUESTS_WITH_SESSION_AND_LISTENING = f"""
SELECT request_id, session_id, n_logs, last_log_date, num_unq_sum, num_unq_sum_last_30d
FROM feature_requests
ASOF LEFT JOIN ({SESSIONS}) s ON s.msno = user_key AND as_of_date >= session_start_date
LEFT JOIN (
    SELECT request_id, count(*) AS n_logs, max(date) AS last_log_date, sum(coalesce(num_unq, 0))::BIGINT AS num_unq_sum,
           sum(coalesce(num_unq, 0)) FILTER (date >= as_of_date - 30)::BIGINT AS num_unq_sum_last_30d
    FROM feature_requests JOIN ({DATED_LOGS}) ON msno = user_key AND date < as_of_date GROUP BY request_id
) USING (request_id)
"""
