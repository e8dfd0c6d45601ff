"""DuckDB reference SQL for the queries in `late_data`: a full recompute over the original and late-arriving rows."""

from lapsewise.queries.inputs_sql import (
    ALL_LOGS,
    ALL_TRANSACTIONS,
    LISTENING_AGGREGATES,
    MONTHLY_OBSERVATIONS,
    SESSIONS,
    sessionize_sql,
    tag_logs_sql,
)

MERGED_SESSIONS = sessionize_sql(ALL_TRANSACTIONS)
MERGED_LOGS = (
    f"SELECT * EXCLUDE (batch_no) FROM ({tag_logs_sql(ALL_LOGS, MERGED_SESSIONS)})"
)

SESSION_CHANGES = f"""
SELECT session_id, CASE WHEN a.msno IS NULL THEN 'insert' WHEN b.msno IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.session_start_date AS old_start, a.session_end_date AS old_end, a.churn AS old_churn,
       b.session_start_date AS new_start, b.session_end_date AS new_end, b.churn AS new_churn
FROM ({SESSIONS}) a FULL JOIN ({sessionize_sql(ALL_TRANSACTIONS, "2017-04-01")}) b USING (session_id)
WHERE session_id IS NOT NULL AND (old_start, old_end, old_churn) IS DISTINCT FROM (new_start, new_end, new_churn)
"""

REFRESHED_OBSERVATIONS = f"""
SELECT session_id, observation_date, count(batch_no) AS n_late_logs, {LISTENING_AGGREGATES}
FROM ({MONTHLY_OBSERVATIONS}) JOIN ({tag_logs_sql(ALL_LOGS, SESSIONS)}) USING (session_id)
WHERE date < observation_date GROUP BY session_id, observation_date HAVING n_late_logs > 0
"""
