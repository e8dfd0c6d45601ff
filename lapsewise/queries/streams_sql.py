"""DuckDB SQL for the final results of `streams`, computed as a single batch over all streamed input."""

from lapsewise.queries.inputs_sql import (
    DATED_LOGS,
    FLAGGED_TRANSACTIONS,
    LISTENING_AGGREGATES,
    SESSIONS,
    TAGGED_LOGS,
)
from lapsewise.queries.loading_sql import accepted_rows_sql

INGESTED_LOGS = accepted_rows_sql("user_logs")

SESSIONS_WITH_SIZES = f"""
SELECT session_id, msno, session, session_start_date, session_end_date, max_transaction_date, churn, duration,
       n_transactions
FROM ({SESSIONS})
JOIN (SELECT session_id, count(*) AS n_transactions FROM ({FLAGGED_TRANSACTIONS}) GROUP BY 1) USING (session_id)
"""

SESSION_FEATURES = f"""
SELECT session_id, count(*) AS n_logs, max(date) AS last_log_date, {LISTENING_AGGREGATES}
FROM ({TAGGED_LOGS}) WHERE session_id IS NOT NULL GROUP BY session_id
"""

DAILY_ACTIVITY = f"""
SELECT date, count(*) AS n_logs, count(DISTINCT msno) AS n_users,
       coalesce(sum(num_100), 0)::BIGINT AS num_100_sum, coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum
FROM ({DATED_LOGS}) GROUP BY date
"""

SCORE_CALIBRATION = """
SELECT model_name, cutoff_date, observation_date, count(*) FILTER (usable) AS n_rows, count(*) - n_rows AS n_unusable,
       avg(p) FILTER (usable) AS mean_p, avg(label) FILTER (usable) AS prevalence,
       avg((p - label) ** 2) FILTER (usable) AS brier_score
FROM (SELECT *, p BETWEEN 0 AND 1 AND label IN (0, 1) AS usable FROM holdout_scores) GROUP BY 1, 2, 3
"""
