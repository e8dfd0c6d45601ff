"""DuckDB SQL for the results of `observations`, beyond those in `inputs_sql`."""

from lapsewise.queries.evaluation_sql import round_half_even_sql
from lapsewise.queries.inputs_sql import (
    MONTHLY_OBSERVATIONS,
    OBSERVABLE_SESSIONS,
    SESSIONS,
)

FIRST_DAY_OBSERVATIONS = f"""
SELECT msno, session_id, session_start_date AS observation_date, session_end_date, duration,
       duration AS sampled_duration, churn AS churn_session
FROM ({OBSERVABLE_SESSIONS})
"""

PREVALENCE_BY_DATE = f"""
SELECT observation_date,
       CASE WHEN observation_date IS NOT NULL THEN rank() OVER (ORDER BY observation_date NULLS LAST) END AS date_no,
       n_observations, n_positive, {round_half_even_sql("n_positive / nullif(n_observations, 0)")} AS prevalence
FROM (
    SELECT observation_date, count(*) AS n_observations, count(*) FILTER (churn) AS n_positive
    FROM ({MONTHLY_OBSERVATIONS}) GROUP BY ROLLUP (observation_date)
)
"""

LOGS_OF_LABELLED_USERS = (
    "SELECT * FROM user_logs WHERE msno IN (SELECT msno FROM churn_labels)"
)

REQUESTED_LISTENERS = """
SELECT user_key AS msno FROM feature_requests WHERE user_key IS NOT NULL INTERSECT SELECT msno FROM user_logs
"""

USER_OVERLAP = f"""
WITH users AS (SELECT msno FROM user_transactions UNION SELECT msno FROM user_logs UNION SELECT msno FROM members)
SELECT coalesce(msno IN (SELECT msno FROM ({SESSIONS})), false) AS has_session,
       coalesce(msno IN (SELECT msno FROM user_logs), false) AS has_logs,
       coalesce(msno IN (SELECT msno FROM members), false) AS is_member, count(*) AS n_users
FROM users WHERE msno IS NOT NULL GROUP BY 1, 2, 3
"""
