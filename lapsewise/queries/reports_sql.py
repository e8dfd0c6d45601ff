"""DuckDB SQL for the results of `reports`."""

from lapsewise.queries.inputs_sql import (
    DATED_LOGS,
    MONTHLY_OBSERVATIONS,
    OBSERVABLE_SESSIONS,
    OBSERVATIONS_WITH_ATTRIBUTES,
    SESSIONS,
    sessionize_sql,
)
from lapsewise.queries.reports import SEGMENT_ATTRIBUTES

ACTIVITY_BINS = f"""
WITH logs AS ({DATED_LOGS}),
listeners AS (SELECT msno, min(date) AS first_date FROM logs GROUP BY 1 HAVING count(*) >= 2)
SELECT msno, ((date - first_date) // 3)::BIGINT AS bin_no, first_date + (3 * bin_no)::INT AS bin_start,
       count(*) AS n_logs, coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum
FROM logs JOIN listeners USING (msno) WHERE date IS NOT NULL GROUP BY msno, bin_no, first_date
"""

LISTENER_SESSIONS = f"""
SELECT session_id, msno, session_start_date, session_end_date, churn
FROM ({SESSIONS}) WHERE msno IN (SELECT msno FROM user_logs GROUP BY 1 HAVING count(*) >= 2)
"""

LOG_COVERAGE = f"""
WITH sessions AS ({SESSIONS})
SELECT date_trunc('month', date)::DATE AS month,
       CASE WHEN NOT coalesce(l.msno IN (SELECT msno FROM sessions), false) THEN 'no_session_user'
            WHEN date IS NULL THEN 'no_date'
            WHEN session_id IS NULL THEN 'before_first_session'
            WHEN date > session_end_date THEN 'after_session_end'
            ELSE 'in_session' END AS placement,
       count(*) AS n_logs, count(DISTINCT l.msno) AS n_users
FROM ({DATED_LOGS}) l ASOF LEFT JOIN sessions s ON l.msno = s.msno AND date >= session_start_date GROUP BY 1, 2
"""

SESSION_OVERLAPS = f"""
WITH sessions AS ({SESSIONS})
SELECT a.session_id AS earlier_session_id, b.session_id AS later_session_id, a.msno,
       b.session_start_date AS overlap_start, least(a.session_end_date, b.session_end_date) AS overlap_end,
       (overlap_end - overlap_start)::BIGINT AS overlap_days
FROM sessions a JOIN sessions b ON a.msno = b.msno AND a.session < b.session
WHERE b.session_start_date < a.session_end_date AND b.duration > 0
"""

UNLABELLED_CHURN = f"""
SELECT session_id, s.session_end_date, count(observation_date) AS n_observations,
       max(observation_date) AS last_observation_date,
       (s.session_end_date - last_observation_date)::BIGINT AS days_to_end,
       CASE WHEN n_observations = 0 THEN 'never_observed' ELSE 'beyond_horizon' END AS reason
FROM ({SESSIONS}) s LEFT JOIN ({MONTHLY_OBSERVATIONS}) o USING (session_id)
WHERE s.msno IS NOT NULL AND s.churn GROUP BY 1, 2 HAVING count(*) FILTER (o.churn) = 0
"""

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {days}::BIGINT AS threshold_days, count(*) AS n_sessions, count(*) FILTER (churn) AS n_churned,
           count(DISTINCT msno) FILTER (session > 0) AS n_returning_users, avg(duration) AS mean_duration
    FROM ({sessionize_sql(threshold=days)}) WHERE msno IS NOT NULL
    """ for days in (7, 15, 30, 60, 90))

HORIZON_SWEEP = f"""
SELECT observation_date, days::BIGINT AS horizon_days, count(*) AS n_observations,
       count(*) FILTER (churn_session AND session_end_date < observation_date + days) AS n_positive,
       n_positive / n_observations AS prevalence, observation_date + days > DATE '2017-03-01' AS past_study_end
FROM ({MONTHLY_OBSERVATIONS}), unnest([7, 30, 60, 90]) h(days) GROUP BY observation_date, days
"""

PREVALENCE_BY_SEGMENT = f"WITH observations AS ({OBSERVATIONS_WITH_ATTRIBUTES}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS attribute, {name}::VARCHAR AS value, count(*) AS n_observations, count(DISTINCT msno) AS n_users,
           count(*) FILTER (churn) AS n_positive, n_positive / n_observations AS prevalence
    FROM observations GROUP BY 1, 2
    """ for name in SEGMENT_ATTRIBUTES
)

SUBSCRIBER_FLOW = f"""
WITH spans AS (
    SELECT session, churn, date_trunc('month', session_start_date) AS opens,
           date_trunc('month', session_end_date) AS ends
    FROM ({OBSERVABLE_SESSIONS})
), months AS (SELECT unnest(generate_series(min(opens), max(ends), INTERVAL 1 MONTH))::DATE AS month FROM spans)
SELECT month, count(*) FILTER (opens = month AND session = 0) AS n_new,
       count(*) FILTER (opens = month AND session > 0) AS n_returned,
       count(*) FILTER (churn AND ends = month) AS n_churned,
       count(*) FILTER (opens <= month AND NOT (churn AND ends <= month)) AS n_open
FROM months, spans GROUP BY month
"""

RETENTION_BY_COHORT = f"""
WITH users AS (
    SELECT msno, date_trunc('month', min(session_start_date))::DATE AS cohort_month
    FROM ({SESSIONS}) WHERE msno IS NOT NULL GROUP BY msno
), followed AS (
    SELECT *, unnest(range(cohort_month + INTERVAL 1 MONTH, DATE '2017-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM users
), subscribed AS (SELECT DISTINCT msno, observation_date AS month, true AS pays FROM ({MONTHLY_OBSERVATIONS})),
listening AS (SELECT DISTINCT msno, date_trunc('month', date)::DATE AS month, true AS listens FROM ({DATED_LOGS}))
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS cohort_size,
       count(pays) AS n_subscribed, count(*) FILTER (pays AND listens) AS n_listening,
       n_subscribed / cohort_size AS retention
FROM followed LEFT JOIN subscribed USING (msno, month) LEFT JOIN listening USING (msno, month) GROUP BY 1, 2
"""

RETURNS_BY_CHURN_MONTH = f"""
WITH sessions AS ({SESSIONS})
SELECT date_trunc('month', a.session_end_date)::DATE AS churn_month, count(*) AS n_churned,
       count(b.session) AS n_returned, n_returned / n_churned AS return_rate,
       avg(b.days_between_subs) AS mean_gap_days, median(b.days_between_subs::DOUBLE) AS median_gap_days
FROM sessions a LEFT JOIN sessions b ON a.msno = b.msno AND b.session = a.session + 1
WHERE a.msno IS NOT NULL AND a.churn GROUP BY 1
"""
