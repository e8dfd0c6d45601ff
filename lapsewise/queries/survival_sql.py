"""DuckDB SQL for the results of `survival` that do not depend on random sampling or iterative fitting."""

from lapsewise.queries.inputs_sql import FLAGGED_TRANSACTIONS, OBSERVABLE_SESSIONS

_VALID_SPELLS = "SELECT * FROM survival_spells WHERE event IS NOT NULL AND isfinite(duration) AND duration >= 0"

TARGETS = (
    "SELECT spell_id, {'e': event <> 0, 't': duration} AS target FROM survival_spells"
)

OUTCOME_COUNTS = """
SELECT count(DISTINCT nullif(event, 0)) AS n_event_types, count(nullif(event, 0)) AS n_events,
       count(*) FILTER (event = 0) AS n_censored, count(*) - count(event) AS n_unknown
FROM survival_spells
"""

INCIDENCE_CURVES = f"""
WITH spells AS ({_VALID_SPELLS}),
times AS (SELECT registered_via, duration AS time, count(*) AS n_ended FROM spells WHERE event <> 0 GROUP BY ALL),
counted AS (
    SELECT t.registered_via, time, codes.event, n_ended, count(*) AS at_risk,
           count(*) FILTER (duration = time AND s.event = codes.event) AS n_events
    FROM times t JOIN spells s ON s.registered_via IS NOT DISTINCT FROM t.registered_via AND duration >= time,
         (SELECT DISTINCT event FROM spells WHERE event <> 0) codes
    GROUP BY ALL
), surviving AS (
    SELECT *, product(1 - n_ended / at_risk) OVER w AS survival,
           coalesce(product(1 - n_ended / at_risk) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS was
    FROM counted WINDOW w AS (PARTITION BY registered_via, event ORDER BY time)
)
SELECT registered_via, time, event, at_risk, n_events, survival,
       sum(was * n_events / at_risk) OVER (PARTITION BY registered_via, event ORDER BY time) AS incidence
FROM surviving
"""

INCIDENCE_AT_HORIZONS = f"""
WITH usable AS ({_VALID_SPELLS}), curves AS ({INCIDENCE_CURVES}),
cells AS (
    SELECT DISTINCT event, days::DOUBLE AS horizon_days FROM usable, unnest([30, 90, 180, 365]) h(days) WHERE event <> 0
), reached AS (
    SELECT *, coalesce((
        SELECT arg_max(incidence, time) FROM curves c
        WHERE c.registered_via IS NOT DISTINCT FROM g.registered_via AND c.event = cells.event AND time <= horizon_days
    ), 0) AS incidence
    FROM (SELECT DISTINCT registered_via FROM usable) g, cells
)
SELECT spell_id, c.event, c.horizon_days, incidence
FROM survival_spells s JOIN cells c ON true LEFT JOIN reached r
    ON r.registered_via IS NOT DISTINCT FROM s.registered_via AND r.event = c.event AND r.horizon_days = c.horizon_days
"""

INCIDENCE_SCORES = f"""
WITH usable AS ({_VALID_SPELLS}), censoring AS (
    SELECT duration AS time, count(*) FILTER (event = 0) AS n_censored,
           sum(count(*)) OVER (ORDER BY duration DESC) - count(*) FILTER (event <> 0) AS at_risk
    FROM usable GROUP BY duration
), uncensored AS (
    SELECT t, coalesce(product(1 - n_censored / at_risk), 1) AS after,
           coalesce(product(1 - n_censored / at_risk) FILTER (time < t), 1) AS before
    FROM (SELECT duration AS t FROM usable UNION SELECT unnest([30, 90, 180, 365]))
    LEFT JOIN (FROM censoring WHERE n_censored > 0) ON time <= t GROUP BY t
), judged AS (
    SELECT p.*, s.event AS outcome, duration, outcome = p.event AND duration <= horizon_days AS is_case,
           CASE WHEN duration > horizon_days THEN 1 / h.after WHEN outcome = 0 THEN 0 ELSE 1 / d.before END AS weight
    FROM (SELECT * REPLACE (horizon_days::BIGINT AS horizon_days) FROM ({INCIDENCE_AT_HORIZONS})) p
    JOIN usable s USING (spell_id)
    JOIN uncensored d ON d.t = duration JOIN uncensored h ON h.t = horizon_days
), pairs AS (
    SELECT event, horizon_days, count(*) AS n,
           avg(sign(round(a.incidence, 10) - round(b.incidence, 10)) / 2 + 0.5) AS share
    FROM judged a JOIN judged b USING (event, horizon_days)
    WHERE a.is_case AND (b.duration > a.duration OR b.outcome NOT IN (0, event)) GROUP BY ALL
)
SELECT event, horizon_days, count(*) AS n_spells, count(*) FILTER (is_case) AS n_cases, coalesce(max(n), 0) AS n_pairs,
       max(share) AS concordance, avg(weight * (incidence - is_case::INT) ** 2) AS brier_score
FROM judged LEFT JOIN pairs USING (event, horizon_days) GROUP BY event, horizon_days
"""

SESSION_SURVIVAL = f"""
WITH spells AS (
    SELECT is_auto_renew, duration, churn, cancelled
    FROM ({OBSERVABLE_SESSIONS}) JOIN (
        SELECT session_id, last(is_cancel IS NOT DISTINCT FROM 1 ORDER BY tx_no) AS cancelled
        FROM ({FLAGGED_TRANSACTIONS}) GROUP BY 1
    ) USING (session_id)
), counted AS (
    SELECT is_auto_renew, duration,
           sum(count(*)) OVER (PARTITION BY is_auto_renew ORDER BY duration DESC)::BIGINT AS at_risk,
           count(*) FILTER (churn AND cancelled) AS n_cancelled, count(*) FILTER (churn AND NOT cancelled) AS n_lapsed
    FROM spells GROUP BY 1, 2
), surviving AS (
    SELECT *, product(1 - (n_cancelled + n_lapsed) / at_risk) OVER (PARTITION BY is_auto_renew ORDER BY duration)
              AS survival
    FROM counted WHERE n_cancelled + n_lapsed > 0
)
SELECT * EXCLUDE (was), sum(was * n_cancelled / at_risk) OVER w AS cancel_incidence,
       sum(was * n_lapsed / at_risk) OVER w AS lapse_incidence
FROM (SELECT *, lag(survival, 1, 1) OVER (PARTITION BY is_auto_renew ORDER BY duration) AS was FROM surviving)
WINDOW w AS (PARTITION BY is_auto_renew ORDER BY duration)
"""
