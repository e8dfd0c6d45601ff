"""DuckDB reference SQL for the queries in `features`. Each query joins every request to its full history."""

from lapsewise.queries.inputs_sql import (
    DATED_LOGS,
    FEATURE_NAMES,
    FLAGGED_TRANSACTIONS,
    LISTENING_AGGREGATES,
    LOG_ORDER,
    MONTHLY_OBSERVATIONS,
    ewm_mean_sql,
)

_REQUEST_LOGS_JOIN = (
    f"feature_requests JOIN ({DATED_LOGS}) ON msno = user_key AND date < as_of_date"
)
_REQUEST_PAYMENTS_JOIN = f"feature_requests JOIN ({FLAGGED_TRANSACTIONS}) ON msno = user_key AND transaction_date < as_of_date"


def _aggregate_per_request_sql(
    aggregates: str, from_clause: str = _REQUEST_LOGS_JOIN
) -> str:
    return f"""
    SELECT * FROM (SELECT request_id FROM feature_requests)
    LEFT JOIN (SELECT request_id, {aggregates} FROM {from_clause} GROUP BY request_id) USING (request_id)
    """


LISTENING_FEATURES = f"""
SELECT user_key, as_of_date, request_id, campaign, {FEATURE_NAMES}
FROM feature_requests JOIN ({_aggregate_per_request_sql(LISTENING_AGGREGATES)}) USING (request_id)
"""

COUNTS_AND_EXTREMES = _aggregate_per_request_sql("""
    count(*) AS num_unq_len, count(num_unq) AS num_unq_count, count(*) - count(num_unq) AS num_unq_null_count,
    min(num_unq) AS num_unq_min, max(num_unq) AS num_unq_max,
    coalesce(bool_or(num_100 > 0), false) AS finished_any, coalesce(bool_and(num_100 > 0), true) AS finished_all
    """)

MOMENTS = _aggregate_per_request_sql(
    """
    stddev_samp(num_100) AS num_100_std, var_samp(num_100) AS num_100_var,
    CASE WHEN min(num_100) < max(num_100) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS num_100_skew,
    CASE WHEN min(num_100) < max(num_100) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS num_100_kurtosis
    """,
    f"(SELECT request_id, num_100, num_100 - avg(num_100) OVER (PARTITION BY request_id) AS d FROM {_REQUEST_LOGS_JOIN})",
)

MEDIANS_AND_DISTINCT_COUNTS = _aggregate_per_request_sql("""
    median(num_unq::DOUBLE) AS num_unq_median,
    count(DISTINCT num_unq) + bool_or(num_unq IS NULL)::INT AS num_unq_n_unique, count(DISTINCT date) AS date_n_unique
    """)

FIRST_AND_LAST_LOGS = _aggregate_per_request_sql(
    ", ".join(
        f"{agg_func}({name} ORDER BY {LOG_ORDER}) AS {name}_{agg_func}"
        for agg_func in ("first", "last")
        for name in ("date", "num_100", "num_unq")
    )
)

EWM_MEANS = _aggregate_per_request_sql(
    ", ".join(
        f"{ewm_mean_sql('num_unq', days)} AS num_unq_{days}d" for days in (1, 7, 30)
    )
)

EXPLODED_HISTORIES = f"""
SELECT * FROM (SELECT request_id FROM feature_requests) LEFT JOIN (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {LOG_ORDER}) AS position,
           num_100::DOUBLE AS num_100, num_unq::DOUBLE AS num_unq
    FROM {_REQUEST_LOGS_JOIN}
) USING (request_id)
"""

DISTINCT_PAYMENT_VALUES = f"""
SELECT request_id,
       list_filter(methods, lambda value, i: list_position(methods, value) = i) AS payment_method_id_unique,
       list_filter(plans, lambda value, i: list_position(plans, value) = i) AS payment_plan_days_unique
FROM feature_requests LEFT JOIN (
    SELECT request_id, list(payment_method_id ORDER BY tx_no) AS methods,
           list(payment_plan_days ORDER BY tx_no) AS plans
    FROM {_REQUEST_PAYMENTS_JOIN} GROUP BY request_id
) USING (request_id)
"""

PAYMENT_FEATURES = f"""
SELECT o.session_id, observation_date, o.churn, count(*) AS n_transactions,
       max(transaction_date) AS transaction_date_max,
       coalesce(sum(actual_amount_paid), 0)::BIGINT AS actual_amount_paid_sum,
       coalesce(sum(is_cancel), 0)::BIGINT AS is_cancel_sum,
       avg(actual_amount_paid) AS actual_amount_paid_mean, product(is_auto_renew) AS is_auto_renew_product
FROM ({MONTHLY_OBSERVATIONS}) o
JOIN ({FLAGGED_TRANSACTIONS}) t ON t.msno = o.msno AND transaction_date < observation_date
GROUP BY ALL
"""

RECENT_PAYMENT_HABITS = f"""
SELECT session_id, observation_date, churn,
       first(method ORDER BY n_same_method DESC, method) AS usual_payment_method_id,
       first(plan ORDER BY n_same_plan DESC, plan) AS usual_plan_days,
       max(n_same_method) / nullif(count(method), 0) AS usual_method_share,
       median(actual_amount_paid::DOUBLE) AS median_amount_paid
FROM (
    SELECT o.session_id, observation_date, o.churn, payment_method_id AS method, payment_plan_days AS plan,
           count(payment_method_id) OVER (PARTITION BY o.session_id, observation_date, method) AS n_same_method,
           count(payment_plan_days) OVER (PARTITION BY o.session_id, observation_date, plan) AS n_same_plan,
           actual_amount_paid
    FROM ({MONTHLY_OBSERVATIONS}) o
    LEFT JOIN ({FLAGGED_TRANSACTIONS}) t
    ON t.msno = o.msno AND transaction_date >= observation_date - 180 AND transaction_date < observation_date
)
GROUP BY ALL
"""

LATEST_PLANS = f"""
SELECT request_id, session_id, transaction_date, membership_expire_date, payment_method_id, payment_plan_days,
       is_auto_renew, is_cancel, (membership_expire_date - as_of_date)::BIGINT AS days_to_expiry
FROM feature_requests LEFT JOIN ({FLAGGED_TRANSACTIONS}) ON msno = user_key AND transaction_date <= as_of_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tx_no DESC) = 1
"""

LISTENING_HABITS = _aggregate_per_request_sql(
    """
    first(num_unq ORDER BY n_alike DESC, num_unq) FILTER (num_unq IS NOT NULL) AS num_unq_mode,
    sum(num_100) FILTER (plays IS NOT NULL) / nullif(sum(plays), 0) AS finished_share,
    nullif(max(gap), 0)::BIGINT AS longest_gap_days
    """,
    f"""(
    SELECT *, num_25 + num_50 + num_75 + num_985 + num_100 AS plays,
           count(*) OVER (PARTITION BY request_id, num_unq) AS n_alike,
           date - lag(date) OVER (PARTITION BY request_id ORDER BY date) AS gap
    FROM {_REQUEST_LOGS_JOIN})""",
)

DAILY_FEATURES = f"""
WITH logs AS (
    SELECT *, if(num_unq > 0, num_100 / num_unq, NULL) AS ratio,
           max(num_unq) OVER (PARTITION BY msno ORDER BY {LOG_ORDER}) - num_unq AS fall,
           date - dense_rank() OVER (PARTITION BY msno ORDER BY date)::INT AS run
    FROM ({DATED_LOGS}) WHERE msno IS NOT NULL AND date IS NOT NULL
)
SELECT DISTINCT msno, date AS as_of_date, median(ratio) OVER earlier AS finished_ratio_median,
       max(streak) OVER earlier AS longest_streak_days, max(fall) OVER earlier AS num_unq_max_drop
FROM (SELECT *, (date - min(date) OVER (PARTITION BY msno, run) + 1)::BIGINT AS streak FROM logs)
WINDOW earlier AS (PARTITION BY msno ORDER BY epoch(date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_RECENT_AGGREGATES = ", ".join(
    f"""
    sum(coalesce(num_unq, 0)) FILTER (age <= {days})::BIGINT AS num_unq_sum_last_{days}d,
    median(num_unq::DOUBLE) FILTER (age <= {days}) AS num_unq_median_last_{days}d,
    nullif(count(DISTINCT date) FILTER (age <= {days}), 0) AS date_n_unique_last_{days}d"""
    for days in (7, 30, 90)
)

RECENT_LISTENING = f"""
WITH pairs AS (
    SELECT session_id, observation_date, churn, date, num_unq, observation_date - date AS age,
           date - lag(date) OVER (PARTITION BY session_id, observation_date ORDER BY date) AS gap
    FROM ({MONTHLY_OBSERVATIONS}) o
    LEFT JOIN ({DATED_LOGS}) l ON l.msno = o.msno AND date >= observation_date - 90 AND date < observation_date
)
SELECT *, (coalesce(num_unq_sum_last_7d, 0) / 7) / nullif(num_unq_sum_last_90d / 90, 0) AS trend
FROM (SELECT session_id, observation_date, churn, {_RECENT_AGGREGATES}, nullif(max(gap), 0)::BIGINT AS longest_gap_days
      FROM pairs GROUP BY session_id, observation_date, churn)
"""

RECENT_HABITS = _aggregate_per_request_sql(
    """
    max(streak)::BIGINT AS longest_streak_days, nullif(max(gap), 0)::BIGINT AS longest_gap_days,
    max(fall) AS num_unq_max_drop, stddev_samp(num_unq) AS num_unq_std,
    sum(num_100) FILTER (plays IS NOT NULL) / nullif(sum(plays), 0) AS finished_share
    """,
    f"""(
    SELECT *, date - min(date) OVER (PARTITION BY request_id, run) + 1 AS streak FROM (
        SELECT *, num_25 + num_50 + num_75 + num_985 + num_100 AS plays,
               date - lag(date) OVER by_date AS gap, date - (dense_rank() OVER by_date)::INT AS run,
               max(num_unq) OVER (PARTITION BY request_id ORDER BY {LOG_ORDER}) - num_unq AS fall
        FROM {_REQUEST_LOGS_JOIN} AND as_of_date - date <= 28
        WINDOW by_date AS (PARTITION BY request_id ORDER BY date)))""",
)
