"""DuckDB reference SQL for the tables shared by many queries. Each input table is a view of the same name."""

from lapsewise.sources.schemas import PLAY_COUNTS

PLAY_COUNT_COLUMNS = ", ".join(PLAY_COUNTS)
LOG_ORDER = ", ".join(f"{name} NULLS FIRST" for name in ("date", *PLAY_COUNTS))

_FEATURE_COUNT_COLUMNS = ("num_100", "num_985", "num_75", "num_50", "num_25", "num_unq")
FEATURE_NAMES = ", ".join(
    f"{name}_{suffix}"
    for suffix in ("sum", "mean", "3d")
    for name in _FEATURE_COUNT_COLUMNS
)


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a yyyyMMdd integer column as a date, yielding null for invalid values."""
    return f"CASE WHEN {column} BETWEEN 10000000 AND 99999999 THEN try_strptime({column}::VARCHAR, '%Y%m%d')::DATE END"


def flag_churn_sql(
    transactions: str = "user_transactions",
    study_end: str = "2017-03-01",
    threshold: int = 30,
) -> str:
    """Return SQL that selects each valid transaction with its membership gap, churn flag and session."""
    return f"""
    WITH parsed AS (
        SELECT * REPLACE ({parse_date_sql("transaction_date")} AS transaction_date,
                          {parse_date_sql("membership_expire_date")} AS membership_expire_date)
        FROM {transactions}
    ), numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY msno
            ORDER BY transaction_date, membership_expire_date, payment_method_id NULLS FIRST,
                     payment_plan_days NULLS FIRST, plan_list_price NULLS FIRST, actual_amount_paid NULLS FIRST,
                     is_auto_renew NULLS FIRST, is_cancel NULLS FIRST) AS tx_no
        FROM parsed
        WHERE membership_expire_date > DATE '2015-01-01' AND transaction_date <= membership_expire_date
    ), gaps AS (
        SELECT *, coalesce(lead(transaction_date) OVER (PARTITION BY msno ORDER BY tx_no), DATE '{study_end}') AS next,
               (next - membership_expire_date)::BIGINT AS days_without_membership,
               days_without_membership > {threshold} AS churn
        FROM numbered
    )
    SELECT *, (sum(churn::INT) OVER w - churn::INT)::BIGINT AS session, msno || '_' || session AS session_id,
           lag(membership_expire_date) OVER w AS prev_expire_date
    FROM gaps WINDOW w AS (PARTITION BY msno ORDER BY tx_no)
    """


def sessionize_sql(
    transactions: str = "user_transactions",
    study_end: str = "2017-03-01",
    threshold: int = 30,
) -> str:
    """Return SQL that aggregates transactions into one row per session."""
    return f"""
    WITH firsts AS (
        SELECT * EXCLUDE (tx_no) REPLACE (bool_or(churn) OVER s AS churn), transaction_date AS session_start_date,
               least(max(membership_expire_date) OVER s + {threshold}, DATE '{study_end}') AS session_end_date,
               max(transaction_date) OVER s AS max_transaction_date
        FROM ({flag_churn_sql(transactions, study_end, threshold)})
        WINDOW s AS (PARTITION BY msno, session)
        QUALIFY tx_no = min(tx_no) OVER s
    )
    SELECT *, (session_end_date - session_start_date)::BIGINT AS duration,
           (session_start_date - lag(session_end_date) OVER w)::BIGINT AS days_between_subs,
           (session_start_date - min(session_start_date) OVER w)::BIGINT AS days_from_initial_start
    FROM firsts WINDOW w AS (PARTITION BY msno ORDER BY session)
    """


def tag_logs_sql(logs: str, sessions: str) -> str:
    """Return SQL that as-of joins each log to its user's most recently started session, dropping users with none."""
    return f"""
    WITH starts AS (SELECT msno, session_id, session_start_date FROM ({sessions})),
         kept AS (SELECT * REPLACE ({parse_date_sql("date")} AS date) FROM {logs} WHERE msno IN (SELECT msno FROM starts))
    SELECT kept.*, session_id, session_start_date
    FROM kept ASOF LEFT JOIN starts ON kept.msno = starts.msno AND kept.date >= starts.session_start_date
    """


def monthly_observations_sql(sessions: str) -> str:
    """Return SQL that generates a labelled observation for each month start strictly within a session."""
    return f"""
    WITH observable AS (SELECT * FROM ({sessions}) WHERE msno IS NOT NULL AND duration > 0), grid AS (
        SELECT unnest(generate_series(
            date_trunc('month', min(session_start_date)), max(session_end_date), INTERVAL 1 MONTH
        ))::DATE AS observation_date
        FROM observable
    )
    SELECT msno, session_id, observation_date, session_start_date, session_end_date, churn AS churn_session,
           churn AND session_end_date < observation_date + 30 AS churn,
           (observation_date - session_start_date)::BIGINT AS age_days_at_obs
    FROM observable JOIN grid ON session_start_date < observation_date AND observation_date < session_end_date
    """


def ewm_mean_sql(column: str, half_life: int) -> str:
    """Return a SQL aggregate that computes the exponentially weighted mean over logs using its recurrence relation."""
    decay_factor = f"pow(0.5, (b.day - a.day) / {half_life})"
    return f"""
    CASE WHEN last({column} ORDER BY {LOG_ORDER}) IS NOT NULL THEN list_reduce(
        list({{'day': date, 'y': {column}::DOUBLE}} ORDER BY {LOG_ORDER}) FILTER ({column} IS NOT NULL),
        lambda a, b: {{'day': b.day, 'y': {decay_factor} * a.y + (1 - {decay_factor}) * b.y}}).y END
    """


LISTENING_AGGREGATES = ", ".join(
    [
        f"coalesce(sum({name}), 0)::BIGINT AS {name}_sum"
        for name in _FEATURE_COUNT_COLUMNS
    ]
    + [f"avg({name}) AS {name}_mean" for name in _FEATURE_COUNT_COLUMNS]
    + [f"{ewm_mean_sql(name, 3)} AS {name}_3d" for name in _FEATURE_COUNT_COLUMNS]
)

ALL_TRANSACTIONS = "(FROM user_transactions UNION ALL SELECT * EXCLUDE (batch_no) FROM late_transactions)"
ALL_LOGS = "(FROM user_logs UNION ALL BY NAME FROM late_logs)"

FLAGGED_TRANSACTIONS = flag_churn_sql()
SESSIONS = sessionize_sql()
OBSERVABLE_SESSIONS = (
    f"SELECT * FROM ({SESSIONS}) WHERE msno IS NOT NULL AND duration > 0"
)
DATED_LOGS = f"SELECT * REPLACE ({parse_date_sql('date')} AS date) FROM user_logs"
TAGGED_LOGS = tag_logs_sql("user_logs", SESSIONS)
MONTHLY_OBSERVATIONS = monthly_observations_sql(SESSIONS)

OBSERVATIONS_WITH_ATTRIBUTES = f"""
SELECT o.msno, session_id, observation_date, session, payment_method_id, payment_plan_days, plan_list_price,
       actual_amount_paid, is_auto_renew, is_cancel, days_between_subs, days_from_initial_start,
       city, bd, gender, registered_via, {parse_date_sql("registration_init_time")} AS registration_init_time, o.churn
FROM ({MONTHLY_OBSERVATIONS}) o JOIN ({SESSIONS}) s USING (session_id) LEFT JOIN members m ON m.msno = o.msno
"""
