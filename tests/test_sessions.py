from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewise.operators.asof import asof_join, tag_logs
from lapsewise.operators.history import History, attach_history, features
from lapsewise.operators.observations import monthly_observations
from lapsewise.operators.sessions import flag_churn, sessionize
from lapsewise.rules import StudyRules, TransactionColumns
from tests import worked_example
from tests.support import assert_rows_equal, day, make_df


@pytest.fixture(scope="module")
def sessions(spark):
    return sessionize(
        worked_example.make_transactions_df(spark),
        columns=TransactionColumns(tie_breakers=("tx_id",)),
    )


def test_sessions_match_worked_example(sessions):
    date_cols = [
        "session_start_date",
        "session_end_date",
        "prev_expire_date",
        "max_transaction_date",
    ]
    numeric_cols = ["duration", "days_between_subs", "days_from_initial_start"]
    assert_rows_equal(
        sessions.select(
            "session_id",
            "tx_id",
            *(F.col(name).cast("string") for name in date_cols),
            "churn",
            *numeric_cols,
        ),
        [
            (
                "A_0",
                1,
                "2015-01-10",
                "2015-04-10",
                None,
                "2015-02-09",
                True,
                90,
                None,
                0,
            ),
            (
                "A_1",
                3,
                "2015-06-01",
                "2015-07-31",
                "2015-03-11",
                "2015-06-01",
                True,
                60,
                52,
                142,
            ),
            (
                "A_2",
                4,
                "2017-02-10",
                "2017-03-01",
                "2015-07-01",
                "2017-02-10",
                False,
                19,
                560,
                762,
            ),
            (
                "B_0",
                5,
                "2016-01-01",
                "2016-04-30",
                None,
                "2016-03-01",
                True,
                120,
                None,
                0,
            ),
            (
                "B_1",
                7,
                "2016-05-01",
                "2016-06-30",
                "2016-03-31",
                "2016-05-01",
                True,
                60,
                1,
                121,
            ),
            (
                "C_0",
                8,
                "2016-01-01",
                "2017-01-30",
                None,
                "2016-01-15",
                True,
                395,
                None,
                0,
            ),
            (
                "C_1",
                10,
                "2016-04-01",
                "2016-05-31",
                "2016-01-15",
                "2016-04-01",
                True,
                60,
                -304,
                91,
            ),
            (
                "E_0",
                14,
                "2016-06-01",
                "2016-12-31",
                None,
                "2016-06-01",
                True,
                213,
                None,
                0,
            ),
            (
                "E_1",
                16,
                "2016-09-01",
                "2016-10-31",
                "2016-06-01",
                "2016-09-01",
                True,
                60,
                -121,
                92,
            ),
            (
                "F_0",
                17,
                "2017-03-01",
                "2017-03-01",
                None,
                "2017-03-01",
                False,
                0,
                None,
                0,
            ),
        ],
    )


def test_tagged_logs_match_worked_example(spark, sessions):
    assert_rows_equal(
        tag_logs(worked_example.logs(spark), sessions).select("num_unq", "session_id"),
        [
            (99, None),
            (10, "A_0"),
            (20, "A_0"),
            (40, "A_0"),
            (8, "A_0"),
            (5, "A_0"),
            (7, "A_1"),
            (3, "C_1"),
        ],
    )


def test_labels_match_worked_example(sessions):
    observations = monthly_observations(sessions)
    assert observations.count() == 28
    assert_rows_equal(
        observations.filter("churn").selectExpr(
            "session_id", "string(observation_date)"
        ),
        [
            ("A_0", "2015-04-01"),
            ("B_0", "2016-04-01"),
            ("B_1", "2016-06-01"),
            ("C_0", "2017-01-01"),
        ],
    )


def test_features_match_worked_example(spark, sessions):
    history = History(
        tag_logs(worked_example.logs(spark), sessions), "session_id", "date"
    )
    feature_specs = features(["num_unq"], ["sum", "mean", "ewm_mean"], half_life="3d")
    observations = monthly_observations(sessions)
    features_df = attach_history(
        observations, history, feature_specs, key="session_id", date="observation_date"
    )
    assert_rows_equal(
        features_df.filter("num_unq_sum IS NOT NULL").selectExpr(
            "session_id",
            "string(observation_date)",
            "num_unq_sum",
            "round(num_unq_mean, 6)",
            "round(num_unq_3d, 6)",
        ),
        [
            ("A_0", "2015-02-01", 70, 23.333333, 33.75),
            ("A_0", "2015-03-01", 78, 19.5, 9.277362),
            ("A_0", "2015-04-01", 78, 19.5, 9.277362),
            ("A_1", "2015-07-01", 7, 7.0, 7.0),
            ("C_1", "2016-05-01", 3, 3.0, 3.0),
        ],
    )


def _reference_session_flags(rows, rules):
    for _, account_rows in groupby(sorted(rows), key=lambda row: row[0]):
        account_rows, session = list(account_rows), 0
        next_tx_dates = [tx_date for _, tx_date, _, _ in account_rows[1:]] + [
            rules.study_end
        ]
        for tx_no, (row, next_tx_date) in enumerate(
            zip(account_rows, next_tx_dates), 1
        ):
            churn = (next_tx_date - row[3]).days > rules.churn_threshold_days
            yield *row, tx_no, churn, session
            session += churn


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 25), st.integers(0, 2), st.integers(0, 6)
        ),
        min_size=40,
    ),
    st.integers(0, 3),
)
def test_sessions_match_reference_with_custom_columns_and_rules(
    spark, payments, threshold
):
    rows = [
        (account, day(tx_day), tie_breaker, day(tx_day + plan_days))
        for account, tx_day, tie_breaker, plan_days in payments
    ]
    rules = StudyRules(study_end=day(28), churn_threshold_days=threshold)
    columns = TransactionColumns(
        "account no", "paid on", "valid until", tie_breakers=("turn",)
    )
    df = make_df(
        spark, rows, "`account no` int, `paid on` date, turn int, `valid until` date"
    )
    expected_flags = list(_reference_session_flags(rows, rules))

    assert_rows_equal(
        flag_churn(df, rules, columns).select(*df.columns, "tx_no", "churn", "session"),
        expected_flags,
    )
    rows_by_session = [
        list(group)
        for _, group in groupby(expected_flags, key=lambda row: (row[0], row[-1]))
    ]
    assert_rows_equal(
        sessionize(df, rules, columns).select(
            *df.columns, "max_transaction_date", "churn", "session"
        ),
        [(*group[0][:4], group[-1][1], *group[-1][-2:]) for group in rows_by_session],
    )


def test_asof_join_takes_all_values_from_latest_change(spark):
    changes = [
        ("k", day(n), n, None if n % 3 else "kept") for n in range(0, 300, 2)
    ] + [(None, day(0), -1, "x")]
    rows = [("k", day(n)) for n in range(-2, 305)] + [
        ("k", None),
        (None, day(5)),
        ("other", day(5)),
    ]
    joined_df = asof_join(
        make_df(spark, rows, "key string, on date"),
        make_df(spark, changes, "owner string, since date, n int, note string"),
        ["n", "note"],
        key="key",
        date="on",
        changes_key="owner",
        changes_date="since",
        known_key_flag="known",
    )

    def get_latest_values(key, as_of):
        matches = [
            change[2:]
            for change in changes
            if key and as_of and change[0] == key and change[1] <= as_of
        ]
        return matches[-1] if matches else (None, None)

    assert_rows_equal(
        joined_df,
        [
            (key, as_of, *get_latest_values(key, as_of), key == "k")
            for key, as_of in rows
        ],
    )
