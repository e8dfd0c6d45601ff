"""Test data for six synthetic users whose expected sessions, labels and features were computed by hand."""

from tests.support import make_df

_TRANSACTIONS = [
    (1, "A", 20150110, 20150209),  # renews on time
    (2, "A", 20150209, 20150311),  # then churns
    (3, "A", 20150601, 20150701),  # returns and churns again
    (4, "A", 20170210, 20170312),  # still active at the study end
    (5, "B", 20160101, 20160131),  # a gap of exactly 30 days, across a leap day
    (6, "B", 20160301, 20160331),  # a gap of 31 days
    (7, "B", 20160501, 20160531),
    (8, "C", 20160101, 20161231),  # a long-term plan
    (9, "C", 20160115, 20160115),  # cancelled
    (10, "C", 20160401, 20160501),  # overlaps the long-term plan
    (11, "D", 20141201, 20150101),  # expires exactly on the expiry date lower bound
    (12, "D", 20160310, 20160309),  # expires before the transaction date
    (13, "D", 20160401, None),
    (
        14,
        "E",
        20160601,
        20161201,
    ),  # same-day transactions; the tie-breaker determines the sessions
    (15, "E", 20160601, 20160601),
    (16, "E", 20160901, 20161001),
    (17, "F", 20170301, 20170331),  # starts on the study end date
]

_LOGS = [
    ("A", 20150105, 99),  # before the first session
    ("A", 20150110, 10),  # on the session start date
    ("A", 20150113, 20),
    ("A", 20150119, 40),
    ("A", 20150201, 8),  # on an observation date
    ("A", 20150501, 5),  # after the session end date
    ("A", 20150601, 7),
    ("C", 20160410, 3),  # within two overlapping sessions
    ("D", 20160310, 1),  # user has no session
]


def make_transactions_df(spark):
    return make_df(
        spark,
        _TRANSACTIONS,
        "tx_id long, msno string, transaction_date long, membership_expire_date long",
    )


def logs(spark):
    return make_df(spark, _LOGS, "msno string, date long, num_unq long")
