from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lapsewise.functions.dates import (
    parse_date_int,
    parse_date_columns,
    with_each_month,
)
from lapsewise.functions.numbers import round_half_even
from lapsewise.rules import StudyRules
from tests.support import assert_rows_equal, make_df


def _reference_parse_date(date_int):
    try:
        return (
            date(date_int // 10000, date_int // 100 % 100, date_int % 100)
            if len(str(date_int)) == 8
            else None
        )
    except ValueError:
        return None


def test_parse_date_int_matches_reference(spark):
    years = [999, 1000, 1582, 1900, 2000, 2015, 2016, 2100, 2400, 9999, 10000]
    date_ints = [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ] + [0, -2016010, -(2**63), 2**63 - 1]
    parsed_df = make_df(spark, [(n,) for n in date_ints], "n long").withColumn(
        "day", parse_date_int("n")
    )
    assert_rows_equal(parsed_df, [(n, _reference_parse_date(n)) for n in date_ints])


def test_parses_timestamp_string_and_int_columns_as_dates(spark):
    rows = [(datetime(2016, 2, 29, 23), "2016-02-29", 20160229), (None, "never", None)]
    parsed_df = parse_date_columns(
        make_df(spark, rows, "a timestamp_ntz, b string, c int"), "a", "b", "c"
    )
    assert_rows_equal(parsed_df, [(date(2016, 2, 29),) * 3, (None,) * 3])


def test_with_each_month_excludes_bounds(spark):
    date_ranges = [
        (1, date(2016, 1, 1), date(2016, 3, 1)),
        (2, date(2016, 1, 31), date(2016, 2, 2)),
        (3, date(2016, 1, 1), date(2016, 2, 1)),
        (4, date(2016, 5, 1), date(2016, 1, 1)),
        (5, None, date(2016, 1, 1)),
    ]
    months_df = with_each_month(
        make_df(spark, date_ranges, "id int, a date, b date"), "month", "a", "b"
    )
    assert_rows_equal(
        months_df.select("id", "month"), [(1, date(2016, 2, 1)), (2, date(2016, 2, 1))]
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = [
        (0.00005, 0.0),
        (0.00015, 0.0002),
        (0.12345 + 1e-14, 0.1234),
        (0.12345 + 1e-9, 0.1235),
        (None, None),
    ]
    df = make_df(spark, cases, "x double, expected double")
    assert_rows_equal(df.select("x", round_half_even(F.col("x"))), cases)


def test_rules_round_trip_through_text_serialization():
    rules = StudyRules(study_end=date(2020, 1, 2), churn_threshold_days=7)
    assert StudyRules.from_text(rules.as_text()) == rules


@pytest.mark.parametrize("rule", [{"churn_threshold_days": -1}, {"horizon_days": 0}])
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        StudyRules(**rule)
