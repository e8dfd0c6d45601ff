"""Tests for continuous-time cumulative incidence curves, using spells sampled from known distributions."""

import math
import random

import pytest
from lapsewise.survival.horizon_forest import estimate_censoring_survival
from tests.support import assert_rows_equal, make_df, collect_tuples

SPELLS_SCHEMA = "id int, kind string, event long, duration double"

# Daily hazard rates for events 1 and 2. In addition, half of the monthly spells that reach day 30 end then with event 1.
HAZARD_RATES = {
    "calm": (0.002, 0.001),
    "restless": (0.02, 0.005),
    None: (0.001, 0.01),
    "monthly": (0.002, 0.002),
}


def _true_incidence(kind, event, time):
    event_rate = HAZARD_RATES[kind][event - 1]
    total_rate = sum(HAZARD_RATES[kind])
    if kind != "monthly" or time < 30:
        return event_rate / total_rate * (1 - math.exp(-total_rate * time))
    point_mass = math.exp(-total_rate * 30) / 2
    return event_rate / total_rate * (
        1 - point_mass - math.exp(-total_rate * time) / 2
    ) + point_mass * (event == 1)


@pytest.fixture(scope="module")
def kinds(spark):
    return make_df(spark, [(kind,) for kind in HAZARD_RATES], "kind string")


def test_censoring_survival_matches_hand_computed_values(spark, as_if_large):
    outcomes = [
        (0, 1.0),
        (1, 2.0),
        (0, 2.0),
        (2, 3.5),
        (0, 4.0),
        (0, 4.0),
        (1, 9.0),
        (0, 9.0),
    ]
    survival_df = estimate_censoring_survival(
        make_df(spark, outcomes, "event long, duration double"), len(outcomes)
    )
    p_after_day_2 = 7 / 8 * 5 / 6
    expected = [
        (1.0, 0, 0, 1.0),
        (2.0, 1, 0, 7 / 8),
        (3.5, 1, 1, p_after_day_2),
        (4.0, 0, 2, p_after_day_2),
        (9.0, 1, 2, p_after_day_2 / 2),
    ]
    assert_rows_equal(survival_df, expected)
