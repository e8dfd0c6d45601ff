"""Tests for the invariants that random sampling queries must satisfy for any sample."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.cohorts import sample_nested_cohorts, sample_rows
from lapsewise.operators.observations import (
    filter_observable_sessions,
    observe_sessions,
)
from lapsewise.queries import inputs_sql, observations, reports, reports_sql
from lapsewise.queries.inputs import load_materialized_sessions
from lapsewise.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    collect_tuples,
)


def test_uniform_observations_are_consistent_with_their_session(
    spark, larger_sample_dir
):
    sampled_df = observations.observe_uniform(spark, larger_sample_dir)
    expected_sql = f"""
        SELECT session_id, unnest(range(least(duration // 30 + 1, 3))) AS draw_no, msno, session_start_date, duration,
               least(duration // 30, 3) AS n_draw, churn AS churn_session
        FROM ({inputs_sql.OBSERVABLE_SESSIONS})"""
    assert_matches_sql(
        sampled_df.drop("sampled_duration", "observation_date", "churn"),
        expected_sql,
        larger_sample_dir,
    )

    rows = sampled_df.collect()
    for row in rows:
        assert (
            0
            <= row.sampled_duration
            == (row.observation_date - row.session_start_date).days
            < row.duration
        )
        assert row.churn == (
            row.churn_session and row.duration - row.sampled_duration < 30
        )
    for draw_no in range(3):
        fractions = [
            (row.sampled_duration + 0.5) / row.duration
            for row in rows
            if row.draw_no == draw_no
        ]
        assert abs(sum(fractions) / len(fractions) - 0.5) < 1.5 / math.sqrt(
            len(fractions)
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda sessions_df, seed: observe_sessions(
            filter_observable_sessions(sessions_df), "uniform", seed=seed
        ),
        lambda sessions_df, seed: sample_nested_cohorts(sessions_df, [5], seed=seed),
        lambda sessions_df, seed: sample_rows(sessions_df, 5, "session_id", seed),
    ],
    ids=["observations", "cohorts", "sessions"],
)
def test_samples_depend_on_seed_and_not_on_row_order(spark, odd_dir, draw):
    sessions_df = load_materialized_sessions(spark, odd_dir)
    sampled_rows = collect_tuples(draw(sessions_df, 1))
    assert_rows_equal(
        draw(sessions_df.repartition(5).sortWithinPartitions(F.desc("duration")), 1),
        sampled_rows,
    )
    assert set(collect_tuples(draw(sessions_df, 2))) != set(sampled_rows)


def test_unknown_strategy_is_rejected(spark):
    with pytest.raises(ValueError, match="grid"):
        observe_sessions(spark.range(1), "weekly")


def test_union_contains_observations_from_every_strategy(spark, odd_dir):
    query_by_strategy = {
        "uniform": observations.observe_uniform,
        "first": observations.observe_first,
        "grid": observations.observe_grid,
    }
    key_columns = ["session_id", "observation_date"]
    rows_by_strategy = {
        name: collect_tuples(query(spark, odd_dir).select(key_columns))
        for name, query in query_by_strategy.items()
    }
    expected = [(name, *row) for name, rows in rows_by_strategy.items() for row in rows]
    assert_rows_equal(
        observations.union_observations(spark, odd_dir).select(
            "strategy", *key_columns
        ),
        expected,
    )


def test_cohorts_include_all_rows_of_each_sampled_user(spark, odd_dir, as_if_large):
    cohort_rows = collect_tuples(
        observations.cohort_limit(spark, odd_dir, sizes=(1000, 7))
    )
    columns = "session_id, observation_date, msno, churn"
    all_rows = collect_tuples(
        run_duckdb_query(
            f"SELECT {columns} FROM ({inputs_sql.MONTHLY_OBSERVATIONS})", odd_dir
        )
    )
    sampled_users = {row[3] for row in cohort_rows if row[0] == 7}
    assert len(sampled_users) == 7
    expected = [(1000, *row) for row in all_rows] + [
        (7, *row) for row in all_rows if row[2] in sampled_users
    ]
    assert Counter(cohort_rows) == Counter(expected)


def test_sampled_sessions_are_distinct_and_numbered(spark, odd_dir):
    sampled_rows = collect_tuples(observations.sample_users(spark, odd_dir))
    eligible_sessions = collect_tuples(
        run_duckdb_query(
            f"SELECT session_id, msno FROM ({inputs_sql.SESSIONS}) WHERE msno NOTNULL",
            odd_dir,
        )
    )
    assert sorted(row[0] for row in sampled_rows) == list(range(1, 21))
    assert len({row[1:] for row in sampled_rows} & set(eligible_sessions)) == 20


def test_activity_report_is_complete_for_sampled_users(spark, sample_dir, tmp_path):
    report_df = reports.session_activity_report(spark, sample_dir, str(tmp_path))
    sampled_users = {
        row.msno for row in observations.sample_users(spark, sample_dir).collect()
    }
    all_users_sql = f"""
        SELECT msno, 'session' AS kind, session_start_date, session_end_date, churn, NULL AS num_unq_sum
        FROM ({reports_sql.LISTENER_SESSIONS})
        UNION ALL SELECT msno, 'activity', bin_start, bin_start + 3, NULL, num_unq_sum
        FROM ({reports_sql.ACTIVITY_BINS})"""
    assert_rows_equal(
        report_df,
        [
            row
            for row in collect_tuples(run_duckdb_query(all_users_sql, sample_dir))
            if row[0] in sampled_users
        ],
    )
    assert spark.read.parquet(table_path(tmp_path, "sessions_profile")).count() == 21
    assert spark.read.parquet(table_path(tmp_path, "chosen_logs_profile")).count() == 8
