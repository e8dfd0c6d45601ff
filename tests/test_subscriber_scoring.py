"""Tests for computing features for training rows and active sessions from a single sort of the logs."""

from lapsewise.operators import training
from lapsewise.queries import inputs
from tests.support import assert_rows_equal


def test_training_and_scoring_tables_match_separate_builds(spark, odd_dir):
    training_df, scoring_df = inputs.load_training_and_scoring_tables(spark, odd_dir)
    sessions = inputs.load_materialized_sessions(spark, odd_dir)
    tagged_logs = inputs.load_materialized_tagged_logs(spark, odd_dir, sessions)
    assert_rows_equal(
        training_df, inputs.materialize_training_table(sessions, tagged_logs, odd_dir)
    )
    assert_rows_equal(
        scoring_df,
        training.with_session_listening(
            training.get_active_sessions(sessions), tagged_logs
        ),
    )
