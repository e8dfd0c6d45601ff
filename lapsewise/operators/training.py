"""Build model training tables: observations with session, member and listening features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import days_between, parse_date_columns
from lapsewise.functions.text import quoted
from lapsewise.operators.asof import tag_logs
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history import History, attach_history, features
from lapsewise.operators.observations import (
    monthly_observations,
    observe_active_sessions,
)
from lapsewise.operators.packing import BytePacker
from lapsewise.operators.short_keys import can_hash_keys, hash_key
from lapsewise.operators.skew import find_hot_join_keys
from lapsewise.rules import DEFAULT_RULES, StudyRules
from lapsewise.sources.layouts import ensure_min_parallelism
from lapsewise.sources.schemas import PLAY_COUNTS
from lapsewise.sources.scratch import materialize

OBSERVATION_KEY = ("session_id", "observation_date")

# Session and member attributes that may be used as model features.
SESSION_ATTRIBUTES = (
    "session",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "days_between_subs",
    "days_from_initial_start",
)
MEMBER_ATTRIBUTES = ("city", "bd", "gender", "registered_via", "registration_init_time")

# Sum, mean and exponentially weighted mean (3-day half-life) of each play count, completed plays first.
LISTENING_FEATURES = features(
    ("num_100", "num_985", "num_75", "num_50", "num_25", "num_unq"),
    ("sum", "mean", "ewm_mean"),
    half_life=3,
)
LISTENING_COLUMNS = tuple(feature.name for feature in LISTENING_FEATURES)

_TRAINING_COLUMNS = (
    "msno",
    *OBSERVATION_KEY,
    *SESSION_ATTRIBUTES,
    *MEMBER_ATTRIBUTES,
    *LISTENING_COLUMNS,
    "churn",
)


def key_logs_by_session(logs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Apply `tag_logs` to two stored tables, replacing the user id with `session_id`.

    User ids are hashed when possible to avoid shuffling the full id with every log row.
    """
    if can_hash_keys(logs.select("msno"), sessions.select("msno")):
        logs, sessions = (
            df.withColumn("msno", hash_key("msno")) for df in (logs, sessions)
        )
    packer = BytePacker(logs, PLAY_COUNTS)
    tagged_logs = tag_logs(
        ensure_min_parallelism(packer.pack(logs)),
        sessions,
        hot=find_hot_join_keys(logs, "msno"),
    )
    return packer.unpack(tagged_logs).select(
        *map(quoted, logs.drop("msno").columns), "session_id"
    )


def build_listening_history(
    logs: DataFrame, key: str, mostly_unasked: bool = False, long_keys: bool = False
) -> History:
    """Wrap the logs in a `History` keyed by `key`. Keying by `session_id` resets the history for each session."""
    return History(logs, key, "date", PLAY_COUNTS, mostly_unasked, long_keys=long_keys)


def with_session_listening(
    df: DataFrame,
    tagged_logs: DataFrame,
    date_col: str = "observation_date",
    mostly_unasked: bool = False,
    few_per_session: bool = False,
) -> DataFrame:
    """Add the `LISTENING_COLUMNS` for each row's session, computed from logs strictly before the row's date."""
    history = build_listening_history(tagged_logs, "session_id", mostly_unasked)
    return attach_history(
        df,
        history,
        LISTENING_FEATURES,
        key="session_id",
        date=date_col,
        few_per_key=few_per_session,
    )


def with_member_attributes(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the `MEMBER_ATTRIBUTES`, null for unregistered users. Members are deduplicated before the join."""
    deduped_members = members.groupBy("msno").agg(
        F.max(F.struct(*MEMBER_ATTRIBUTES)).alias("entry")
    )
    return df.join(
        parse_date_columns(
            deduped_members.select("msno", "entry.*"), "registration_init_time"
        ),
        "msno",
        "left",
    )


def build_churn_training_table(
    sessions: DataFrame,
    tagged_logs: DataFrame,
    members: DataFrame,
    horizon_days: int = DEFAULT_RULES.horizon_days,
) -> DataFrame:
    """Build one row per monthly observation, with its ids, attributes, listening features and `churn` label."""
    observations = monthly_observations(
        with_member_attributes(sessions, members), horizon_days
    )
    return with_session_listening(
        observations, tagged_logs, few_per_session=True
    ).select(*_TRAINING_COLUMNS)


def get_active_sessions(
    sessions: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids of the sessions active at the study end, with that date as their `observation_date`."""
    return observe_active_sessions(sessions, rules.study_end).select(
        "session_id", "msno", "observation_date"
    )


def build_training_and_scoring_tables(
    sessions: DataFrame,
    tagged_logs: DataFrame,
    members: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the churn training table and the active sessions with their listening features.

    Both are materialized together so that the logs are sorted only once.
    """
    observations = monthly_observations(
        with_member_attributes(sessions, members), rules.horizon_days
    )
    all_observations = union_by_name(
        [
            observations,
            get_active_sessions(sessions, rules).withColumn("_is_running", F.lit(True)),
        ]
    )
    features_df = with_session_listening(
        all_observations, tagged_logs, few_per_session=True
    )
    materialized_df = materialize(
        features_df.select(*_TRAINING_COLUMNS, "_is_running"), "training"
    )
    scoring_df = materialized_df.filter("_is_running").select(
        *OBSERVATION_KEY, "msno", *LISTENING_COLUMNS
    )
    return materialized_df.filter("_is_running IS NULL").drop("_is_running"), scoring_df


def with_survival_label(observations: DataFrame) -> DataFrame:
    """Add survival labels to unlabelled observations: `event` (1 for churn) and `duration` (days until session end)."""
    return observations.withColumns(
        {
            "event": F.col("churn").cast("long"),
            "duration": days_between("observation_date", "session_end_date"),
        }
    )
