"""Input table schemas. `msno` is the user ID, and raw dates are yyyyMMdd integers."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_batch_no(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_no", _LONG)])


# Play counts by track completion (up to 25%, 50%, 75%, 98.5% and 100%), and the number of distinct tracks.
PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")

TRANSACTIONS_SCHEMA = _schema(
    msno=_TEXT,
    payment_method_id=_LONG,
    payment_plan_days=_LONG,
    plan_list_price=_LONG,
    actual_amount_paid=_LONG,
    is_auto_renew=_LONG,
    transaction_date=_LONG,
    membership_expire_date=_LONG,
    is_cancel=_LONG,
)
LOGS_SCHEMA = _schema(msno=_TEXT, date=_LONG, **dict.fromkeys(PLAY_COUNTS, _LONG))
MEMBERS_SCHEMA = _schema(
    msno=_TEXT,
    city=_LONG,
    bd=_LONG,
    gender=_TEXT,
    registered_via=_LONG,
    registration_init_time=_LONG,
)
CHURN_LABELS_SCHEMA = _schema(msno=_TEXT, is_churn=_LONG)
REQUESTS_SCHEMA = _schema(
    request_id=_LONG, user_key=_TEXT, as_of_date=_DATE, campaign=_TEXT
)
SCORES_SCHEMA = _schema(
    score_id=_LONG,
    model_name=_TEXT,
    cutoff_date=_DATE,
    observation_date=_DATE,
    p=_DOUBLE,
    label=IntegerType(),
)
SPELLS_SCHEMA = _schema(
    spell_id=_LONG,
    registered_via=_LONG,
    payment_plan_days=_LONG,
    is_auto_renew=_LONG,
    bd=_LONG,
    gender=_TEXT,
    event=_LONG,
    duration=_DOUBLE,
)

CSV_TABLE_SCHEMAS = {
    "user_transactions": TRANSACTIONS_SCHEMA,
    "user_logs": LOGS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "churn_labels": CHURN_LABELS_SCHEMA,
}
TABLE_SCHEMAS = {
    **CSV_TABLE_SCHEMAS,
    "late_transactions": _with_batch_no(TRANSACTIONS_SCHEMA),
    "late_logs": _with_batch_no(LOGS_SCHEMA),
    "csv_lines": _schema(
        line_id=_LONG,
        source_table=_TEXT,
        file_name=_TEXT,
        line_no=_LONG,
        line_text=_TEXT,
    ),
    "feature_requests": REQUESTS_SCHEMA,
    "holdout_scores": SCORES_SCHEMA,
    "survival_spells": SPELLS_SCHEMA,
}

INTEGER_DATE_COLUMNS = {
    "user_transactions": ("transaction_date", "membership_expire_date"),
    "user_logs": ("date",),
    "members": ("registration_init_time",),
}
