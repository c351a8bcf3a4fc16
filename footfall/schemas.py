"""Key columns and explicit schemas for all stored tables. Readers never use schema inference.

Timestamps are wall-clock times (``TIMESTAMP_NTZ``), so results are independent of the session
time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEVICE_KEY_COLUMNS = ("c_a", "unit", "scp")
SERIES_KEY_COLUMNS = ("group_key", "datetime")
PAGE_KEY_COLUMNS = ("request_date", "page_no")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base_schemas``, followed by ``columns``.

    Redefining a column from a base schema overrides its type and preserves its position.
    """
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _key_value_array_type(value_type: DataType) -> ArrayType:
    return ArrayType(build_schema(key=TEXT, value=value_type))


DEVICE_KEY = build_schema(c_a=TEXT, unit=TEXT, scp=TEXT)
PAGE_KEY = build_schema(request_date=DATE, page_no=LONG)

FEED_RESPONSES = build_schema(
    build_schema(response_id=LONG),
    PAGE_KEY,
    fetched_at=TIMESTAMP,
    status_code=INT,
    body=TEXT,
)
# Sentinel status code for the page where a download was aborted because the feed was unavailable.
STATUS_ABANDONED = -1
# A single reading as sent by the feed, with every field as a string.
FEED_RECORD = build_schema(
    DEVICE_KEY,
    line_name=TEXT,
    division=TEXT,
    date=TEXT,
    time=TEXT,
    description=TEXT,
    entries=TEXT,
    exits=TEXT,
)
RAW_READINGS = build_schema(FEED_RECORD, date=TIMESTAMP, entries=DOUBLE)
RECEIVED_READINGS = build_schema(RAW_READINGS, received_at=TIMESTAMP)
CLEAN_READINGS = build_schema(
    DEVICE_KEY, datetime=TIMESTAMP, entries=DOUBLE, exits=DOUBLE
)

SERIES = build_schema(group_key=TEXT, datetime=TIMESTAMP, ridership_4h=DOUBLE)
# The entries_4h_* columns are lags of entries plus exits.
FEATURES = build_schema(
    SERIES,
    entries_4h_last_week=DOUBLE,
    entries_4h_last_day=DOUBLE,
    rolling_mean_prev_day=DOUBLE,
    hour=INT,
    day_of_week=INT,
)
SHORT_HORIZON_FEATURES = build_schema(
    group_key=TEXT,
    datetime=TIMESTAMP,
    entries_4h=DOUBLE,
    lag_1=DOUBLE,
    lag_6=DOUBLE,
    rolling_mean_3=DOUBLE,
    hour=INT,
    day_of_week=INT,
)
SPLIT_SNAPSHOT = build_schema(build_schema(split=TEXT), SHORT_HORIZON_FEATURES)
GROUP_CODES = build_schema(group_key=TEXT, group_code=LONG)

ACTUALS = build_schema(group_key=TEXT, datetime=TIMESTAMP, actual_ridership=DOUBLE)
PREDICTIONS = build_schema(
    datetime=TIMESTAMP, group_key=TEXT, predicted_ridership=DOUBLE
)
RUN_PREDICTIONS = build_schema(PREDICTIONS, run_id=LONG)
FORECAST_RUNS = build_schema(
    run_id=LONG, triggered_at=TIMESTAMP, run_type=TEXT, state=TEXT
)

GROUP_METRICS = build_schema(
    group_key=TEXT,
    monitoring_date=DATE,
    n_obs=LONG,
    mae=DOUBLE,
    rmse=DOUBLE,
    ridership_mean=DOUBLE,
)
MONITORING = build_schema(GROUP_METRICS, load_class=TEXT)
MONITORING_GLOBAL = build_schema(
    monitoring_date=DATE, n_obs=LONG, mae=DOUBLE, rmse=DOUBLE, mean_ridership=DOUBLE
)

TREE_PARAMS = build_schema(
    max_depth=INT,
    min_child_weight=INT,
    n_estimators=INT,
    learning_rate=DOUBLE,
    reg_alpha=DOUBLE,
    reg_lambda=DOUBLE,
)
PARAM_FILES = build_schema(file_id=LONG, run_id=LONG, written_at=TIMESTAMP, body=TEXT)
RUN_LOG = build_schema(
    record_id=LONG,
    search_id=LONG,
    run_id=LONG,
    experiment=TEXT,
    run_name=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=TEXT,
    tags=_key_value_array_type(TEXT),
    params=_key_value_array_type(TEXT),
    metrics=_key_value_array_type(DOUBLE),
)
# Status values used in the run log.
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
