"""Queries that monitor the accuracy of stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DateLike
from footfall.operators import monitoring
from footfall.operators.series import build_same_day_actuals
from footfall.queries.dataset import RUN_DAY, Dataset, get_table_path
from footfall.schemas import (
    DATE,
    MONITORING,
    MONITORING_GLOBAL,
    SERIES_KEY_COLUMNS,
    build_schema,
)
from footfall.sources.scratch import materialize, create_scratch_dir
from footfall.sources.tables import read_table


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored predictions to actuals and compute the absolute and squared errors."""
    dataset = Dataset(spark, data_dir)
    errors_df = monitoring.forecast_errors(
        dataset.table("raw_readings"), dataset.table("stored_predictions")
    )
    return errors_df.select(
        *SERIES_KEY_COLUMNS,
        "run_id",
        "predicted_ridership",
        "actual_ridership",
        "abs_error",
        "squared_error",
    )


def _get_error_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.error_totals(forecast_errors(spark, data_dir))


def _new_monitoring_table_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'monitoring')}/monitoring"


def _get_feed_and_prediction_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "feed_responses"), get_table_path(
        data_dir, "stored_predictions"
    )
