"""Queries that tune, fit, score and inspect forecasting models."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import DateLike
from footfall.models.forecaster import Forecaster, fit_forecaster
from footfall.models.recursive import recursive_forecast
from footfall.models.seasonal import fit_seasonal
from footfall.operators.features import time_aligned_features
from footfall.plans.features import save_next_day_rows
from footfall.queries.dataset import (
    EXPERIMENT_CUTOFF,
    FIRST_BACKTEST_DAY,
    LAST_BACKTEST_DAY,
    RUN_DAY,
    Dataset,
    get_table_path,
)
from footfall.schemas import FEATURES, SERIES, SERIES_KEY_COLUMNS
from footfall.sources.scratch import materialize, create_scratch_dir
from footfall.sources.tables import read_table

# Maps each session to the directory of its latest next-interval study.
_latest_study: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next seven days recursively, using earlier predictions as each day's input."""
    features_df = materialize(
        time_aligned_features(Dataset(spark, data_dir).series()), "features"
    )
    forecast_df = recursive_forecast(features_df, fit_forecaster(features_df))
    return forecast_df.select(
        *SERIES_KEY_COLUMNS, "days_ahead", "entries_4h_last_day", "predicted_ridership"
    )


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with values fitted from group level, time-of-day and weekday factors."""
    series_df = Dataset(spark, data_dir).stored_series()
    return fit_seasonal(series_df).predict(series_df)
