"""Recursive multi-day forecasting: each day's predictions feed the next day's lag features."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit

from footfall.functions import clock
from footfall.functions.clock import SECONDS_PER_HOUR, PERIODS_PER_DAY
from footfall.models.forecaster import Forecaster
from footfall.operators.features import DAY_AHEAD_FEATURES, time_aligned_features
from footfall.schemas import SERIES, SERIES_KEY_COLUMNS
from footfall.sources.scratch import materialize

# Calendar-day offsets of the history needed to compute a row's features.
_LAG_DAYS = {
    days
    for lookback in DAY_AHEAD_FEATURES.values()
    for days in range(
        lookback.lag // PERIODS_PER_DAY, -(-lookback.reach // PERIODS_PER_DAY) + 1
    )
}


def recursive_forecast(
    series: DataFrame, forecaster: Forecaster, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` beyond a materialized series, at each group's observed hours.

    The model must have been trained on the output of :func:`time_aligned_features`. The result
    contains the features used, ``days_ahead`` and ``predicted_ridership``. Each day is materialized
    to truncate lineage, so neither the query plan nor the task retry cost grows with the horizon.
    """
    last_day = series.agg(F.max("datetime")).first()[0].date()
    group_hours = series.select("group_key", hour("datetime").alias("hour")).distinct()
    history = series.select(*SERIES.names)

    forecasts = []
    for days_ahead in range(1, horizon_days + 1):
        day = last_day + dt.timedelta(days=days_ahead)
        is_lag_day = clock.day_of("datetime").isin(
            [day - dt.timedelta(days=n) for n in _LAG_DAYS]
        )
        grid = group_hours.select(
            "group_key",
            clock.add_seconds(lit(day), col("hour") * SECONDS_PER_HOUR).alias(
                "datetime"
            ),
        )
        extended = history.filter(is_lag_day).unionByName(
            grid, allowMissingColumns=True
        )
        features_df = time_aligned_features(extended).filter(
            col("ridership_4h").isNull()
        )
        scored = forecaster.predict(features_df.drop("ridership_4h"))
        forecast = materialize(
            scored.withColumn("days_ahead", lit(days_ahead)), "forecast"
        )

        forecasts.append(forecast)
        group_hours = forecast.select("group_key", "hour")
        history = history.union(
            forecast.select(*SERIES_KEY_COLUMNS, "predicted_ridership")
        )
    return reduce(DataFrame.unionByName, forecasts)
