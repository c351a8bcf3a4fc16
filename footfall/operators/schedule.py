"""Determine the forecast date and history window of scheduled and replayed runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    explode,
    explode_outer,
    sort_array,
    when,
    zeroifnull,
)

from footfall.functions import clock
from footfall.functions.clock import HISTORY_DAYS


def build_run_windows(
    runs: DataFrame, year: int, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each run's ``as_of`` (its trigger date shifted to ``year``) and prior history window."""
    as_of = clock.date_in_year(year, col("triggered_at"))
    return runs.select(
        "run_id",
        as_of.alias("as_of"),
        date_sub(as_of, history_days).alias("window_start"),
        date_sub(as_of, 1).alias("window_end"),
    )


def _window_days() -> Column:
    return clock.day_range(col("window_start"), col("window_end"))


def days_to_fetch(windows: DataFrame) -> DataFrame:
    """Return the distinct ``request_date`` values across all run windows."""
    return windows.select(explode(_window_days()).alias("request_date")).distinct()


def window_coverage(windows: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add each window's raw row count and its ``missing_days``, the days with no rows."""
    daily_counts = raw_df.groupBy(clock.day_of("date").alias("day")).count()
    missing_days = collect_list(when(col("count").isNull(), col("day").cast("string")))
    is_triggered = col("as_of").isNotNull()
    return (
        windows.withColumn("day", explode_outer(_window_days()))
        .join(daily_counts, "day", "left")
        .groupBy(*windows.columns)
        .agg(
            when(is_triggered, zeroifnull(F.sum("count"))).alias("n_readings"),
            when(is_triggered, sort_array(missing_days)).alias("missing_days"),
        )
    )
