"""Data quality audits for the series and its features: row counts per stage and lag quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from footfall.functions import clock, measures
from footfall.functions.clock import SECONDS_PER_PERIOD
from footfall.operators.features import (
    DAY_AHEAD_FEATURES,
    LAST_DAY,
    LAST_WEEK,
    Lookback,
)
from footfall.operators.readings import counter_deltas, is_valid_delta
from footfall.operators.splits import is_held_out
from footfall.schemas import SERIES_KEY_COLUMNS
from footfall.sources.scratch import materialize

NAIVE_PREDICTORS = {
    "last_week": "entries_4h_last_week",
    "last_day": "entries_4h_last_day",
    "rolling_mean": "rolling_mean_prev_day",
}


def stage_row_counts(raw_df: DataFrame) -> DataFrame:
    """Count the rows at each pipeline ``stage``, from raw readings to model input.

    Deltas are computed once; all downstream counts come from aggregates per group and timestamp.
    """
    deltas = counter_deltas(raw_df)
    per_interval = deltas.groupBy(*SERIES_KEY_COLUMNS).agg(
        count("*").alias("usable"),
        count("ridership").alias("differenced"),
        count_if(is_valid_delta()).alias("kept"),
    )
    counts_df = materialize(per_interval, "slots")
    in_series = col("kept") > 0
    held_out = col("held_out")
    n_groups = counts_df.filter(in_series).select(count_distinct("group_key")).scalar()
    hour_bit = when(in_series, expr("shiftleft(1, hour(datetime))"))
    totals = counts_df.withColumn(
        "held_out", is_held_out(counts_df.filter(in_series))
    ).agg(
        *[F.sum(stage).alias(stage) for stage in ("usable", "differenced", "kept")],
        count_if(in_series).alias("series"),
        count_if(in_series & ~held_out).alias("train"),
        count_if(in_series & held_out).alias("validation"),
        bit_count(bit_or(hour_bit)).alias("n_hours"),
    )
    return (
        totals.select(
            raw_df.select(count("*")).scalar().alias("loaded"),
            "*",
            (col("n_hours") * n_groups).alias("inference"),
        )
        .drop("n_hours")
        .unpivot([], None, "stage", "n_rows")
        .fillna(0)
    )


def lag_alignment(series: DataFrame) -> DataFrame:
    """Count each group's row-based daily and weekly lags, and how many are misaligned in time."""
    window = Window.partitionBy("group_key").orderBy("datetime")

    def is_misaligned(lookback: Lookback) -> Column:
        lagged_time = lag("datetime", lookback.lag).over(window)
        return (
            clock.seconds_between(lagged_time, col("datetime"))
            != lookback.lag * SECONDS_PER_PERIOD
        )

    return (
        series.withColumns(
            {"daily": is_misaligned(LAST_DAY), "weekly": is_misaligned(LAST_WEEK)}
        )
        .groupBy("group_key")
        .agg(
            count("*").alias("n_rows"),
            count("daily").alias("n_daily_lags"),
            count_if("daily").alias("n_daily_off"),
            count("weekly").alias("n_weekly_lags"),
            count_if("weekly").alias("n_weekly_off"),
        )
    )


def naive_backtest(features_df: DataFrame) -> DataFrame:
    """Compute daily baseline error metrics, using each history feature as a naive forecast."""
    predictors = [col(column).alias(name) for name, column in NAIVE_PREDICTORS.items()]
    return (
        features_df.withColumn("forecast_date", clock.day_of("datetime"))
        .unpivot(
            ["forecast_date", "ridership_4h"], predictors, "predictor", "predicted"
        )
        .filter(col("predicted").isNotNull())
        .groupBy("forecast_date", "predictor")
        .agg(*measures.error_summary("ridership_4h", "predicted"))
    )


def feature_skew(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Profile each history feature in training and inference data to detect training-serving skew.

    Predictions are unreliable on out-of-distribution input, such as lags that are mostly zero.
    """

    def profile(df: DataFrame, dataset_name: str) -> DataFrame:
        value = col("value")
        return (
            df.unpivot([], list(DAY_AHEAD_FEATURES), "feature", "value")
            .groupBy("feature", lit(dataset_name).alias("side"))
            .agg(
                count("*").alias("n_rows"),
                (count_if(value.isNull()) / count("*")).alias("missing_share"),
                (count_if(value == 0) / count("*")).alias("zero_share"),
                avg(value).alias("mean_value"),
            )
        )

    return profile(train_df, "train").union(profile(inference_df, "inference"))
