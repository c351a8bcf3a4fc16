"""Ridership reports for staff planning and trend analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    expr,
    lit,
    median,
    min_by,
    percentile,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from footfall.functions import clock
from footfall.functions.clock import SECONDS_PER_DAY, HISTORY_DAYS, SECONDS_PER_PERIOD
from footfall.operators.features import LAST_WEEK, latest_timestamp
from footfall.operators.ordering import add_row_numbers
from footfall.operators.predictions import latest_predictions, with_forecast_date
from footfall.operators.readings import is_valid_delta
from footfall.schemas import DEVICE_KEY_COLUMNS

UNKNOWN_DIVISION = "unknown"


def _service_date() -> Column:
    return clock.day_of("datetime").alias("service_date")


def _ridership_desc_order() -> list[Column]:
    return [desc("total_ridership"), asc("group_key")]


def group_totals(series: DataFrame) -> DataFrame:
    """Return the interval count and total ridership for each group."""
    return series.groupBy("group_key").agg(
        count("*").alias("n_intervals"), F.sum("ridership_4h").alias("total_ridership")
    )


def rank_groups(totals: DataFrame) -> DataFrame:
    """Add each group's 1-based ``load_rank`` and its ``share`` of total ridership."""
    network_total = totals.select(F.sum("total_ridership")).scalar()
    ranked = add_row_numbers(totals, _ridership_desc_order(), "load_rank", start=1)
    return ranked.withColumn("share", try_divide("total_ridership", network_total))


def top_group_series(series: DataFrame, top_n: int = 6) -> DataFrame:
    """Return the full series of the ``top_n`` busiest groups, with each group's rank and total."""
    # The unpartitioned window and the broadcast only handle ``top_n`` rows.
    top_groups = (
        group_totals(series)
        .orderBy(_ridership_desc_order())
        .limit(top_n)
        .withColumn(
            "load_rank", row_number().over(Window.orderBy(_ridership_desc_order()))
        )
        .select("group_key", "load_rank", "total_ridership")
    )
    return series.join(broadcast(top_groups), "group_key")


def weekly_demand_profile(series: DataFrame) -> DataFrame:
    """Compute each group's mean, exact median and maximum ridership by weekday and hour.

    Each exact median buffers only one hour per week of one group, so the date range bounds memory.
    """
    return (
        series.withColumns(clock.calendar_columns())
        .groupBy("group_key", "day_of_week", "hour")
        .agg(
            count("*").alias("n_obs"),
            avg("ridership_4h").alias("mean_ridership"),
            median("ridership_4h").alias("median_ridership"),
            F.max("ridership_4h").alias("max_ridership"),
        )
    )


def group_divisions(readings: DataFrame) -> DataFrame:
    """Return each group's most frequent ``division``, breaking ties by ascending code point."""
    return (
        readings.filter(col("division").isNotNull())
        .groupBy("group_key", "division")
        .count()
        .groupBy("group_key")
        .agg(min_by("division", struct(-col("count"), "division")).alias("division"))
    )


def ridership_trend(deltas: DataFrame, divisions: DataFrame) -> DataFrame:
    """Compute daily ridership per division, with its seven-day lag and seven-day rolling mean."""
    window = Window.partitionBy("division").orderBy(unix_date("service_date"))
    return (
        deltas.filter(is_valid_delta())
        .groupBy("group_key", _service_date())
        .agg(F.sum("ridership").alias("ridership"))
        .join(divisions, "group_key", "left")
        .fillna({"division": UNKNOWN_DIVISION})
        .groupBy("division", "service_date")
        .agg(F.sum("ridership").alias("ridership"))
        .withColumns(
            {
                "week_ago_ridership": F.max("ridership").over(
                    window.rangeBetween(-7, -7)
                ),
                "mean_7d": avg("ridership").over(window.rangeBetween(-6, 0)),
            }
        )
    )


def station_daily_flows(deltas: DataFrame) -> DataFrame:
    """Aggregate entries and exits per station and day, with the number of reporting devices."""
    entries, exits = F.sum("entries"), F.sum("exits")
    # Deltas are already partitioned by device, so counting devices this way adds no shuffle.
    return (
        deltas.filter(is_valid_delta())
        .groupBy(*DEVICE_KEY_COLUMNS, _service_date())
        .agg(F.sum("entries_diff").alias("entries"), F.sum("exits_diff").alias("exits"))
        .groupBy("unit", "service_date")
        .agg(
            entries.alias("entries"),
            exits.alias("exits"),
            (entries + exits).alias("ridership"),
            count("*").alias("n_devices"),
        )
    )


def level_shifts(
    series: DataFrame, min_ratio: float = 1.25, min_agreement: float = 0.8
) -> DataFrame:
    """Detect level shifts by comparing matching intervals in each group's last two weeks.

    A group is ``shifted`` if its total rose or fell by a factor of at least ``min_ratio`` and at
    least ``min_agreement`` of its intervals moved in that direction, which excludes one-day spikes
    and outages. A model trained on both weeks has learned the wrong level for such a group.
    """
    current = col("ridership_4h")
    previous = col("week_before")
    current_total = F.sum(current)
    previous_total = F.sum(previous)
    n_slots = count("*")
    shifted_up = (current_total >= previous_total * min_ratio) & (
        count_if(current > previous) / n_slots >= min_agreement
    )
    shifted_down = (current_total * min_ratio <= previous_total) & (
        count_if(current < previous) / n_slots >= min_agreement
    )
    return (
        series.filter(
            col("datetime")
            > clock.add_seconds(latest_timestamp(series), -14 * SECONDS_PER_DAY)
        )
        .withColumn("week_before", LAST_WEEK.by_clock("ridership_4h"))
        .filter(previous.isNotNull())
        .groupBy("group_key")
        .agg(
            n_slots.alias("n_slots"),
            previous_total.alias("earlier_ridership"),
            current_total.alias("recent_ridership"),
            try_divide(current_total, previous_total).alias("ratio"),
            (shifted_up | shifted_down).alias("shifted"),
        )
    )


def daily_peaks(series: DataFrame) -> DataFrame:
    """Return the maximum interval ridership per group and day as ``peak``."""
    return series.groupBy("group_key", _service_date()).agg(
        F.max("ridership_4h").alias("peak")
    )


def peak_outlook(
    peaks: DataFrame, predictions: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Return each group's peak forecast interval for every day after those in :func:`daily_peaks`.

    A peak is ``crowded`` if it exceeds ``usual_high``, the ``quantile`` of the group's past peaks.
    """
    thresholds = peaks.groupBy("group_key").agg(
        percentile("peak", quantile).alias("usual_high")
    )
    last_day = peaks.select(F.max("service_date")).scalar()
    future_predictions = latest_predictions(
        predictions.filter(clock.day_of("datetime") > last_day)
    )
    peak_sort_key = struct(-col("predicted_ridership"), "datetime")
    return (
        with_forecast_date(future_predictions)
        .groupBy("group_key", "forecast_date")
        .agg(
            min_by("datetime", peak_sort_key).alias("peak_at"),
            F.max("predicted_ridership").alias("peak_ridership"),
        )
        .join(thresholds, "group_key")
        .withColumn("crowded", col("peak_ridership") > col("usual_high"))
    )


def station_congestion(
    readings: DataFrame, series: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute predicted ridership and load per gate by station and period after the series ends.

    Gate counts cover devices with readings in the series' last two weeks. Periods are
    ``(start, end]``, and a group's forecast is the mean of its latest predictions in the period.
    """
    last_day = lit(series.agg(clock.day_of(F.max("datetime"))).first()[0]).cast("date")
    age_days = date_diff(last_day, clock.day_of("datetime"))
    active_groups = (
        readings.filter(age_days.between(0, HISTORY_DAYS - 1))
        .groupBy("group_key")
        .agg(
            count_distinct(*DEVICE_KEY_COLUMNS).alias("n_gates"),
            F.min("unit").alias("unit"),
        )
    )
    adjusted_time = col("datetime") - expr("INTERVAL 1 MICROSECOND")
    period_end = clock.add_seconds(
        clock.period_start(adjusted_time), SECONDS_PER_PERIOD
    ).alias("period_end")
    return (
        latest_predictions(predictions.filter(age_days < 0))
        .groupBy("group_key", period_end)
        .agg(avg("predicted_ridership").alias("forecast"))
        .join(active_groups, "group_key")
        .groupBy("unit", "period_end")
        .agg(
            F.sum("forecast").alias("predicted_ridership"),
            count("*").alias("n_groups"),
            F.sum("n_gates").alias("n_gates"),
        )
        .join(active_groups.groupBy("unit").count(), "unit")
        .withColumn("load_per_gate", col("predicted_ridership") / col("n_gates"))
        .withColumn("n_missing_groups", col("count") - col("n_groups"))
        .drop("count")
    )
