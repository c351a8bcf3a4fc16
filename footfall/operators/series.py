"""Aggregate device deltas into ridership per group and timestamp.

Timestamps have second precision, so a group has at most one series row per second, regardless of
its number of devices or readings. This bounds the size of any window over one group's series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from footfall.functions import clock
from footfall.functions.clock import HISTORY_DAYS, SECONDS_PER_PERIOD, DateLike
from footfall.operators.readings import counter_deltas, group_key, is_valid_delta
from footfall.operators.skew import get_shuffle_partitions
from footfall.schemas import SERIES_KEY_COLUMNS

_BUCKETS_PER_CHUNK = 10_000


def sum_by_group_time(deltas: DataFrame, output_col: str = "ridership_4h") -> DataFrame:
    """Sum valid deltas by group and exact timestamp, with no bucketing, gap filling or rescaling."""
    return (
        deltas.filter(is_valid_delta())
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(F.sum("ridership").alias(output_col))
    )


def ridership_series(raw_df: DataFrame) -> DataFrame:
    """Compute ``ridership_4h`` per group and timestamp, the input to all features and forecasts."""
    return sum_by_group_time(counter_deltas(raw_df))


def build_same_day_actuals(deltas: DataFrame) -> DataFrame:
    """Compute ``actual_ridership`` from intervals that start and end on the same calendar day.

    Intervals that cross midnight are excluded, so a regular group has five rows a day, not six.
    """
    is_same_day = clock.day_of("previous_datetime") == clock.day_of("datetime")
    return sum_by_group_time(deltas.filter(is_same_day), "actual_ridership")


def build_unfiltered_series(deltas: DataFrame) -> DataFrame:
    """Build the exploratory ``entries_4h`` series, including counter resets and spikes.

    Group keys use a double underscore separator. A timestamp with only first readings gets 0.
    """
    return deltas.groupBy(group_key("__"), "datetime").agg(
        coalesce(F.sum("ridership"), lit(0.0)).alias("entries_4h")
    )


def build_point_in_time_series(
    raw_df: DataFrame,
    first_as_of: DateLike,
    last_as_of: DateLike,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build a series for each ``as_of`` date in the inclusive range, using only its history window.

    Deltas are computed once for all dates: an interval belongs to every history window containing
    both of its endpoints. Rows are exploded by date only after the last shuffle.
    """
    start, _ = clock.history_window(first_as_of, history_days)
    _, end = clock.history_window(last_as_of, history_days)
    deltas = counter_deltas(raw_df.filter(clock.within_days(col("date"), start, end)))
    partial_sums = (
        deltas.filter(is_valid_delta())
        .groupBy(
            *SERIES_KEY_COLUMNS, clock.day_of("previous_datetime").alias("began_on")
        )
        .agg(F.sum("ridership").alias("ridership"))
    )
    # History windows that start earlier include older intervals. Each running total is valid for
    # the forecast dates whose history includes `began_on` but not `next_older`.
    latest_first_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy(
        desc("began_on")
    )
    forecast_days = clock.day_range(
        greatest(
            lit(clock.as_day(first_as_of)),
            date_add(clock.day_of("datetime"), 1),
            date_add("next_older", history_days + 1),
        ),
        least(lit(clock.as_day(last_as_of)), date_add("began_on", history_days)),
    )
    # Set the partition count explicitly, as AQE would size partitions before the explode.
    return (
        partial_sums.repartition(get_shuffle_partitions(partial_sums), "group_key")
        .withColumn("ridership_4h", F.sum("ridership").over(latest_first_window))
        .withColumn("next_older", lead("began_on").over(latest_first_window))
        .select(
            explode(forecast_days).alias("as_of"), *SERIES_KEY_COLUMNS, "ridership_4h"
        )
    )


def regular_grid_series(deltas: DataFrame) -> DataFrame:
    """Resample ridership to fixed four-hour buckets so groups read at different times align.

    Each valid delta is prorated by time across the buckets it overlaps. Buckets are
    ``(start, end]``, and a zero-duration delta is assigned entirely to the bucket containing it.
    """
    start = col("start")
    end = col("end")
    bucket_end = col("bucket") * SECONDS_PER_PERIOD
    last_bucket = ceil(end / SECONDS_PER_PERIOD)
    first_bucket = least(floor(start / SECONDS_PER_PERIOD) + 1, last_bucket)
    # A misdated reading can create a gap of thousands of years, so generate buckets in chunks.
    chunk_end = least(col("chunk") + _BUCKETS_PER_CHUNK - 1, last_bucket)
    overlap = least(end, bucket_end) - greatest(start, bucket_end - SECONDS_PER_PERIOD)
    weight = when(end > start, overlap / (end - start)).otherwise(1.0)
    return (
        deltas.filter(is_valid_delta())
        .select(
            "group_key",
            "ridership",
            clock.to_epoch_seconds(col("previous_datetime")).alias("start"),
            clock.to_epoch_seconds(col("datetime")).alias("end"),
        )
        .withColumn(
            "chunk",
            explode(sequence(first_bucket, last_bucket, lit(_BUCKETS_PER_CHUNK))),
        )
        .withColumn("bucket", explode(sequence("chunk", chunk_end)))
        .groupBy("group_key", "bucket")
        .agg(F.sum(col("ridership") * weight).alias("ridership"))
        .select(
            "group_key",
            clock.from_epoch_seconds(bucket_end).alias("bucket_end"),
            "ridership",
        )
    )


def filter_by_group(df: DataFrame, key: str) -> DataFrame:
    """Return the rows of one group, for inspection or plotting."""
    return df.filter(col("group_key") == key)


def diff_series(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` changes from ``old_df`` to ``new_df``."""
    old_value = col("old_ridership")
    new_value = col("new_ridership")
    change_type = (
        when(old_value.isNull(), "insert")
        .when(new_value.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*SERIES_KEY_COLUMNS, col("ridership_4h").alias("old_ridership"))
        .join(
            new_df.select(
                *SERIES_KEY_COLUMNS, col("ridership_4h").alias("new_ridership")
            ),
            list(SERIES_KEY_COLUMNS),
            "full",
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(*SERIES_KEY_COLUMNS, change_type.alias("change"), old_value, new_value)
    )
