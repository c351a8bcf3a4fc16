"""Convert raw counter readings to traffic per device and interval.

A device is one fare gate, ``(c_a, unit, scp)``, with two cumulative counters. Devices that share
``(c_a, unit)`` form a group.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from footfall.functions import clock, parsing
from footfall.operators.ordering import with_lag_columns
from footfall.operators.skew import (
    HotKeyPredicate,
    detect_hot_keys,
    estimate_sort_tasks,
)
from footfall.schemas import DEVICE_KEY_COLUMNS

# One gate cannot pass this many people between two readings; such a delta is a counter fault.
SPIKE_LIMIT = 5000
# Counters break timestamp ties, so the sort is deterministic regardless of arrival order.
READING_ORDER = ("datetime", "entries", "exits")


def group_key(separator: str = "_") -> Column:
    """Build a device's group key from ``c_a`` and ``unit``; null if either is null."""
    return concat("c_a", lit(separator), "unit").alias("group_key")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid reading must satisfy, keyed by rejection reason."""
    return {
        "no_device": reduce(
            operator.and_, [col(column).isNotNull() for column in DEVICE_KEY_COLUMNS]
        ),
        "no_date": col("date").isNotNull(),
        "bad_time": parsing.is_time_of_day(col("time")),
        "bad_entries": parsing.is_finite(col("entries")),
        "bad_exits": parsing.is_number(col("exits")),
    }


def clean_readings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed readings with a valid device, timestamp and counters. Duplicates are kept.

    ``keep`` lists additional raw columns to pass through.
    """
    reading_time = clock.add_seconds(
        clock.day_of("date"), parsing.seconds_of_day(col("time"))
    )
    return raw_df.filter(reduce(operator.and_, _validation_rules().values())).select(
        *DEVICE_KEY_COLUMNS,
        group_key(),
        reading_time.alias("datetime"),
        "entries",
        col("exits").try_cast("double").alias("exits"),
        *keep,
    )


def get_rejected_readings(raw_df: DataFrame) -> DataFrame:
    """Return the rows :func:`clean_readings` drops, with the first failed rule as ``reason``."""
    failures = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in _validation_rules().items()
    ]
    return raw_df.withColumn("reason", coalesce(*failures)).filter(
        col("reason").isNotNull()
    )


def difference(
    readings: DataFrame,
    hot: HotKeyPredicate,
    spike_limit: float = SPIKE_LIMIT,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute deltas between each device's consecutive clean readings, regardless of the time gap.

    ``ridership`` is the sum of both counter deltas. Only that sum is validated: ``status`` is
    ``first``, ``negative`` (a reset), ``spike`` or ``kept``. A rejected reading is still the
    baseline for the next delta, so a reset invalidates only one interval.
    """
    counters = readings.select(*DEVICE_KEY_COLUMNS, *READING_ORDER)
    lagged_df = with_lag_columns(
        counters, DEVICE_KEY_COLUMNS, READING_ORDER, hot, num_partitions
    )
    entries_diff = col("entries") - col("previous_entries")
    exits_diff = col("exits") - col("previous_exits")
    ridership = entries_diff + exits_diff
    status = (
        when(ridership.isNull(), "first")
        .when(ridership < 0, "negative")
        .when(ridership < spike_limit, "kept")
        .otherwise("spike")
    )
    return lagged_df.select(
        "*",
        group_key(),
        entries_diff.alias("entries_diff"),
        exits_diff.alias("exits_diff"),
        ridership.alias("ridership"),
        status.alias("status"),
    )


def counter_deltas(raw_df: DataFrame, spike_limit: float = SPIKE_LIMIT) -> DataFrame:
    """Clean raw readings and compute their deltas with :func:`difference`.

    The shuffle is by device rather than group, so a hub with many gates is spread across tasks.
    """
    return difference(
        clean_readings(raw_df),
        detect_hot_keys(raw_df, DEVICE_KEY_COLUMNS),
        spike_limit,
        estimate_sort_tasks(raw_df),
    )


def is_valid_delta() -> Column:
    """Return whether a delta represents plausible traffic."""
    return col("status") == "kept"


def interval_seconds() -> Column:
    """Return the duration of a delta's interval, in seconds."""
    return clock.seconds_between(col("previous_datetime"), col("datetime"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate clean readings by device and timestamp, keeping the highest entries, then exits."""
    max_counters = F.max(struct("entries", "exits")).alias("counters")
    return (
        readings.groupBy(*DEVICE_KEY_COLUMNS, "datetime")
        .agg(max_counters)
        .select(*DEVICE_KEY_COLUMNS, "datetime", "counters.*")
    )


def merge_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df``. Both must be unique by device and timestamp.

    ``action`` indicates whether a row was ``inserted``, ``updated`` or left ``unchanged``.
    """
    join_keys = [*DEVICE_KEY_COLUMNS, "datetime"]
    counters = struct("entries", "exits")
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        existing_df.select(*join_keys, counters.alias("old"))
        .join(incoming_df.select(*join_keys, counters.alias("new")), join_keys, "full")
        .withColumns({"counters": coalesce(new, old), "action": action})
        .select(*join_keys, "counters.*", "action")
    )
