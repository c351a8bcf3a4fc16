"""Incrementally recompute the part of a series affected by new readings.

A new reading changes its own interval and the next one, which may end days later. The device
calendar (the days on which each device has readings) determines which days are stale for each
group, and which earlier days contain the baseline readings for their first intervals.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
)

from footfall.functions import clock
from footfall.operators.readings import difference, group_key
from footfall.operators.series import sum_by_group_time
from footfall.operators.skew import HotKeyPredicate, salted_join
from footfall.schemas import DEVICE_KEY_COLUMNS
from footfall.sources.scratch import materialize


def with_reading_date(df: DataFrame) -> DataFrame:
    """Add ``reading_date``, the partition column for stored readings and series."""
    return df.withColumn("reading_date", clock.day_of("datetime"))


def build_device_calendar(readings: DataFrame) -> DataFrame:
    """Return one row per device with the ``days`` on which it has readings."""
    return (
        with_reading_date(readings)
        .select(*DEVICE_KEY_COLUMNS, "reading_date")
        .distinct()
        .groupBy(*DEVICE_KEY_COLUMNS)
        .agg(collect_list("reading_date").alias("days"))
    )


def merge_calendars(calendars: DataFrame) -> DataFrame:
    """Merge the rows of several device calendars into one row of distinct ``days`` per device."""
    days = array_distinct(flatten(collect_list("days")))
    return calendars.groupBy(*DEVICE_KEY_COLUMNS).agg(days.alias("days"))


@dataclass(frozen=True)
class Revision:
    """A recomputation plan: the ``stale`` days per group and ``needed`` input days per device."""

    stale: DataFrame
    needed: DataFrame

    @classmethod
    def plan(cls, new_calendar: DataFrame, full_calendar: DataFrame) -> "Revision":
        """Build a plan from the device calendars of new readings and all readings, including new."""
        days, day = col("days"), col("reading_date")
        next_reading_day = array_min(F.filter(days, lambda d: d > day))
        previous_reading_day = array_max(F.filter(days, lambda d: d < day))

        stale_days = materialize(
            new_calendar.select(*DEVICE_KEY_COLUMNS, days.alias("fresh_days"))
            .join(full_calendar, list(DEVICE_KEY_COLUMNS))
            .withColumn("reading_date", explode("fresh_days"))
            .select(
                group_key(), explode(array(day, next_reading_day)).alias("reading_date")
            )
            .dropna()
            .distinct(),
            "stale",
        )
        needed_days = materialize(
            full_calendar.select(*DEVICE_KEY_COLUMNS, days, group_key())
            .join(stale_days, "group_key")
            .filter(array_contains(days, day))
            .select(
                *DEVICE_KEY_COLUMNS,
                explode(array(day, previous_reading_day)).alias("day")
            )
            .groupBy(*DEVICE_KEY_COLUMNS)
            .agg(collect_set("day").alias("days")),
            "needed",
        )
        return cls(stale_days, needed_days)

    def days(self) -> list[dt.date]:
        """Return the dates whose readings :meth:`series` requires."""
        distinct_days = self.needed.select(explode("days").alias("day")).distinct()
        return [row.day for row in distinct_days.collect()]

    def context(self, readings: DataFrame, hot: HotKeyPredicate) -> DataFrame:
        """Filter clean readings covering :meth:`days` to the days needed for each device."""
        joined_df = salted_join(readings, self.needed, DEVICE_KEY_COLUMNS, hot)
        return joined_df.filter(array_contains("days", clock.day_of("datetime"))).drop(
            "days"
        )

    def only_stale(self, series: DataFrame) -> DataFrame:
        """Add ``reading_date`` to a series and filter it to each group's stale days."""
        return with_reading_date(series).join(
            self.stale, self.stale.columns, "left_semi"
        )

    def series(self, readings: DataFrame, hot: HotKeyPredicate) -> DataFrame:
        """Recompute the series for the stale days from clean readings covering :meth:`days`."""
        return self.only_stale(
            sum_by_group_time(difference(self.context(readings, hot), hot))
        )
