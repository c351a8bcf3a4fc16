"""Incrementally update the ridership series from readings that may arrive late or out of order.

The job directory contains ``series`` and its revisions, the archive of cleaned ``readings``, and
the device ``calendar`` for each batch.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from footfall.operators.readings import clean_readings, difference
from footfall.operators.revision import (
    Revision,
    build_device_calendar,
    merge_calendars,
    with_reading_date,
)
from footfall.operators.series import sum_by_group_time
from footfall.operators.skew import detect_hot_keys
from footfall.plans.series import series_table
from footfall.schemas import (
    CLEAN_READINGS,
    DATE,
    DEVICE_KEY_COLUMNS,
    DEVICE_KEY,
    LONG,
    RAW_READINGS,
    SERIES,
    build_schema,
)
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.revised import MergeOnReadTable
from footfall.streaming.runner import (
    BatchArchive,
    LandingSource,
    process_available_batches,
)

log = logging.getLogger(__name__)


class LiveSeries:
    """Streaming job that keeps the ridership series up to date as readings arrive.

    Each batch recomputes and writes only the (group, date) pairs it affects, even for late data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        base_table = series_table(spark, f"{folder}/series")
        self._series = MergeOnReadTable(base_table, ["group_key", "reading_date"])
        self._readings = BatchArchive(spark, f"{folder}/readings", CLEAN_READINGS)
        calendar_schema = build_schema(DEVICE_KEY, days=ArrayType(DATE), batch_id=LONG)
        self._calendars = PartitionedTable(
            spark, f"{folder}/calendar", calendar_schema, ["batch_id"]
        )

    def run(self, source: LandingSource, compact: bool = False) -> DataFrame:
        """Process all available readings and return the updated series.

        If ``compact`` is set, merge all revisions into the base table afterwards. Compaction
        rewrites most days, so run it only occasionally.
        """
        process_available_batches(
            source.stream(self._spark, RAW_READINGS), self._folder, self.apply
        )
        if compact:
            self._series.compact()
            self._calendars.merge(
                self._calendars.read().select("batch_id").distinct(),
                lambda existing_df, _: merge_calendars(existing_df).withColumn(
                    "batch_id", lit(0)
                ),
            )
        return self._series.read().select(*SERIES.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the series with one micro-batch of raw readings."""
        new_readings_df = self._readings.add(clean_readings(batch_df), batch_id).rows
        batch_calendar_df = build_device_calendar(new_readings_df).withColumn(
            "batch_id", lit(batch_id)
        )
        write_result = self._calendars.overwrite(batch_calendar_df)
        if batch_id == 0:
            updates_df = with_reading_date(
                sum_by_group_time(
                    difference(
                        new_readings_df,
                        detect_hot_keys(new_readings_df, DEVICE_KEY_COLUMNS),
                    )
                )
            )
            stale_df = updates_df
        else:
            calendar_df = merge_calendars(self._calendars.read())
            revision = Revision.plan(
                self._calendars.read(write_result.partitions), calendar_df
            )
            context_df = self._readings.read(revision.days())
            stale_df = revision.stale
            updates_df = revision.series(
                context_df, detect_hot_keys(context_df, DEVICE_KEY_COLUMNS)
            )
        log.info(
            "batch %d wrote %d rows",
            batch_id,
            self._series.revise(stale_df, updates_df, batch_id),
        )
