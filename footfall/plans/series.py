"""Jobs that store the ridership series and incrementally refresh it with late-arriving readings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, max_by

from footfall.functions import clock
from footfall.functions.clock import DateLike, TimestampLike
from footfall.operators.readings import clean_readings
from footfall.operators.revision import (
    Revision,
    build_device_calendar,
    with_reading_date,
)
from footfall.operators.series import ridership_series, diff_series
from footfall.operators.skew import detect_hot_keys, estimate_sort_tasks
from footfall.operators.versions import compute_changes_by_landing_day
from footfall.schemas import (
    DATE,
    DEVICE_KEY_COLUMNS,
    RECEIVED_READINGS,
    SERIES,
    SERIES_KEY_COLUMNS,
    build_schema,
)
from footfall.session import cached
from footfall.sources import files
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import materialize
from footfall.sources.tables import Table, read_table

log = logging.getLogger(__name__)


def series_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the ridership series table, partitioned by reading date."""
    return PartitionedTable(
        spark, path, build_schema(SERIES, reading_date=DATE), ["reading_date"]
    )


def store_series(
    spark: SparkSession,
    source: Table,
    path: str,
    received_before: TimestampLike | None = None,
) -> int:
    """Build the series from raw readings, write it and return the row count.

    If ``received_before`` is set, only readings received before that time are included.
    """
    raw_df = read_table(spark, source, RECEIVED_READINGS)
    if received_before is not None:
        raw_df = raw_df.filter(
            col("received_at") < clock.timestamp_ntz_literal(received_before)
        )
    n_rows = (
        series_table(spark, path)
        .overwrite(with_reading_date(ridership_series(raw_df)))
        .n_rows
    )
    log.info("stored %d series rows in %s", n_rows, path)
    return n_rows


def refresh_series(
    spark: SparkSession, source: Table, path: str, since: TimestampLike
) -> DataFrame:
    """Update the stored series with readings received at or after ``since`` and return the changes.

    Recomputes only the (group, day) pairs that those readings can affect, and rewrites only the
    partitions that changed. The job is idempotent: a second run finds no changes.
    """
    raw_df = read_table(spark, source, RECEIVED_READINGS)
    revision = _plan_revision(
        raw_df, col("received_at") >= clock.timestamp_ntz_literal(since)
    )
    table = series_table(spark, path)
    table.recover()

    revised_df = revision.series(
        clean_readings(raw_df), detect_hot_keys(raw_df, DEVICE_KEY_COLUMNS)
    )
    changes_df = materialize(
        diff_series(revision.only_stale(table.read()), revised_df), "changes"
    )
    apply_changes(table, changes_df)
    return changes_df


def apply_changes(table: PartitionedTable, changes_df: DataFrame) -> None:
    """Merge inserts, updates and deletes into a stored series. The merge is idempotent."""
    dated_changes_df = with_reading_date(changes_df)
    upserts_df = dated_changes_df.filter(col("change") != "delete")
    write_result = table.replace_keys(
        dated_changes_df.select(*SERIES_KEY_COLUMNS, "reading_date"),
        upserts_df.withColumnRenamed("new_ridership", "ridership_4h"),
    )
    log.info("rewrote %d days of %s", len(write_result.partitions), table.path)


class SeriesHistory:
    """Version history of the series, for point-in-time reads that reproduce the input of past runs.

    The table stores one row per change, partitioned by the landing day that caused it. Old versions
    are never removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, build_schema(SERIES, valid_from=DATE), ["valid_from"]
        )
        self._spark = spark
        self._progress = f"{path}/_recorded.json"

    def run(self, source: Table, last_day: DateLike | None = None) -> DataFrame:
        """Record changes for new landing days, through ``last_day`` if set, and return all versions.

        The last recorded day is reprocessed in case more of its data has arrived since.
        """
        raw_df = read_table(self._spark, source, RECEIVED_READINGS)
        landing_day = clock.day_of("received_at")
        if last_day is not None:
            raw_df = raw_df.filter(landing_day <= clock.as_day(last_day))
        last_recorded_day = files.read_json(self._spark, self._progress)
        is_new = (
            landing_day >= clock.as_day(last_recorded_day)
            if last_recorded_day
            else landing_day.isNotNull()
        )
        pending_days = sorted(
            day
            for (day,) in raw_df.filter(is_new).select(landing_day).distinct().collect()
        )
        if not pending_days:
            return self.versions()

        readings_df = clean_readings(raw_df, keep=["received_at"])
        hot_keys = detect_hot_keys(raw_df, DEVICE_KEY_COLUMNS)
        if last_recorded_day:
            revision = _plan_revision(raw_df, is_new)
            context_df = revision.context(readings_df, hot_keys)
            changes_df = revision.only_stale(
                compute_changes_by_landing_day(context_df, pending_days, hot_keys)
            )
        else:
            changes_df = compute_changes_by_landing_day(
                readings_df, pending_days, hot_keys, estimate_sort_tasks(raw_df)
            )
        self._table.overwrite(changes_df, map(self._table.partition, pending_days))
        files.write_json(self._spark, self._progress, str(pending_days[-1]))
        return self.versions()

    def versions(self) -> DataFrame:
        """Return each version with its ``valid_from`` (inclusive) and ``valid_to`` (exclusive)."""
        valid_to = lead("valid_from").over(
            Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("valid_from")
        )
        versions_df = self._table.read().select(
            *SERIES_KEY_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            "ridership_4h",
        )
        return versions_df.dropna(subset="ridership_4h")

    def as_of(self, day: DateLike) -> DataFrame:
        """Return the series based on the readings received by the end of ``day``."""
        history_df = self._table.read().filter(col("valid_from") <= clock.as_day(day))
        latest_value = max_by("ridership_4h", "valid_from").alias("ridership_4h")
        return (
            history_df.groupBy(*SERIES_KEY_COLUMNS)
            .agg(latest_value)
            .dropna(subset="ridership_4h")
        )


def _plan_revision(raw_df: DataFrame, is_new: Column) -> Revision:
    with cached(build_device_calendar(clean_readings(raw_df))) as calendar_df:
        return Revision.plan(
            build_device_calendar(clean_readings(raw_df.filter(is_new))), calendar_df
        )
