"""Streaming job that counts the devices reporting in each period.

The job directory contains ``coverage`` (partitioned by day), its revision log, and the ``reports``
archive.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions import clock
from footfall.functions.clock import SECONDS_PER_DAY, HISTORY_DAYS
from footfall.operators.quality import reporting_coverage
from footfall.operators.readings import clean_readings, group_key
from footfall.operators.skew import (
    detect_hot_keys_per_key_set,
    estimate_sort_tasks,
    salted_join,
)
from footfall.schemas import (
    BOOLEAN,
    DATE,
    DEVICE_KEY_COLUMNS,
    DEVICE_KEY,
    LONG,
    RECEIVED_READINGS,
    TEXT,
    TIMESTAMP,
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

COVERAGE = build_schema(
    group_key=TEXT, period_start=TIMESTAMP, n_devices=LONG, n_readings=LONG
)
_PERIOD_KEY_COLUMNS = ["group_key", "period_start", "day"]
_DEVICE_REPORTS = build_schema(DEVICE_KEY, datetime=TIMESTAMP, too_late=BOOLEAN)


class ReportingCoverage:
    """Count reporting devices per period, excluding readings that exceed the allowed lateness.

    The threshold matches the lookback window of the daily runs and is checked per row against
    ``received_at``. A watermark would make the result depend on batch boundaries, and a single
    far-future timestamp would cause all subsequent readings to be dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_days: int = HISTORY_DAYS
    ):
        self._spark = spark
        self._folder = folder
        self._max_delay = max_delay_days * SECONDS_PER_DAY
        table_schema = build_schema(COVERAGE, day=DATE)
        base_table = PartitionedTable(
            spark, f"{folder}/coverage", table_schema, ["day"]
        )
        self._coverage = MergeOnReadTable(base_table, _PERIOD_KEY_COLUMNS)
        self._reports = BatchArchive(spark, f"{folder}/reports", _DEVICE_REPORTS)

    def run(self, readings: LandingSource, compact: bool = False) -> DataFrame:
        """Process new readings, optionally compact the table, and return the counts per period."""
        process_available_batches(
            readings.stream(self._spark, RECEIVED_READINGS), self._folder, self.apply
        )
        if compact:
            self._coverage.compact()
        return self._coverage.read().select(*COVERAGE.names)

    def n_too_late(self) -> int:
        """Return the number of valid readings excluded so far for arriving too late."""
        return self._reports.read().filter("too_late").count()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute coverage for the groups and periods affected by a batch of raw readings."""
        deadline = clock.add_seconds(col("datetime"), self._max_delay)
        readings_df = clean_readings(batch_df, keep=["received_at"])
        archived_batch = self._reports.add(
            readings_df.withColumn("too_late", col("received_at") > deadline), batch_id
        )
        n_late = archived_batch.rows.filter("too_late").count()
        log.info(
            "batch %d: %d of %d readings came too late",
            batch_id,
            n_late,
            archived_batch.n_rows,
        )

        affected_keys_df = (
            _assign_periods(archived_batch.rows).select(*_PERIOD_KEY_COLUMNS).distinct()
        )
        reports_df = _assign_periods(self._reports.read(archived_batch.days))
        hot_devices, hot_periods = detect_hot_keys_per_key_set(
            reports_df, DEVICE_KEY_COLUMNS, _PERIOD_KEY_COLUMNS
        )
        n_tasks = estimate_sort_tasks(reports_df)
        if batch_id > 0:
            reports_df = salted_join(
                reports_df, affected_keys_df, _PERIOD_KEY_COLUMNS, hot_periods
            )
        coverage_df = reporting_coverage(reports_df, hot_devices, n_tasks)
        updates_df = coverage_df.withColumn("day", clock.day_of("period_start"))
        self._coverage.revise(affected_keys_df, updates_df, batch_id)


def _assign_periods(reports_df: DataFrame) -> DataFrame:
    """Filter out reports flagged ``too_late`` and add the coverage table's key columns."""
    return reports_df.filter(~col("too_late")).select(
        "*",
        group_key(),
        clock.period_start(col("datetime")).alias("period_start"),
        clock.day_of("datetime").alias("day"),
    )
