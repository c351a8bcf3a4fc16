"""Streaming job that maintains daily forecast error metrics per group.

The job directory contains ``metrics`` (partitioned by day), its revision log, and the ``arrivals``
archive.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import monitoring
from footfall.operators.readings import clean_readings, difference
from footfall.operators.series import build_same_day_actuals
from footfall.operators.skew import detect_hot_keys_per_key_set, salted_join
from footfall.schemas import (
    CLEAN_READINGS,
    DEVICE_KEY_COLUMNS,
    GROUP_METRICS,
    PREDICTIONS,
    RAW_READINGS,
    SERIES_KEY_COLUMNS,
    build_schema,
)
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.revised import MergeOnReadTable
from footfall.streaming.runner import (
    BatchArchive,
    LandingSource,
    process_available_batches,
)

_GROUP_DAY_KEY_COLUMNS = ["monitoring_date", "group_key"]
# Combined schema for readings and predictions. A row is a reading if and only if ``scp`` is set.
_INPUT_EVENTS = build_schema(CLEAN_READINGS, PREDICTIONS)


class LiveMonitoring:
    """Update each group's daily error metrics as readings and predictions arrive.

    Either input may arrive first: any new row triggers recomputation for its group and day.
    A stream-stream join cannot do this, since a late reading changes actuals already emitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._arrivals = BatchArchive(spark, f"{folder}/arrivals", _INPUT_EVENTS)
        base_table = PartitionedTable(
            spark, f"{folder}/metrics", GROUP_METRICS, ["monitoring_date"]
        )
        self._metrics = MergeOnReadTable(base_table, _GROUP_DAY_KEY_COLUMNS)

    def run(
        self, readings: LandingSource, predictions: LandingSource, compact: bool = False
    ) -> DataFrame:
        """Process new data from both sources, optionally compact the table, and return metrics."""
        # Read both sources in one query with one checkpoint, so the tables have a single writer.
        combined_df = clean_readings(
            readings.stream(self._spark, RAW_READINGS)
        ).unionByName(
            predictions.stream(self._spark, PREDICTIONS).dropna(
                subset=list(SERIES_KEY_COLUMNS)
            ),
            allowMissingColumns=True,
        )
        process_available_batches(combined_df, self._folder, self.apply)
        if compact:
            self._metrics.compact()
        return self._metrics.read().select(
            *_GROUP_DAY_KEY_COLUMNS, "n_obs", "mae", "rmse", "ridership_mean"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute metrics for the groups and days affected by a batch."""
        archived_batch = self._arrivals.add(batch_df, batch_id)
        affected_keys_df = archived_batch.rows.select(
            monitoring.monitoring_date(), "group_key"
        ).distinct()
        events_df = self._arrivals.read(archived_batch.days)

        readings_df = events_df.filter("scp IS NOT NULL").select(
            "*", monitoring.monitoring_date()
        )
        hot_devices, hot_group_days = detect_hot_keys_per_key_set(
            readings_df, DEVICE_KEY_COLUMNS, _GROUP_DAY_KEY_COLUMNS
        )
        if batch_id > 0:
            readings_df = salted_join(
                readings_df, affected_keys_df, _GROUP_DAY_KEY_COLUMNS, hot_group_days
            )
        predictions_df = events_df.filter("scp IS NULL").select(*PREDICTIONS.names)
        actuals_df = build_same_day_actuals(difference(readings_df, hot_devices))
        error_totals_df = monitoring.error_totals(
            monitoring.join_actuals(predictions_df, actuals_df)
        )
        self._metrics.revise(
            affected_keys_df, monitoring.group_metrics(error_totals_df), batch_id
        )
