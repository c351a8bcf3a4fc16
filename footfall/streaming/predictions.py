"""Streaming job that deduplicates predictions across forecast runs.

The job directory contains ``predictions``, partitioned by forecast date.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.predictions import latest_predictions, with_forecast_date
from footfall.schemas import DATE, RUN_PREDICTIONS, SERIES_KEY_COLUMNS, build_schema
from footfall.sources.partitioned import PartitionedTable
from footfall.streaming.runner import LandingSource, process_available_batches


class LatestPredictions:
    """Maintain the latest prediction per group and timestamp.

    Keeps the highest run ID, breaking ties by highest predicted value, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        table_schema = build_schema(RUN_PREDICTIONS, forecast_date=DATE)
        self._table = PartitionedTable(
            spark, f"{folder}/predictions", table_schema, ["forecast_date"]
        )

    def run(self, predictions: LandingSource) -> DataFrame:
        """Process new predictions and return the latest per group and timestamp."""
        process_available_batches(
            predictions.stream(self._spark, RUN_PREDICTIONS), self._folder, self.apply
        )
        return self._table.read().select(
            *SERIES_KEY_COLUMNS, "predicted_ridership", "run_id"
        )

    def apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert one batch, rewriting only the affected forecast date partitions."""
        self._table.merge(
            with_forecast_date(batch_df.dropna(subset=list(SERIES_KEY_COLUMNS))),
            _merge_latest_predictions,
        )


def _merge_latest_predictions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    return with_forecast_date(latest_predictions(stored.unionByName(landed)))
