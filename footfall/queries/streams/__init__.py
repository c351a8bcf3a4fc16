"""Queries that run streaming jobs over the input tables and return each job's output table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.queries.dataset import get_table_path
from footfall.sources.scratch import create_scratch_dir
from footfall.streaming.coverage import ReportingCoverage
from footfall.streaming.devices import DeviceStatus
from footfall.streaming.feed import FeedIngest
from footfall.streaming.monitoring import LiveMonitoring
from footfall.streaming.predictions import LatestPredictions
from footfall.streaming.runner import LandingSource
from footfall.streaming.series import LiveSeries


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses into the raw readings table."""
    return FeedIngest(spark, create_scratch_dir(spark, "feed")).run(
        _get_landing_source(data_dir, "feed_responses")
    )


def stream_ridership_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extend and correct the ridership series as readings arrive."""
    return LiveSeries(spark, create_scratch_dir(spark, "series")).run(
        _get_landing_source(data_dir, "raw_readings")
    )


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each device's latest counters and flag devices that have stopped reporting."""
    return DeviceStatus(spark, create_scratch_dir(spark, "status")).run(
        _get_landing_source(data_dir, "raw_readings")
    )


def stream_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting devices per group and four-hour window as readings arrive."""
    job = ReportingCoverage(spark, create_scratch_dir(spark, "coverage"))
    return job.run(_get_landing_source(data_dir, "raw_readings"))


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest prediction per group and timestamp as runs append new forecasts."""
    job = LatestPredictions(spark, create_scratch_dir(spark, "predictions"))
    return job.run(_get_landing_source(data_dir, "stored_predictions"))


def stream_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's daily forecast error from the prediction and reading streams."""
    job = LiveMonitoring(spark, create_scratch_dir(spark, "monitoring"))
    return job.run(
        _get_landing_source(data_dir, "raw_readings"),
        _get_landing_source(data_dir, "stored_predictions"),
    )


def _get_landing_source(data_dir: str, table_name: str) -> LandingSource:
    return LandingSource(get_table_path(data_dir, table_name))
