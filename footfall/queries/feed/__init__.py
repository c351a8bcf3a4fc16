"""Queries for the JSON feed and its ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DateLike
from footfall.operators import schedule
from footfall.plans import backfill, readings
from footfall.queries.dataset import REPLAY_YEAR, RUN_DAY, Dataset, get_table_path
from footfall.schemas import FEED_RECORD, PAGE_KEY_COLUMNS, RAW_READINGS
from footfall.session import create_empty_df
from footfall.sources.scratch import create_scratch_dir
from footfall.sources.tables import read_table


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feed days and return a per-day load summary."""
    responses_path = get_table_path(data_dir, "feed_responses")
    return backfill.backfill_feed(
        spark, responses_path, create_scratch_dir(spark, "backfill")
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean readings, upsert the feed and return every row with its merge action."""
    path = f"{create_scratch_dir(spark, 'upsert')}/readings"
    readings.store_readings(spark, get_table_path(data_dir, "raw_readings"), path)
    return readings.merge_feed(spark, get_table_path(data_dir, "feed_responses"), path)


def replay_windows(
    spark: SparkSession, data_dir: str, year: int = REPLAY_YEAR
) -> DataFrame:
    """Return each run's replay date and 14-day lookback window, with the days missing readings."""
    dataset = Dataset(spark, data_dir)
    windows_df = schedule.build_run_windows(dataset.table("forecast_runs"), year)
    return schedule.window_coverage(windows_df, dataset.table("raw_readings"))
