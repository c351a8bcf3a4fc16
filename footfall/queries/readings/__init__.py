"""Queries that transform raw readings into the ridership series and check the quality of both."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits, readings, series
from footfall.plans import readings as reading_jobs
from footfall.plans import series as series_jobs
from footfall.queries.dataset import Dataset, get_table_path
from footfall.schemas import DEVICE_KEY_COLUMNS
from footfall.sources.scratch import create_scratch_dir
from footfall.sources.tables import read_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings that have a device key, a timestamp and both counters."""
    return readings.clean_readings(Dataset(spark, data_dir).table("raw_readings"))


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings rejected by cleaning and return each with its rejection reason."""
    quarantine_path = f"{create_scratch_dir(spark, 'quarantine')}/quarantine"
    reading_jobs.quarantine_readings(
        spark, get_table_path(data_dir, "raw_readings"), quarantine_path
    )
    quarantined_df = read_table(
        spark, quarantine_path, reading_jobs.QUARANTINED_READINGS_SCHEMA
    )
    return quarantined_df.drop("line_name", "division", "description")


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter deltas per device and interval, flagging resets and spikes."""
    deltas_df = Dataset(spark, data_dir).deltas()
    return deltas_df.select(
        *DEVICE_KEY_COLUMNS,
        "position",
        "datetime",
        "entries_diff",
        "exits_diff",
        "ridership",
        "status",
    )


def ridership_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by group and reading timestamp."""
    return Dataset(spark, data_dir).series()


def regular_grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each group's ridership to a common four-hour grid."""
    return series.regular_grid_series(Dataset(spark, data_dir).deltas())


def refresh_series(
    spark: SparkSession, data_dir: str, cut: str = "2022-05-02"
) -> DataFrame:
    """Store the series as of ``cut``, refresh it with later arrivals and return the changes."""
    source_path = get_table_path(data_dir, "raw_readings")
    series_path = f"{create_scratch_dir(spark, 'refresh')}/series"
    series_jobs.store_series(spark, source_path, series_path, received_before=cut)
    return series_jobs.refresh_series(spark, source_path, series_path, since=cut)


def series_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of the series, with each value's validity date range."""
    history = series_jobs.SeriesHistory(
        spark, f"{create_scratch_dir(spark, 'history')}/series"
    )
    return history.run(get_table_path(data_dir, "raw_readings"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from raw readings to the training and inference sets."""
    return audits.stage_row_counts(Dataset(spark, data_dir).table("raw_readings"))
