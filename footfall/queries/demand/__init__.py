"""Queries for ridership demand: rankings, peak periods and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import demand
from footfall.operators.readings import clean_readings
from footfall.queries.dataset import Dataset
from footfall.sources.scratch import materialize


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all groups by total ridership."""
    totals_df = demand.group_totals(Dataset(spark, data_dir).series())
    return demand.rank_groups(materialize(totals_df, "totals"))


def top_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full series for the six busiest groups."""
    return demand.top_group_series(Dataset(spark, data_dir).stored_series())


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's typical ridership by day of week and hour."""
    return demand.weekly_demand_profile(Dataset(spark, data_dir).series())


def ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each division's daily ridership with the previous week and its seven-day mean."""
    dataset = Dataset(spark, data_dir)
    readings_df = clean_readings(dataset.table("raw_readings"), keep=["division"])
    return demand.ridership_trend(dataset.deltas(), demand.group_divisions(readings_df))


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries and exits by station and day."""
    return demand.station_daily_flows(Dataset(spark, data_dir).deltas())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's latest week with the previous week and flag level shifts in demand."""
    return demand.level_shifts(Dataset(spark, data_dir).stored_series())


def peak_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's peak forecast interval per upcoming day, flagging unusually high peaks."""
    dataset = Dataset(spark, data_dir)
    peaks_df = materialize(demand.daily_peaks(dataset.series()), "peaks")
    return demand.peak_outlook(peaks_df, dataset.table("stored_predictions"))


def station_congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast ridership and load per gate by station and upcoming period, for staffing."""
    dataset = Dataset(spark, data_dir)
    readings_df = clean_readings(dataset.table("raw_readings"))
    return demand.station_congestion(
        readings_df, dataset.series(), dataset.table("stored_predictions")
    )
