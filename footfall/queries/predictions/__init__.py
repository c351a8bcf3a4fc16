"""Queries that maintain and publish the predictions table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DateLike
from footfall.queries.dataset import LAST_BACKTEST_DAY, RUN_DAY, get_table_path
from footfall.sources.database import new_scratch_table
from footfall.sources.scratch import create_scratch_dir
from footfall.sources.tables import read_predictions_for_day


def scan_predictions_day(
    spark: SparkSession, data_dir: str, day: DateLike = RUN_DAY
) -> DataFrame:
    """Read the stored predictions for one calendar day, using the same reader as monitoring."""
    return read_predictions_for_day(
        spark, get_table_path(data_dir, "stored_predictions"), day
    )
