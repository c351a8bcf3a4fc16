"""Input table access and default dates for queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.operators.readings import counter_deltas
from footfall.operators.series import ridership_series
from footfall.plans.features import build_features
from footfall.sources.scratch import materialize, create_scratch_dir
from footfall.sources.tables import read_table

REPLAY_YEAR = 2022
RUN_DAY = "2022-05-19"
FIRST_BACKTEST_DAY = "2022-04-21"
LAST_BACKTEST_DAY = "2022-05-04"
EXPERIMENT_CUTOFF = "2022-05-03 23:59:59"

TABLES = {
    "raw_readings": schemas.RECEIVED_READINGS,
    "feed_responses": schemas.FEED_RESPONSES,
    "stored_predictions": schemas.RUN_PREDICTIONS,
    "tracker_records": schemas.RUN_LOG,
    "forecast_runs": schemas.FORECAST_RUNS,
    "param_files": schemas.PARAM_FILES,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in :data:`TABLES`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Dataset:
    """Accessor for the input tables in a data directory and commonly used derived DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table in :data:`TABLES` with its declared schema."""
        return read_table(self.spark, get_table_path(self.folder, name), TABLES[name])

    def deltas(self) -> DataFrame:
        """Compute counter deltas from the raw readings."""
        return counter_deltas(self.table("raw_readings"))

    def series(self) -> DataFrame:
        """Build the ridership series from the raw readings."""
        return ridership_series(self.table("raw_readings"))

    def stored_series(self) -> DataFrame:
        """Materialize the series to avoid recomputing it in queries that read it multiple times."""
        return materialize(self.series(), "series")

    def feature_table(self, mode: str) -> str:
        """Run the feature job on the raw readings and return the path of its scratch output table."""
        target_path = f"{create_scratch_dir(self.spark, 'features')}/{mode}_features"
        build_features(
            self.spark, get_table_path(self.folder, "raw_readings"), target_path, mode
        )
        return target_path
