"""Queries for past experiments: the run log and the best-parameter files."""

from pyspark.sql import DataFrame, SparkSession
from footfall.operators.monitoring import forecast_errors
from footfall.queries.dataset import Dataset
