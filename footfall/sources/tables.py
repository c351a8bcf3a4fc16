"""Table-level reads and writes. A table is either a Parquet path or a database table."""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from footfall.functions import clock
from footfall.functions.clock import DateLike
from footfall.schemas import PREDICTIONS
from footfall.sources.database import DatabaseTable

Table = str | DatabaseTable


def get_sibling_table(table: Table, suffix: str) -> Table:
    """Return a table in the same location as ``table``, with ``_suffix`` appended to its name."""
    if isinstance(table, DatabaseTable):
        return dataclasses.replace(table, name=f"{table.name}_{suffix}")
    return f"{table.rstrip('/')}_{suffix}"


def read_table(spark: SparkSession, table: Table, schema: StructType) -> DataFrame:
    """Read a table using the columns, types and column order of ``schema``."""
    if isinstance(table, DatabaseTable):
        return table.read(spark, schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def replace_table(df: DataFrame, table: Table, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a table with ``df`` and return the number of rows written."""
    if isinstance(table, DatabaseTable):
        return table.replace(df)
    return _write_parquet(df, table, "overwrite", partition_by)


def append_table(df: DataFrame, table: Table, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to a table and return the number of rows written."""
    if isinstance(table, DatabaseTable):
        return table.append(df)
    return _write_parquet(df, table, "append", partition_by)


def append_predictions(predictions_df: DataFrame, table: Table) -> int:
    """Append the three prediction columns. Parquet output is partitioned by forecast date."""
    output_df = predictions_df.select(*PREDICTIONS.names)
    if isinstance(table, DatabaseTable):
        return append_table(output_df, table)
    dated_df = output_df.withColumn("forecast_date", clock.day_of("datetime"))
    return append_table(dated_df, table, ["forecast_date"])


def read_predictions_for_day(
    spark: SparkSession, table: Table, day: DateLike
) -> DataFrame:
    """Read one calendar day of predictions without a full table scan."""
    if isinstance(table, DatabaseTable):
        return table.read(spark, PREDICTIONS, day)
    df = spark.read.schema(PREDICTIONS).parquet(table)
    if "forecast_date" in df.columns:
        df = df.filter(col("forecast_date") == clock.as_day(day))
    return df.filter(clock.within_days(col("datetime"), day, day)).select(
        *PREDICTIONS.names
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Count rows during a write without an extra job; call the returned getter after the write.

    This must be the last step before the write. Upstream of a shuffle, stage retries double-count
    rows, and adaptive query execution drops the observation when it eliminates an empty stage.
    """
    observation = Observation()
    return df.observe(observation, count("*").alias("n")), lambda: observation.get["n"]


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by ``partition_by`` to avoid small files and split large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _write_parquet(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> int:
    df, get_row_count = observe_row_count(repartition_for_write(df, partition_by))
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, list(partition_by)
    )
    return get_row_count()
