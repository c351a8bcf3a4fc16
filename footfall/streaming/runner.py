"""Shared utilities for streaming jobs.

Each job processes the Parquet files added since its last run in micro-batches and then exits, so it
can run on any schedule. After an interruption, Spark replays the unfinished batch with the same ID.
All batch handlers are idempotent, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.functions import clock
from footfall.schemas import DATE, LONG, build_schema
from footfall.sources import files, scratch
from footfall.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class LandingSource:
    """A landing directory of Parquet files, or a single Parquet file."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a streaming DataFrame with an explicit schema."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The file source only accepts directories and globs, so match the single file with a glob.
        parent_dir, sep, filename = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{sep}{{{filename}}}")


def process_available_batches(
    stream_df: DataFrame,
    job_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` for each batch since the checkpoint in ``job_dir``."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            batch_fn(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@dataclass(frozen=True)
class ArchivedBatch:
    """The rows, row count and date partitions of an archived batch."""

    rows: DataFrame
    n_rows: int
    days: list[str]


class BatchArchive:
    """An archive of all streamed rows, partitioned by event date (from ``datetime``) and batch ID.

    These jobs accept arbitrarily late data, so history cannot expire like watermarked state. Storing
    it on disk uses no executor memory, and each batch reads back only the dates it affects.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        table_schema = build_schema(schema, day=DATE, batch_id=LONG)
        self._table = PartitionedTable(spark, path, table_schema, ["day", "batch_id"])
        self._columns = schema.names

    def add(self, batch_df: DataFrame, batch_id: int) -> ArchivedBatch:
        """Archive a batch, overwriting any output from a previous attempt at the same batch."""
        output_df = batch_df.withColumns(
            {"day": clock.day_of("datetime"), "batch_id": lit(batch_id)}
        )
        result = self._table.overwrite(output_df)
        archived_df = self._table.read(result.partitions).select(*self._columns)
        return ArchivedBatch(
            archived_df, result.n_rows, [day for day, _ in result.partitions]
        )

    def read(self, days: Iterable[object] | None = None) -> DataFrame:
        """Read rows from all batches, optionally restricted to the given days."""
        partitions = None if days is None else map(self._table.partition, days)
        return self._table.read(partitions).select(*self._columns)
