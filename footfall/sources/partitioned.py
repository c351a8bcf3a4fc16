"""Plain Parquet tables with partition-level overwrite and merge."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, count, struct
from pyspark.sql.types import StructType

from footfall.session import cached, create_empty_df
from footfall.sources import files
from footfall.sources.tables import repartition_for_write, read_table, replace_table

# Partition column values, formatted as they appear in directory names.
Partition = tuple[str, ...]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions they were written to."""

    n_rows: int
    partitions: list[Partition]


@dataclass(frozen=True)
class PartitionedTable:
    """A standard Parquet table partitioned by non-null date or integer columns.

    Concurrent merges are not supported. Writes rebalance by the partition columns first; disable
    ``rebalance`` to avoid the shuffle when the input is already partitioned that way.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    rebalance: bool = True

    @staticmethod
    def partition(*values: object) -> Partition:
        """Build a partition spec. A partial spec covers all of its subpartitions."""
        return tuple(map(str, values))

    def is_in(self, partitions: Sequence[Partition]) -> Column:
        """Return a predicate matching rows in any of the given partitions."""
        return concat_ws("/", *self.partition_by).isin(
            ["/".join(p) for p in partitions]
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Missing partitions are treated as empty."""
        paths = (
            [self.path] if partitions is None else [self._folder(p) for p in partitions]
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def overwrite(
        self, df: DataFrame, partitions: Iterable[Partition] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        The write is idempotent and leaves the rest of the table untouched.
        """
        self.recover()
        return self._publish(df, partitions)

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> WriteResult:
        """Rewrite the partitions present in ``updates_df`` as ``merge_fn(existing_df, updates_df)``.

        Replacing directories is not atomic, so the new partitions go to a write-ahead journal first.
        The next write completes an interrupted merge from the journal, so no data is lost. The
        merge is idempotent if ``merge_fn`` is.
        """
        if not files.exists(self.spark, self.path):
            return self.overwrite(merge_fn(self.read(), updates_df))
        self.recover()
        with cached(updates_df):
            partition_values = updates_df.agg(self._partition_values()).first()[0]
            affected_partitions = [
                self.partition(*values) for values in partition_values
            ]
            merged_df = merge_fn(self.read(affected_partitions), updates_df).select(
                *self.schema.names
            )
            replace_table(merged_df, self._journal("rows"))
        files.write_json(self.spark, self._journal("pending.json"), affected_partitions)
        return self.recover()

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> WriteResult:
        """Delete rows that match ``keys_df`` on all of its columns, then insert ``updates_df``.

        ``keys_df`` must include the partition columns and every key in ``updates_df``. Keys with no
        replacement rows are deleted.
        """

        def delete_and_insert(
            existing_df: DataFrame, delete_keys_df: DataFrame
        ) -> DataFrame:
            unchanged_df = existing_df.join(
                delete_keys_df, delete_keys_df.columns, "left_anti"
            )
            return unchanged_df.unionByName(updates_df.select(*self.schema.names))

        return self.merge(keys_df, delete_and_insert)

    def recover(self) -> WriteResult:
        """Complete any pending merge by replaying the journal."""
        pending_partitions = files.read_json(self.spark, self._journal("pending.json"))
        if not pending_partitions:
            return WriteResult(0, [])
        journal_df = read_table(self.spark, self._journal("rows"), self.schema)
        result = self._publish(journal_df, map(tuple, pending_partitions))
        files.write_json(self.spark, self._journal("pending.json"), [])
        return result

    def _publish(self, df: DataFrame, partitions: Iterable[Partition]) -> WriteResult:
        observation = Observation()
        df = df.select(*self.schema.names)
        observed_df = (
            repartition_for_write(df, self.partition_by) if self.rebalance else df
        ).observe(
            observation,
            count("*").alias("n_rows"),
            self._partition_values().alias("values"),
        )
        writer = observed_df.write.partitionBy(*self.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )

        metrics = observation.get
        written_partitions = sorted(
            self.partition(*values) for values in metrics["values"]
        )
        for partition in set(partitions).difference(written_partitions):
            self._empty(partition)
        return WriteResult(metrics["n_rows"], written_partitions)

    def _partition_values(self) -> Column:
        return collect_set(struct(*self.partition_by))

    def _empty(self, partition: Partition) -> None:
        if files.exists(self.spark, self._folder(partition)):
            empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
            replace_table(empty_df, self._folder(partition))

    def _folder(self, partition: Partition) -> str:
        segments = [
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        ]
        return "/".join([self.path, *segments])

    def _journal(self, name: str) -> str:
        # Table readers skip directories whose names start with an underscore.
        return f"{self.path}/_journal/{name}"
