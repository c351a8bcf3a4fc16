"""Merge-on-read tables for small streaming updates spread across many date partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.schemas import BOOLEAN, LONG, build_schema
from footfall.sources import files
from footfall.sources.partitioned import Partition, PartitionedTable


class MergeOnReadTable:
    """A ``base`` table plus a log of revisions from later batches.

    Late data affects nearly every date partition, so copy-on-write would rewrite the full history.
    Instead, each batch appends rows only for the keys it changed, reads take the latest revision
    per key, and :meth:`compact` merges revisions into the base on demand. ``key`` must include the
    base table's partition columns. Concurrent writers are not supported.
    """

    def __init__(self, base: PartitionedTable, key: Sequence[str]):
        self._base, self._key = base, list(key)
        # Each revised key gets a marker row, which acts as a tombstone if the key has no new rows.
        schema = build_schema(base.schema, is_marker=BOOLEAN, batch_id=LONG)
        self._revisions = PartitionedTable(
            base.spark, f"{base.path}_revisions", schema, ["batch_id"]
        )
        self._progress = f"{self._revisions.path}/_compacted.json"

    def revise(self, keys_df: DataFrame, updates_df: DataFrame, batch_id: int) -> int:
        """Replace rows matching ``keys_df`` with ``updates_df``; return the number of rows written.

        ``keys_df`` must include every key in ``updates_df``. The write is idempotent per batch.
        The first batch is written directly to the base table.
        """
        if batch_id == 0:
            return self._base.overwrite(updates_df).n_rows
        markers_df = keys_df.withColumn("is_marker", lit(True))
        revision_df = updates_df.withColumn("is_marker", lit(False)).unionByName(
            markers_df, True
        )
        return self._revisions.overwrite(
            revision_df.withColumn("batch_id", lit(batch_id))
        ).n_rows

    def read(self) -> DataFrame:
        """Read the base table with pending revisions applied."""
        if not (pending := self._pending()):
            return self._base.read()
        keys_df, updates_df = self._newest(pending)
        return updates_df.unionByName(
            self._base.read().join(keys_df, self._key, "left_anti")
        )

    def compact(self) -> None:
        """Merge all pending revisions into the base table. The revision log is retained."""
        if pending := self._pending():
            self._base.replace_keys(*self._newest(pending))
            files.write_json(
                self._base.spark, self._progress, max(int(id_) for (id_,) in pending)
            )

    def _pending(self) -> list[Partition]:
        last_compacted_id = files.read_json(self._base.spark, self._progress) or 0
        names = files.list_dir(self._base.spark, self._revisions.path)
        batch_ids = [
            name.removeprefix("batch_id=")
            for name in names
            if name.startswith("batch_id=")
        ]
        return [(id_,) for id_ in batch_ids if int(id_) > last_compacted_id]

    def _newest(self, batches: Sequence[Partition]) -> tuple[DataFrame, DataFrame]:
        """Return the keys revised in ``batches`` and the rows of each key's latest revision."""
        revisions_df = self._revisions.read(batches)
        latest_df = revisions_df.groupBy(*self._key).agg(
            F.max("batch_id").alias("batch_id")
        )
        updates_df = revisions_df.filter(~col("is_marker")).join(
            latest_df, latest_df.columns, "left_semi"
        )
        return latest_df.drop("batch_id"), updates_df.select(*self._base.schema.names)
