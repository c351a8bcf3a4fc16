"""Streaming job that tracks each device's latest counters.

The job directory contains the ``devices`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from footfall.operators.quality import flag_silent, latest_readings
from footfall.operators.readings import clean_readings
from footfall.schemas import (
    DEVICE_KEY_COLUMNS,
    DEVICE_KEY,
    DOUBLE,
    LONG,
    RAW_READINGS,
    TIMESTAMP,
    build_schema,
)
from footfall.session import cached
from footfall.sources.partitioned import PartitionedTable
from footfall.streaming.runner import LandingSource, process_available_batches

DEVICE_STATUS = build_schema(
    DEVICE_KEY, last_seen=TIMESTAMP, entries=DOUBLE, exits=DOUBLE, n_readings=LONG
)
_NUM_SHARDS = 8


def get_device_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Return a hash-sharded table with one row per device. Multiple tasks can write to a shard."""
    return PartitionedTable(spark, path, build_schema(schema, shard=LONG), ["shard"])


def with_shard(df: DataFrame) -> DataFrame:
    """Add the ``shard`` partition column used by :func:`get_device_table`."""
    return df.withColumn("shard", pmod(xxhash64(*DEVICE_KEY_COLUMNS), lit(_NUM_SHARDS)))


class DeviceStatus:
    """Track each device's latest counters as readings arrive.

    Uses a stateful aggregation with one small state entry per device; each batch emits only the
    updated entries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._devices = get_device_table(spark, f"{folder}/devices", DEVICE_STATUS)

    def run(self, readings: LandingSource) -> DataFrame:
        """Process new readings and return every device with a ``silent`` flag."""
        latest_df = latest_readings(
            clean_readings(readings.stream(self._spark, RAW_READINGS))
        )
        process_available_batches(latest_df, self._folder, self.apply, mode="update")
        return flag_silent(self._devices.read().select(*DEVICE_STATUS.names))

    def apply(self, updates_df: DataFrame, _batch_id: int) -> None:
        """Upsert the devices whose state changed in this batch."""
        with cached(with_shard(updates_df)) as sharded_df:
            self._devices.replace_keys(
                sharded_df.select(*DEVICE_KEY_COLUMNS, "shard"), sharded_df
            )
