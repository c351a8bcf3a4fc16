"""Jobs that quarantine invalid readings and maintain the deduplicated readings table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.operators import feed
from footfall.operators.readings import (
    clean_readings,
    merge_readings,
    deduplicate_readings,
    get_rejected_readings,
)
from footfall.operators.revision import with_reading_date
from footfall.schemas import (
    CLEAN_READINGS,
    DATE,
    FEED_RESPONSES,
    RAW_READINGS,
    RECEIVED_READINGS,
    TEXT,
    build_schema,
)
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.tables import Table, read_table, replace_table

log = logging.getLogger(__name__)

QUARANTINED_READINGS_SCHEMA = build_schema(RECEIVED_READINGS, reason=TEXT)
# ``action`` records how the latest merge into the row's date partition affected the row.
MERGED_READINGS_SCHEMA = build_schema(CLEAN_READINGS, action=TEXT)


def quarantine_readings(spark: SparkSession, source: Table, quarantine: Table) -> int:
    """Overwrite the quarantine table with the rows rejected by cleaning and return the row count."""
    rejected_df = get_rejected_readings(read_table(spark, source, RECEIVED_READINGS))
    n_rows = replace_table(rejected_df, quarantine)
    log.info("set aside %d readings in %s", n_rows, quarantine)
    return n_rows


def readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the clean readings table: one row per device and timestamp, partitioned by date."""
    schema = build_schema(MERGED_READINGS_SCHEMA, reading_date=DATE)
    return PartitionedTable(spark, path, schema, ["reading_date"])


def store_readings(spark: SparkSession, source: Table, path: str) -> int:
    """Clean and deduplicate raw readings, overwrite their partitions and return the row count."""
    readings_df = deduplicate_readings(
        clean_readings(read_table(spark, source, RAW_READINGS))
    )
    output_df = with_reading_date(readings_df).withColumn("action", lit("unchanged"))
    n_rows = readings_table(spark, path).overwrite(output_df).n_rows
    log.info("stored %d readings in %s", n_rows, path)
    return n_rows


def merge_feed(spark: SparkSession, responses: Table, path: str) -> DataFrame:
    """Upsert feed readings into the readings table, rewriting only the affected date partitions.

    Returns the full table, with the ``action`` that this merge took on each row.
    """
    records_df = feed.feed_records(read_table(spark, responses, FEED_RESPONSES))
    incoming_df = deduplicate_readings(clean_readings(feed.to_raw_readings(records_df)))
    table = readings_table(spark, path)
    write_result = table.merge(
        with_reading_date(incoming_df),
        lambda existing_df, updates_df: with_reading_date(
            merge_readings(existing_df, updates_df)
        ),
    )
    log.info("rewrote %d days of %s", len(write_result.partitions), path)
    action = when(table.is_in(write_result.partitions), col("action")).otherwise(
        "unchanged"
    )
    return (
        table.read().withColumn("action", action).select(*MERGED_READINGS_SCHEMA.names)
    )
