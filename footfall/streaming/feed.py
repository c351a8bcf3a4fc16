"""Streaming job that ingests feed responses into the raw readings table.

The job directory contains ``readings``, ``pages`` (the latest response version for each page), and
the quarantine tables ``rejected_responses`` and ``rejected_records``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from footfall.operators import feed
from footfall.schemas import (
    FEED_RECORD,
    FEED_RESPONSES,
    INT,
    LONG,
    PAGE_KEY_COLUMNS,
    PAGE_KEY,
    RAW_READINGS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import materialize
from footfall.streaming.runner import LandingSource, process_available_batches

PAGE_READINGS = build_schema(PAGE_KEY, build_schema(position=INT), RAW_READINGS)

# Pages arrive roughly in order, so a batch rewrites a few block partitions instead of a whole day.
_PAGES_PER_BLOCK = 10_000
_BLOCK_PARTITION_COLUMNS = ["request_date", "page_block"]
_PAGE_VERSIONS = build_schema(
    PAGE_KEY, page_block=LONG, fetched_at=TIMESTAMP, response_id=LONG
)


class FeedIngest:
    """Incrementally update the raw readings table from feed responses.

    A newer valid response replaces its page's rows; an older one arriving out of order does not.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def get_table(name, schema, partition_by) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", schema, partition_by)

        self._spark, self._folder = spark, folder
        self._pages = get_table("pages", _PAGE_VERSIONS, _BLOCK_PARTITION_COLUMNS)
        self._readings = get_table(
            "readings",
            build_schema(PAGE_READINGS, page_block=LONG),
            _BLOCK_PARTITION_COLUMNS,
        )
        self.rejected_responses = get_table(
            "rejected_responses",
            build_schema(FEED_RESPONSES, reason=TEXT, batch_id=LONG),
            ["batch_id"],
        )
        self.rejected_records = get_table(
            "rejected_records",
            build_schema(
                PAGE_KEY, FEED_RECORD, response_id=LONG, position=INT, batch_id=LONG
            ),
            ["batch_id"],
        )

    def run(self, responses: LandingSource) -> DataFrame:
        """Process new responses and return the readings table."""
        process_available_batches(
            responses.stream(self._spark, FEED_RESPONSES), self._folder, self.apply
        )
        return self._readings.read().select(*PAGE_READINGS.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a batch of responses, quarantine invalid data, and upsert readings by page."""
        is_valid = col("records").isNotNull()
        parsed_df = feed.with_records(batch_df).withColumns(
            {
                "body": when(~is_valid, col("body")),
                "page_block": floor(col("page_no") / _PAGES_PER_BLOCK),
                "batch_id": lit(batch_id),
            }
        )
        responses_df = materialize(parsed_df, "responses")
        reason = when(col("status_code") == feed.HTTP_OK, "broken").otherwise("failed")
        self.rejected_responses.overwrite(
            responses_df.filter(~is_valid).withColumn("reason", reason)
        )

        valid_df = responses_df.filter(is_valid)
        latest_df = valid_df.join(
            self._register(valid_df), _PAGE_VERSIONS.names, "left_anti"
        )
        records_df = feed.explode_records(latest_df)
        has_invalid_date = feed.has_unreadable_date()
        self.rejected_records.overwrite(records_df.filter(has_invalid_date))
        self._readings.replace_keys(
            latest_df.select(*PAGE_KEY_COLUMNS, "page_block"),
            feed.to_raw_readings(records_df.filter(~has_invalid_date)),
        )

    def _register(self, valid_df: DataFrame) -> DataFrame:
        """Upsert valid responses into the pages table and return those superseded by a newer one.

        The result is usually small. Materializing it gives the optimizer its size, so it can be
        joined without shuffling the records.
        """
        incoming_df = valid_df.select(*_PAGE_VERSIONS.names)
        latest_df = self._pages.read(
            self._pages.merge(incoming_df, _merge_latest_page_versions).partitions
        )
        return materialize(
            incoming_df.join(latest_df, incoming_df.columns, "left_anti"), "superseded"
        )


def _merge_latest_page_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    return (
        stored.unionByName(landed)
        .groupBy(*PAGE_KEY_COLUMNS, "page_block")
        .agg(F.max(struct("fetched_at", "response_id")).alias("newest"))
        .select(*PAGE_KEY_COLUMNS, "page_block", "newest.*")
    )
