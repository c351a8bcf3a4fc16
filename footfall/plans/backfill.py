"""Resumable backfill of feed responses into a raw table partitioned by request date.

The job directory contains ``landing`` (current response bodies as JSON Lines, partitioned by date),
``raw``, ``quarantine`` (rows with unparseable dates) and ``finished`` (a marker per loaded day).
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace

from footfall.functions import documents
from footfall.functions.clock import DateLike
from footfall.operators import feed
from footfall.schemas import (
    DATE,
    FEED_RECORD,
    FEED_RESPONSES,
    RAW_READINGS,
    build_schema,
)
from footfall.session import create_small_df
from footfall.sources import scratch
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.progress import Progress
from footfall.sources.tables import Table, repartition_for_write, read_table

log = logging.getLogger(__name__)

_REQUEST_DATE_SCHEMA = build_schema(request_date=DATE)


def raw_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the raw readings table. Its input is partitioned by day, so writes skip rebalancing."""
    schema = build_schema(RAW_READINGS, _REQUEST_DATE_SCHEMA)
    return PartitionedTable(
        spark, f"{folder}/raw", schema, _REQUEST_DATE_SCHEMA.names, rebalance=False
    )


def quarantine_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of quarantined records, stored with the original feed schema."""
    return PartitionedTable(
        spark,
        f"{folder}/quarantine",
        build_schema(FEED_RECORD, _REQUEST_DATE_SCHEMA),
        _REQUEST_DATE_SCHEMA.names,
    )


def backfill_feed(
    spark: SparkSession,
    responses: Table,
    folder: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Load the fetched days from ``first`` to ``last`` and return a per-day load summary.

    Days are loaded in batches of ``days_per_step`` and then marked as finished. A restart skips
    finished days and overwrites any partial output from unfinished ones.
    """
    responses_df = feed.responses_for(
        read_table(spark, responses, FEED_RESPONSES), first, last
    )
    days = sorted(
        row.request_date
        for row in responses_df.select("request_date").distinct().collect()
    )
    progress = Progress(spark, f"{folder}/finished")
    pending_days = [day for day in days if not progress.is_finished(day)]
    log.info("%d of %d days are still to load", len(pending_days), len(days))

    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        with scratch.scope():
            _write_to_landing(
                responses_df.filter(col("request_date").isin(batch_days)),
                f"{folder}/landing",
            )
            _load_days(spark, folder, batch_days)
        for day in batch_days:
            progress.finish(day)
    return _summarize_load(spark, folder, days)


def _write_to_landing(responses: DataFrame, landing_path: str) -> None:
    outdated_df = feed.outdated_responses(feed.with_records(responses, feed.DATE_ONLY))
    current_df = responses.join(outdated_df, "response_id", "left_anti")
    # Replacing line breaks is safe: valid JSON only allows them as whitespace between tokens.
    lines_df = current_df.select("request_date", regexp_replace("body", r"[\r\n]", " "))
    writer = repartition_for_write(
        lines_df, _REQUEST_DATE_SCHEMA.names
    ).write.partitionBy(*_REQUEST_DATE_SCHEMA.names)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
        landing_path
    )


def _load_days(spark: SparkSession, folder: str, days: Sequence[dt.date]) -> None:
    reader = spark.read.schema(build_schema(FEED_RECORD, _REQUEST_DATE_SCHEMA)).options(
        **documents.STRICT_JSON
    )
    records_df = reader.json(f"{folder}/landing", mode="FAILFAST")
    records_df = scratch.materialize(
        records_df.filter(col("request_date").isin(days)), "records"
    )

    table = raw_table(spark, folder)
    has_invalid_date = feed.has_unreadable_date()
    partitions = [table.partition(day) for day in days]
    raw_result = table.overwrite(
        feed.to_raw_readings(records_df.filter(~has_invalid_date)), partitions
    )
    quarantine_result = quarantine_table(spark, folder).overwrite(
        records_df.filter(has_invalid_date), partitions
    )
    log.info(
        "loaded %d rows and quarantined %d", raw_result.n_rows, quarantine_result.n_rows
    )


def _summarize_load(
    spark: SparkSession, folder: str, days: Sequence[dt.date]
) -> DataFrame:
    table = raw_table(spark, folder)
    partitions = [table.partition(day) for day in days]
    raw_stats_df = (
        table.read(partitions)
        .groupBy("request_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("entries").isNull()).alias("n_null_entries"),
            F.sum("entries").alias("entries_total"),
        )
    )
    quarantine_counts_df = (
        quarantine_table(spark, folder)
        .read(partitions)
        .groupBy("request_date")
        .agg(count("*").alias("n_quarantined"))
    )
    return (
        create_small_df(
            spark, [{"request_date": day} for day in days], _REQUEST_DATE_SCHEMA
        )
        .join(raw_stats_df, "request_date", "left")
        .join(quarantine_counts_df, "request_date", "left")
        .select(
            "request_date", "n_rows", "n_quarantined", "n_null_entries", "entries_total"
        )
        .fillna(0)
    )
