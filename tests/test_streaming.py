"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators import skew
from footfall.operators.series import ridership_series
from footfall.queries.dataset import get_table_path
from footfall.schemas import FEED_RESPONSES, RECEIVED_READINGS, SERIES
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.tables import read_table
from footfall.streaming.coverage import ReportingCoverage
from footfall.streaming.devices import DeviceStatus
from footfall.streaming.feed import FeedIngest
from footfall.streaming.monitoring import LiveMonitoring
from footfall.streaming.predictions import LatestPredictions
from footfall.streaming.runner import LandingSource
from footfall.streaming.series import LiveSeries
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    generate_network_readings,
    make_reading,
    make_feed_response,
    collect_sorted_rows,
    inject_failure,
    write_parquet,
)

JOBS = {
    "stream_feed_ingest": (FeedIngest, ["feed_responses"]),
    "stream_ridership_series": (LiveSeries, ["raw_readings"]),
    "stream_device_status": (DeviceStatus, ["raw_readings"]),
    "stream_reporting_coverage": (ReportingCoverage, ["raw_readings"]),
    "stream_latest_predictions": (LatestPredictions, ["stored_predictions"]),
    "stream_monitoring": (LiveMonitoring, ["raw_readings", "stored_predictions"]),
}
# The edge-case tables are in random order. A small final batch leaves most stored rows untouched.
BATCH_FRACTION_RANGES = [(0.0, 0.5), (0.5, 0.97), (0.97, 1.0)]


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new landing file and returns the LandingSource."""

    def write_landing_file(rows: list[dict], schema=RECEIVED_READINGS) -> LandingSource:
        landing_dir = tmp_path / "landing"
        write_parquet(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", rows, schema
        )
        return LandingSource(str(landing_dir))

    return write_landing_file


def write_landing_batches(
    data_dir: str, table: str, landing_dir: Path, fraction_ranges: list[tuple]
) -> LandingSource:
    """Split a table into one landing file, and thus one micro-batch, per fractional row range."""
    rows = pq.read_table(get_table_path(data_dir, table))
    (landing_dir / table).mkdir()
    for batch_index, (start, end) in enumerate(fraction_ranges):
        file_path = landing_dir / table / f"{batch_index}.parquet"
        pq.write_table(rows[int(start * len(rows)) : int(end * len(rows))], file_path)
        os.utime(file_path, (batch_index + 1, batch_index + 1))
    return LandingSource(str(landing_dir / table), files_per_batch=1)


@pytest.mark.parametrize(
    "name",
    ["stream_ridership_series", "stream_reporting_coverage", "stream_monitoring"],
)
def test_incremental_batches_match_sql_with_skew_handling(
    spark, odd_dir, tmp_path, configure, name
):
    configure(skew.SMALL_INPUT_BYTES_SETTING, 0)
    configure(skew.HOT_KEY_ROWS_SETTING, 5)
    job_class, tables = JOBS[name]
    sources = [
        write_landing_batches(odd_dir, table, tmp_path, [(0.0, 0.9), (0.9, 1.0)])
        for table in tables
    ]
    result_df = job_class(spark, str(tmp_path / "job")).run(*sources, compact=True)
    assert_matches_sql(result_df, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, name):
    job_class, tables = JOBS[name]
    sources = [
        write_landing_batches(odd_dir, table, tmp_path, BATCH_FRACTION_RANGES)
        for table in tables
    ]

    class FailBeforeCommitJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise Stop

    with pytest.raises(StreamingQueryException, match="Stop"):
        FailBeforeCommitJob(spark, str(tmp_path / "job")).run(*sources)
    assert_matches_sql(
        job_class(spark, str(tmp_path / "job")).run(*sources), name, odd_dir
    )


def test_late_reading_updates_only_adjacent_intervals(
    spark, land, tmp_path, monkeypatch
):
    job = LiveSeries(spark, str(tmp_path / "job"))
    entries_by_date = {"04-01": 0, "04-02": 10, "04-20": 50, "04-21": 70}
    job.run(
        land(
            [
                make_reading(f"2022-{date}", entries)
                for date, entries in entries_by_date.items()
            ]
        )
    )

    def list_unaffected_files() -> set[Path]:
        return set(
            Path(tmp_path, "job", "series").glob(
                "reading_date=2022-04-[02][12]/*.parquet"
            )
        )

    files_before = list_unaffected_files()
    source = land([make_reading("2022-04-10", 60)])
    # Fail the series write, which comes third, after the archive and calendar writes.
    inject_failure(monkeypatch, PartitionedTable, "_publish", call=3)
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.run(source)

    assert collect_sorted_rows(job.run(source), "datetime", "ridership_4h") == [
        (parse_ts("2022-04-02"), 10),
        (parse_ts("2022-04-10"), 50),
        (parse_ts("2022-04-21"), 20),
    ]
    assert len(files_before) == 2 and list_unaffected_files() == files_before


def test_nightly_batch_writes_only_changed_days_per_group(spark, frame, land, tmp_path):
    readings = generate_network_readings(days=16, groups=6)
    job_dir = tmp_path / "job"
    late_rows = [readings.pop(index) for index in (130, 20)]
    nightly_batches = [
        [row for row in readings if row["date"].day == day] for day in (18, 19)
    ]
    job = LiveSeries(spark, str(job_dir))
    landed_rows = [row for row in readings if row["date"].day < 18]
    job.run(land(landed_rows))
    initial_files = set((job_dir / "series").rglob("*.parquet"))

    for batch_id, (batch_rows, late_row) in enumerate(
        zip(nightly_batches, late_rows), start=1
    ):
        landed_rows += [*batch_rows, late_row]
        assert_same_rows(
            job.run(land([*batch_rows, late_row])), ridership_series(frame(landed_rows))
        )
        # Six rows and a marker for each group's new day, and for two days of the late row's group.
        assert (
            spark.read.parquet(
                f"{job_dir}/series_revisions/batch_id={batch_id}"
            ).count()
            == 7 * 8
        )
    assert set((job_dir / "series").rglob("*.parquet")) == initial_files

    job.run(land([]), compact=True)
    assert_same_rows(
        read_table(spark, f"{job_dir}/series", SERIES),
        ridership_series(frame(landed_rows)),
    )
    extra_rows = [late_rows[0] | {"time": "23:59:59"}]
    assert_same_rows(
        job.run(land(extra_rows)), ridership_series(frame(landed_rows + extra_rows))
    )


def test_keeps_latest_response_per_page_and_quarantines_invalid_data(
    spark, land, tmp_path
):
    def make_response(body, page, minute, status=200):
        return make_feed_response("2022-05-06", body, page, status, minute)

    job = FeedIngest(spark, str(tmp_path / "job"))
    first_batch = [
        make_response([{"c_a": "emptied"}], 0, 1),
        make_response([{"date": "?"}, {"c_a": "kept"}], 1, 5),
    ]
    job.run(land(first_batch, FEED_RESPONSES))
    second_batch = [make_response([], 0, 2), make_response([{"c_a": "older"}], 1, 4)]
    second_batch += [make_response("[{", 1, 6), make_response([], 1, 7, status=500)]

    assert collect_sorted_rows(
        job.run(land(second_batch, FEED_RESPONSES)), "position", "c_a"
    ) == [(1, "kept")]
    assert collect_sorted_rows(job.rejected_records.read(), "position", "date") == [
        (0, "?")
    ]
    rejected_responses = collect_sorted_rows(
        job.rejected_responses.read(), "reason", "body"
    )
    assert rejected_responses == [("broken", "[{"), ("failed", "[]")]


def test_readings_past_lateness_threshold_are_reported_and_excluded(
    spark, land, tmp_path
):
    job = ReportingCoverage(spark, str(tmp_path / "job"))
    rows = [
        make_reading(
            "2022-05-01 04:00", 1, received_at=parse_ts("2022-05-15 04:00:00")
        ),
        make_reading(
            "2022-05-01 04:00", 1, received_at=parse_ts("2022-05-15 04:00:01"), scp="2"
        ),
    ]
    assert collect_sorted_rows(job.run(land(rows))) == [
        ("A_U", parse_ts("2022-05-01 04:00"), 1, 1)
    ]
    assert job.n_too_late() == 1
