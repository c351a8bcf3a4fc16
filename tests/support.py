"""Helpers for building test tables and comparing results. All readings and responses are synthetic."""

import datetime as dt
import itertools
import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.queries.dataset import TABLES, get_table_path
from footfall.queries.definitions import build_sql

_response_ids = itertools.count(1)


def parse_ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_reading(
    timestamp: str | dt.datetime, entries: float | None, exits: object = 0, **overrides
) -> dict:
    """Build a raw reading for device 1 in group ``A_U``, received one day later."""
    event_time = parse_ts(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "c_a": "A",
        "unit": "U",
        "scp": "1",
        "division": "NORTH",
        "date": dt.datetime.combine(event_time.date(), dt.time()),
        "time": event_time.strftime("%H:%M:%S"),
        "entries": None if entries is None else float(entries),
        "exits": None if exits is None else str(exits),
        "received_at": event_time + dt.timedelta(days=1),
    } | overrides


def make_feed_record(
    timestamp: str | dt.datetime, entries: object, exits: object = 0, **overrides
) -> dict:
    """Build a reading for device 1 in group ``A_U`` in the feed's payload format."""
    event_time = parse_ts(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "c_a": "A",
        "unit": "U",
        "scp": "1",
        "date": f"{event_time.date()}T00:00:00.000",
        "time": event_time.strftime("%H:%M:%S"),
        "entries": str(entries),
        "exits": str(exits),
    } | overrides


def make_feed_response(
    request_date: str, body: list | str | None, page=0, status=200, minute=0
) -> dict:
    """Build a feed response with an auto-incrementing ID."""
    return {
        "response_id": next(_response_ids),
        "request_date": day(request_date),
        "page_no": page,
        "fetched_at": parse_ts(request_date) + dt.timedelta(days=1, minutes=minute),
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_prediction(
    timestamp: str | None, value: float | None, group_key="A_U", run_id=1
) -> dict:
    return {
        "datetime": timestamp and parse_ts(timestamp),
        "group_key": group_key,
        "predicted_ridership": value,
        "run_id": run_id,
    }


def generate_network_readings(
    days: int = 16, groups: int = 6, start: str = "2022-05-04"
) -> list[dict]:
    """Generate readings for one device per group, with demand = level x time of day x weekday x noise."""
    rng, readings = random.Random(7), []
    for group in range(groups):
        entries = 0
        for step in range(days * 6):
            event_time = parse_ts(start) + dt.timedelta(hours=4 * step + group % 2)
            base_demand = (
                60 * (group + 1) ** 1.5 * (0.5, 0.1, 1.4, 1.0, 1.2, 1.6)[step % 6]
            )
            entries += round(
                base_demand
                * (1 if event_time.weekday() < 5 else 0.5)
                * rng.uniform(0.9, 1.1)
            )
            readings.append(make_reading(event_time, entries, c_a=f"G{group}"))
    return readings


def to_feed_responses(readings: Sequence[dict]) -> list[dict]:
    """Convert readings to feed responses, one page per day."""
    pages: dict[str, list[dict]] = {}
    for row in readings:
        date = str(row["date"].date())
        record = make_feed_record(
            f"{date} {row['time']}", row["entries"], row["exits"], c_a=row["c_a"]
        )
        pages.setdefault(date, []).append(record)
    return [make_feed_response(date, records) for date, records in pages.items()]


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(monkeypatch, target: object, name: str, call: int = 1) -> None:
    """Patch a function so that invocation number ``call`` raises :class:`Stop` instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def write_parquet(path: Path | str, rows: Sequence[Mapping], schema: StructType) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if Path(path := get_table_path(data_dir, table)).exists():
                conn.read_parquet(path).create_view(table)
        return conn.sql(build_sql(query_name)).to_arrow_table()


def collect_sorted_rows(
    source: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(source, DataFrame):
        source = (source.select(*columns) if columns else source).toArrow()
    if isinstance(source, pa.Table):
        source = zip(
            *(source[name].to_pylist() for name in columns or source.column_names)
        )
    return sorted(map(tuple, source), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{actual[:5]} against {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(query_name, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:+.11e}" if type(value) in (int, float) else str(value)
        for value in row
    ]
