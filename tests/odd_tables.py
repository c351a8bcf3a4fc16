"""Small synthetic input tables with a high proportion of edge-case rows."""

import datetime as dt
import json
import math
import random
from pathlib import Path

from footfall.queries.dataset import TABLES, get_table_path
from footfall.schemas import TREE_PARAMS
from tests.support import (
    parse_ts,
    make_reading,
    make_feed_record,
    make_feed_response,
    write_parquet,
)

# The last two share the group key A_B_C although they are different control areas.
GROUPS = [
    ("A", "U"),
    ("a", "U"),
    ("A ", "U"),
    ("", ""),
    ("é", "😀"),
    ("A_B", "C"),
    ("A", "B_C"),
]
# Deliberately corrupted values, keyed by column name.
INVALID_VALUES = {
    "c_a": [None],
    "scp": [None, ""],
    "division": [None, "unknown", "south"],
    "time": [
        None,
        "",
        "24:00:00",
        "8:00:00",
        "08:00:00\n",
        " 08:00:00",
        "08:60:00",
        "09:13:27",
    ],
    "exits": [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1,200",
        "１２",
        "-0",
        "\x017",
    ],
}


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(11)
    tables = {
        "raw_readings": _generate_raw_readings(rng),
        "feed_responses": _generate_feed_responses(rng),
        "stored_predictions": _generate_stored_predictions(rng),
        "tracker_records": _generate_tracker_records(rng),
        "forecast_runs": _generate_forecast_runs(),
        "param_files": _generate_param_files(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(get_table_path(str(data_dir), name), rows, TABLES[name])
    return str(data_dir)


def _generate_counter_histories(rng: random.Random, start: str, days: int):
    """Yield counter readings with stuck values, resets, spikes, decrements, gaps and duplicates."""
    for group_index, (c_a, unit) in enumerate(GROUPS):
        for scp in ("1", "2"):
            entries = 2**31
            exits = 0.5
            stuck_steps = 0
            offline_steps = 0
            for step in range(days * 6):
                stuck_steps = 8 if rng.random() < 0.02 else max(stuck_steps - 1, 0)
                offline_steps = 15 if rng.random() < 0.01 else max(offline_steps - 1, 0)
                if not stuck_steps:
                    entries += rng.choice(
                        [0, 10, 20, 40, 80, 160, -10, 4999, 5000, -9000]
                    )
                    exits += rng.choice([0, 0, 10, 30.5])
                event_time = parse_ts(start) + dt.timedelta(
                    hours=4 * step + group_index % 3
                )
                for _ in range(0 if offline_steps else rng.choice([1] * 9 + [2, 4])):
                    device = {"c_a": c_a, "unit": unit, "scp": scp}
                    yield event_time, entries + rng.choice(
                        [0] * 29 + [7]
                    ), exits, device


def _maybe_corrupt_row(rng: random.Random, row: dict, invalid_values: dict) -> dict:
    column = rng.choice(list(invalid_values))
    return (
        row | {column: rng.choice(invalid_values[column])}
        if rng.random() < 0.1
        else row
    )


def _format_number_randomly(rng: random.Random, number: float) -> str:
    return rng.choice(["{}", "{}", "00{}", " {}\t", "+{}", "{:.9e}"]).format(number)


def _generate_raw_readings(rng: random.Random) -> list[dict]:
    invalid_values = INVALID_VALUES | {
        "date": [None],
        "entries": [None, math.nan, math.inf, -math.inf],
    }
    rows = []
    for event_time, entries, exits, device in _generate_counter_histories(
        rng, "2022-04-15", days=20
    ):
        row = make_reading(
            event_time, entries, _format_number_randomly(rng, exits), **device
        )
        row["date"] += dt.timedelta(hours=rng.choice([0, 0, 0, 13]))
        row["received_at"] = event_time + dt.timedelta(
            hours=rng.choice([20] * 9 + [-30, 336, 337])
        )
        row["division"] = None if device["c_a"] == "a" else row["division"]
        rows.append(_maybe_corrupt_row(rng, row, invalid_values))
    return rows


def _generate_feed_responses(rng: random.Random) -> list[dict]:
    invalid_values = INVALID_VALUES | {
        "date": [None],
        "entries": [None, "ERR", 41],
        "firmware": [{"v": [1]}],
    }
    pages: dict[tuple[str, int], list[dict]] = {}
    for event_time, entries, exits, device in _generate_counter_histories(
        rng, "2022-05-03", days=17
    ):
        record = _maybe_corrupt_row(
            rng,
            make_feed_record(
                event_time, entries, _format_number_randomly(rng, exits), **device
            ),
            invalid_values,
        )
        pages.setdefault((str(event_time.date()), rng.randrange(3)), []).append(record)
    for date in ("2022-02-30", "unknown", "", "2022-5-3", "2022-05-03 and more"):
        pages["2022-05-03", 0].append(
            make_feed_record("2022-05-03 08:00", 1, date=date)
        )

    rows = [
        make_feed_response("2022-05-20", []),
        make_feed_response("2022-05-21", None, status=500),
    ]
    for (date, page), records in pages.items():
        revised_records = [
            _maybe_corrupt_row(rng, record, invalid_values) for record in records[2:]
        ]
        malformed_bodies = [
            json.dumps(records)[:-1],
            '{"error": true}',
            None,
            "[null]",
            "[1]",
            "[] []",
        ]
        rows.append(
            make_feed_response(
                date, records, page, status=503 if date == "2022-05-07" else 200
            )
        )
        rows.append(
            make_feed_response(
                date,
                rng.choice([revised_records, revised_records, []]),
                page,
                429,
                minute=9,
            )
        )
        rows.append(
            make_feed_response(date, rng.choice(malformed_bodies), page, minute=7)
        )
        if rng.random() < 0.4:
            rows.append(
                make_feed_response(date, json.dumps(revised_records, indent=1), page)
            )
    return rows


def _generate_stored_predictions(rng: random.Random) -> list[dict]:
    invalid_values = {
        "datetime": [None],
        "group_key": [None, "nobody"],
        "predicted_ridership": [None, math.nan, math.inf, -5.0],
    }
    rows = []
    for group_index, group in enumerate(GROUPS):
        for step in range(33 * 6):
            for _ in range(rng.choice([0, 1, 1, 1, 3])):
                row = {
                    "datetime": parse_ts("2022-04-17")
                    + dt.timedelta(hours=4 * step + group_index % 3),
                    "group_key": "_".join(group),
                    "predicted_ridership": (
                        None if group_index == 1 else rng.randrange(8) * 50.0
                    ),
                    "run_id": rng.randrange(1, 7),
                }
                rows.append(_maybe_corrupt_row(rng, row, invalid_values))
    return rows


def _generate_tracker_records(rng: random.Random) -> list[dict]:
    def generate_key_values(keys, values):
        pairs = [
            {"key": rng.choice(keys), "value": rng.choice(values)} for _ in range(6)
        ]
        return rng.choice([None, [], pairs, pairs, pairs, [*pairs, None]])

    start = parse_ts("2022-03-13 01:59:58")
    return [
        {
            "record_id": record_id,
            "search_id": rng.choice([None, 1, 1, 1, 2, 3]),
            "experiment": "search",
            "started_at": start + dt.timedelta(seconds=rng.randrange(4)),
            "ended_at": rng.choice(
                [None, start + dt.timedelta(hours=2, microseconds=250)]
            ),
            "status": rng.choice(["FINISHED"] * 4 + ["finished", "FAILED", "RUNNING"]),
            "params": generate_key_values(
                [*TREE_PARAMS.names, None], ["9", "9.0", " .5 ", "None", "1f", None]
            ),
            "metrics": generate_key_values(
                ["rmse", "mae", "RMSE"], [3.0, 2.0, 1.0, math.nan, math.inf, None]
            ),
        }
        for record_id in range(80)
    ]


def _generate_forecast_runs() -> list[dict]:
    runs = [
        ("2022-05-01 04:00", "success"),
        ("2024-02-29 12:00", "success"),
        ("2025-04-20 23:59:59", "failed"),
        (None, None),
        ("2023-01-06 00:00", "Success"),
    ]
    return [
        {
            "run_id": run_id,
            "triggered_at": triggered_at and parse_ts(triggered_at),
            "run_type": "manual",
            "state": state,
        }
        for run_id, (triggered_at, state) in enumerate(runs, start=1)
    ]


def _generate_param_files() -> list[dict]:
    valid_params = dict(zip(TREE_PARAMS.names, [3.7, 2, 50.0, 0.5, 0, 1e6]))
    bodies = [
        json.dumps(valid_params),
        json.dumps(valid_params | {"note": [1]}, indent=2),
        json.dumps([valid_params]),
    ]
    bodies += [
        json.dumps(valid_params | {"reg_alpha": invalid_value})
        for invalid_value in ("1", None, True, -1, 1e7, "NaN")
    ]
    bodies += [
        json.dumps(valid_params)[:-1],
        json.dumps(valid_params) + " {}",
        "{}",
        "",
        None,
    ]
    return [
        {"file_id": file_id, "written_at": parse_ts("2022-05-01"), "body": body}
        for file_id, body in enumerate(bodies)
    ]
