"""Boundary-case tests for each report, with hand-computed expected results."""

import datetime as dt
import math

import pytest

from footfall.queries.catalog import QUERIES
from footfall.queries.dataset import TABLES, get_table_path
from tests.support import (
    assert_same_rows,
    parse_ts,
    day,
    make_prediction,
    make_reading,
    collect_sorted_rows,
    write_parquet,
)


def may_timestamp(day_of_month: int, time_of_day: str = "04:00") -> dt.datetime:
    return parse_ts(f"2022-05-{day_of_month:02} {time_of_day}")


def make_ridership_readings(
    timestamp: dt.datetime, ridership: float, group: str = "A", **overrides
) -> list[dict]:
    """Build two readings a minute apart on a dedicated device, giving one series row of ``ridership``."""
    device = {"c_a": group, "scp": str(timestamp)} | overrides
    return [
        make_reading(timestamp - dt.timedelta(minutes=1), 0, **device),
        make_reading(timestamp, ridership, **device),
    ]


def make_group_prediction(
    timestamp: dt.datetime, value: float | None, group: str = "A", run_id: int = 1
) -> dict:
    return make_prediction(str(timestamp), value, f"{group}_U", run_id)


def make_trial_record(
    record_id: int, minute: int, *rmse: float, status: str = "FINISHED", **overrides
) -> dict:
    metrics = [{"key": "rmse", "value": value} for value in rmse]
    trial_fields = {
        "started_at": may_timestamp(1, f"00:{minute:02}"),
        "status": status,
        "metrics": metrics,
    }
    return (
        {"record_id": record_id, "search_id": 1, "run_id": 1} | trial_fields | overrides
    )


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on lists of readings, predictions and any other named tables."""

    def run_query(query_name: str, readings=(), predictions=(), **tables):
        tables |= {"raw_readings": sum(readings, []), "stored_predictions": predictions}
        for table, rows in tables.items():
            write_parquet(get_table_path(str(tmp_path), table), rows, TABLES[table])
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


ANOMALOUS_DEVICE_READINGS = [
    make_reading(may_timestamp(1, "00:00"), 100),
    make_reading(may_timestamp(1, "07:59:59"), 100),
    make_reading(may_timestamp(1, "15:59:59"), 5099),
    make_reading(may_timestamp(1, "15:59:59"), 5099),
    make_reading(may_timestamp(1, "20:00"), None),
    make_reading(may_timestamp(2, "04:00"), 0),
    make_reading(may_timestamp(2, "05:00"), 5000),
]


def test_resampling_preserves_total_across_ten_year_gap(report):
    grid_df = report(
        "regular_grid_series",
        [[make_reading("2022-01-01", 0), make_reading("2032-01-01", 4000)]],
    )
    totals_df = grid_df.selectExpr(
        "count(DISTINCT bucket_end)", "sum(ridership)", "max(ridership)"
    )
    assert_same_rows(totals_df, [(3652 * 6, 4000, 4000 / (3652 * 6))])


def test_ridership_trend(report):
    north_readings = [
        make_ridership_readings(may_timestamp(day_of_month), ridership)
        for day_of_month, ridership in ((1, 10), (2, 20), (8, 60))
    ]
    tied_division_readings = [
        make_ridership_readings(may_timestamp(1), 1, "B", division="b"),
        make_ridership_readings(may_timestamp(1, "08:00"), 2, "B", division="Z"),
    ]
    result_df = report(
        "ridership_trend",
        [
            *north_readings,
            *tied_division_readings,
            make_ridership_readings(may_timestamp(1), 5, "C", division=None),
        ],
    )
    assert [
        (division, date.day, *rest)
        for division, date, *rest in collect_sorted_rows(result_df)
    ] == [
        ("NORTH", 1, 10, None, 10),
        ("NORTH", 2, 20, None, 15),
        ("NORTH", 8, 60, 10, 40),
        ("Z", 1, 3, None, 3),
        ("unknown", 1, 5, None, 5),
    ]


def test_peak_outlook(report):
    history = [
        make_ridership_readings(may_timestamp(1), 100),
        make_ridership_readings(may_timestamp(2), 200),
        make_ridership_readings(may_timestamp(2, "08:00"), 5),
    ]
    predictions = [
        make_group_prediction(may_timestamp(2, "23:00"), 999),
        make_group_prediction(may_timestamp(3), 999, "unknown"),
    ]
    predictions += [
        make_group_prediction(may_timestamp(3), 999),
        make_group_prediction(may_timestamp(3), 190, run_id=2),
        make_group_prediction(may_timestamp(3, "08:00"), 190),
    ]
    predictions += [
        make_group_prediction(may_timestamp(4), math.nan, run_id=2),
        make_group_prediction(may_timestamp(4), 191),
    ]
    assert collect_sorted_rows(
        report("peak_outlook", history, predictions).drop("forecast_date")
    ) == [
        ("A_U", may_timestamp(3), 190, 190, False),
        ("A_U", may_timestamp(4), 191, 190, True),
    ]


def test_top_group_series(report):
    actuals = [
        make_ridership_readings(may_timestamp(1), 5, group) for group in "aFEDCB"
    ]
    actuals += [
        make_ridership_readings(may_timestamp(1), 5000),
        make_ridership_readings(may_timestamp(1), 4, "Z"),
        make_ridership_readings(may_timestamp(2), 2, "Z"),
    ]
    expected = [
        (f"{group}_U", may_timestamp(1), 5, rank, 5)
        for rank, group in enumerate("BCDEF", start=2)
    ]
    expected += [("Z_U", may_timestamp(1), 4, 1, 6), ("Z_U", may_timestamp(2), 2, 1, 6)]
    assert_same_rows(report("top_group_series", actuals), expected)


def test_feature_skew(report):
    result_df = report(
        "feature_skew",
        [
            make_ridership_readings(may_timestamp(1, f"0{hour}:00"), 10 * hour)
            for hour in range(1, 9)
        ],
    )
    assert collect_sorted_rows(
        result_df.filter("feature = 'entries_4h_last_day'").drop("feature")
    ) == [
        ("inference", 8, 0, 0.25, 330 / 8),
        ("train", 8, 0.75, 0, 15),
    ]


def test_station_congestion_forecast(report):
    device_readings = [
        make_ridership_readings(may_timestamp(15), 1),
        make_ridership_readings(may_timestamp(2), 1),
        make_ridership_readings(may_timestamp(1), 1),
        make_ridership_readings(may_timestamp(9), 1, "B"),
    ]
    predictions = [
        make_group_prediction(may_timestamp(16, time), v)
        for time, v in (("00:00", 8), ("01:00", 30), ("04:00", -10))
    ]
    predictions += [
        make_group_prediction(may_timestamp(16), 20, "B"),
        make_group_prediction(may_timestamp(16), 99, "C"),
        make_group_prediction(may_timestamp(15, "23:00"), 99),
    ]
    assert collect_sorted_rows(
        report("station_congestion_forecast", device_readings, predictions * 2)
    ) == [
        ("U", may_timestamp(16, "00:00"), 8, 1, 2, 4, 1),
        ("U", may_timestamp(16), 30, 2, 3, 10, 0),
    ]
