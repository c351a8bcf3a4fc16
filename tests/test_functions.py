import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from footfall.functions import clock, measures, parsing
from footfall.schemas import DOUBLE, TEXT, TIMESTAMP, build_schema
from footfall.session import create_small_df
from tests.support import parse_ts, day


def apply(spark, column_fn, values, data_type=TEXT) -> list:
    df = create_small_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps_values(spark, column_fn, expected: dict, data_type=TEXT) -> None:
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "007": 7,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        " -2.5E-1\n": -0.25,
        "9" * 40: 1e40,
    }
    invalid = [
        "1d",
        "1f",
        "1,200",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "１２",
        ".",
        "1 2",
        "",
        None,
    ]
    assert_maps_values(spark, parsing.to_number, valid | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("0123456789+-.eEdx \t", max_size=7), min_size=40, max_size=80
    )
)
def test_to_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply(spark, parsing.to_number, texts) == [
        parse_finite_float(text) for text in texts
    ]


def test_to_day_parses_first_ten_characters(spark):
    valid = dict.fromkeys(["2022-06-22", "2022-06-22T00:00:00.000"], day("2022-06-22"))
    invalid = [
        "2022-02-29",
        "2022-13-01",
        "2022-6-22",
        " 2022-06-22",
        "0000-01-01",
        "2022",
        "",
    ]
    assert_maps_values(spark, parsing.to_day, valid | dict.fromkeys(invalid))
    assert_maps_values(
        spark,
        parsing.is_unreadable_day,
        {"abc": True, None: False, "2022-06-22": False},
    )


def test_time_parsing_requires_strict_format(spark):
    invalid = [
        "24:00:00",
        "08:61:00",
        "8:00:00",
        "08:00",
        "08:00:00\n",
        "08:00:00.0",
        "",
    ]
    assert_maps_values(
        spark,
        parsing.is_time_of_day,
        {"23:59:59": True} | dict.fromkeys(invalid, False),
    )
    expected_seconds = {"00:00:00": 0, "09:13:27": 33207, "23:59:59": 86399}
    assert_maps_values(spark, parsing.seconds_of_day, expected_seconds)


def test_timestamp_functions_ignore_daylight_saving(spark):
    # The session time zone skips from 02:00 to 03:00 on this Sunday.
    before_dst = parse_ts("2022-03-13 01:30")

    def build_time_fields(timestamp):
        hour_later = clock.add_seconds(timestamp, clock.SECONDS_PER_HOUR)
        round_tripped = clock.from_epoch_seconds(clock.to_epoch_seconds(hour_later))
        return struct(
            round_tripped,
            clock.period_start(hour_later),
            *clock.calendar_columns(hour_later).values(),
        )

    assert_maps_values(
        spark,
        build_time_fields,
        {before_dst: (parse_ts("2022-03-13 02:30"), parse_ts("2022-03-13"), 2, 6)},
        TIMESTAMP,
    )


def test_replacing_year_preserves_month_and_day_and_clamps_leap_day(spark):
    expected = {
        parse_ts("2025-08-06 23:59"): day("2022-08-06"),
        parse_ts("2024-02-29"): day("2022-02-28"),
    }
    assert_maps_values(
        spark,
        lambda timestamp: clock.date_in_year(2022, timestamp),
        expected,
        TIMESTAMP,
    )
    assert {
        timestamp: clock.replace_year(timestamp.date(), 2022) for timestamp in expected
    } == expected


def test_date_ranges_are_inclusive_and_never_descend(spark):
    assert clock.list_days("2025-08-01", "2025-08-03") == [
        day(f"2025-08-0{n}") for n in (1, 2, 3)
    ]
    assert clock.list_days("2025-08-03", "2025-08-01") == []
    assert clock.history_window("2022-01-06") == (day("2021-12-23"), day("2022-01-05"))

    def build_date_range(start_date):
        return clock.day_range(start_date.cast("date"), lit(day("2025-08-02")))

    expected = {
        "2025-08-01": [day("2025-08-01"), day("2025-08-02")],
        "2025-08-03": None,
    }
    assert_maps_values(spark, build_date_range, expected)


@pytest.mark.parametrize(
    "wrong", ["20220519", "2022-5-19", "2022-02-30", dt.datetime(2022, 5, 19)]
)
def test_as_day_rejects_datetimes_and_invalid_dates(wrong):
    with pytest.raises(ValueError):
        clock.as_day(wrong)


def test_error_metrics_ignore_null_predictions(frame):
    pairs_df = frame(
        [(100, 103), (200, 196), (5, None)],
        build_schema(actual=DOUBLE, predicted=DOUBLE),
    )
    summary = pairs_df.agg(*measures.error_summary("actual", "predicted")).first()
    assert tuple(summary) == (3, 3.5, math.sqrt(12.5))
