"""Tests for building the ridership series and its features from raw readings, with hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql.functions import hour

from footfall.operators import demand, features, readings, series
from footfall.schemas import SERIES
from tests.support import assert_same_rows, parse_ts, make_reading, collect_sorted_rows

FRIDAY = parse_ts("2025-08-01")
ONE_DAY_COUNTERS = [
    (100, 50),
    (200, 100),
    (250, 150),
    (300, 200),
    (500, 300),
    (700, 500),
]


def make_four_hourly_readings(counters, start=FRIDAY, **overrides) -> list[dict]:
    return [
        make_reading(start + dt.timedelta(hours=4 * step), *pair, **overrides)
        for step, pair in enumerate(counters)
    ]


def make_regular_series(values, group_key="A_U", start=FRIDAY) -> list[tuple]:
    return [
        (group_key, start + dt.timedelta(hours=4 * n), value)
        for n, value in enumerate(values)
    ]


def collect_in_time_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "datetime", column)]


@pytest.mark.parametrize(
    "counters, expected",
    [
        pytest.param(ONE_DAY_COUNTERS, [150, 100, 100, 300, 400], id="a plain day"),
        pytest.param(
            [(1, 0), (0, 0), (0, 0), (4999, 0), (9999, 0)], [0, 4999], id="limits"
        ),
        pytest.param([(100, 0), (90, 30)], [20], id="only the sum is judged"),
        pytest.param([(900, 0), (10, 0), (60, 0)], [50], id="a reset is the next base"),
        pytest.param(
            [(100, 0), (200, "abc"), (300, 0)], [200], id="an unusable reading is not"
        ),
        pytest.param([(7728294, 2717547)], [], id="a lone reading"),
    ],
)
def test_build_ridership_series(frame, counters, expected):
    result_df = series.ridership_series(frame(make_four_hourly_readings(counters)))
    assert collect_in_time_order(result_df, "ridership_4h") == expected


def test_duplicate_first_reading_yields_zero_ridership(frame):
    duplicates = [make_reading(FRIDAY, 5)] * 2
    assert collect_sorted_rows(series.ridership_series(frame(duplicates))) == [
        ("A_U", FRIDAY, 0)
    ]


def test_rejection_reason_is_first_failed_validation(frame):
    invalid_fields = [
        {"scp": None},
        {"date": None},
        {"time": ""},
        {"entries": None},
        {"exits": "1d"},
    ]
    rows = [make_reading(FRIDAY, 1)]
    for invalid_field in reversed(invalid_fields):
        rows.append(rows[-1] | invalid_field)
    reasons = ["no_device", "no_date", "bad_time", "bad_entries", "bad_exits"]
    assert_same_rows(
        readings.get_rejected_readings(frame(rows)).select("reason"), zip(reasons)
    )
    assert readings.clean_readings(frame(rows)).count() == 1


def test_resampling_prorates_deltas_by_time_overlap(frame):
    rows = [make_reading("2025-08-01 03:00", 0), make_reading("2025-08-01 09:00", 600)]
    rows += [make_reading("2025-08-01 16:00", entries, scp="2") for entries in (5, 12)]
    grid_df = series.regular_grid_series(readings.counter_deltas(frame(rows)))
    assert collect_sorted_rows(
        grid_df.select(hour("bucket_end"), "ridership")
    ) == collect_sorted_rows([(4, 100), (8, 400), (12, 100), (16, 7)])


def test_level_shift_requires_change_across_most_of_the_week(frame):
    ridership_by_group = {
        "risen": [100] * 42 + [130] * 42,
        "fallen": [100] * 42 + [70] * 42,
        "steady": [100] * 42 + [110] * 42,
        "one crowded day": [100] * 78 + [900] * 6,
    }
    rows = [
        row
        for group_key, values in ridership_by_group.items()
        for row in make_regular_series(values, group_key)
    ]
    shifts_df = demand.level_shifts(frame(rows, SERIES))
    assert collect_sorted_rows(shifts_df.filter("shifted"), "group_key") == [
        ("fallen",),
        ("risen",),
    ]
    assert collect_sorted_rows(
        series.filter_by_group(shifts_df, "risen"), "n_slots", "ratio"
    ) == [(42, 1.3)]


def test_lag_features_are_null_without_enough_history(frame):
    result_df = features.add_training_features(
        frame(make_regular_series(range(1, 51)), SERIES)
    )
    assert collect_in_time_order(result_df, "entries_4h_last_day")[5:7] == [None, 1]
    assert collect_in_time_order(result_df, "rolling_mean_prev_day")[10:12] == [
        None,
        3.5,
    ]
    assert collect_in_time_order(result_df, "entries_4h_last_week")[41:43] == [None, 1]
    assert collect_in_time_order(result_df, "day_of_week")[5:7] == [4, 5]


def test_time_based_and_row_based_lags_differ_only_around_gaps(frame):
    rows = make_regular_series(range(1, 51))
    complete_df = frame(rows, SERIES)
    assert_same_rows(
        features.time_aligned_features(complete_df),
        features.add_training_features(complete_df),
    )

    gapped_df = frame(rows[:2] + rows[3:10], SERIES)
    time_based_lags = collect_in_time_order(
        features.time_aligned_features(gapped_df), "entries_4h_last_day"
    )
    row_based_lags = collect_in_time_order(
        features.add_training_features(gapped_df), "entries_4h_last_day"
    )
    assert (time_based_lags[-4:], row_based_lags[-4:]) == (
        [1, 2, None, 4],
        [None, 1, 2, 4],
    )


def test_inference_features_extend_series_to_next_day(frame):
    result_df = features.inference_features(
        series.ridership_series(frame(make_four_hourly_readings(ONE_DAY_COUNTERS)))
    )
    assert collect_in_time_order(result_df, "entries_4h_last_day") == [
        None,
        150,
        100,
        100,
        300,
    ]
    assert set(collect_sorted_rows(result_df, "day_of_week", "ridership_4h")) == {
        (5, 0)
    }


def test_staggered_groups_get_placeholder_zeros_unless_using_per_group_hours(frame):
    staggered_rows = [
        row
        for offset in range(3)
        for row in make_regular_series(
            [9] * 12, f"G{offset}", FRIDAY + dt.timedelta(hours=offset)
        )
    ]
    history_df = frame(staggered_rows, SERIES)
    shared_hours_df = features.inference_features(history_df).filter("group_key = 'G1'")
    group_hours_df = features.own_hours_features(history_df).filter("group_key = 'G1'")
    assert (
        collect_in_time_order(shared_hours_df, "entries_4h_last_day")
        == [9] * 6 + [0] * 12
    )
    assert collect_in_time_order(group_hours_df, "entries_4h_last_day") == [9] * 6
