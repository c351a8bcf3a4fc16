"""Tests of the hot-key code paths against plain Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from footfall.operators import ordering, skew
from footfall.schemas import LONG, TEXT, build_schema
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = build_schema(key=TEXT, value=LONG)


@pytest.fixture
def rows(configure) -> list[tuple]:
    """Return skewed data: one key has most rows, and a third of those are duplicates of one row."""
    configure(skew.SMALL_INPUT_BYTES_SETTING, 0)
    configure(skew.HOT_KEY_ROWS_SETTING, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    hot_rows = [("hot", rng.randrange(500)) for _ in range(400)] + [("hot", 250)] * 200
    return hot_rows + [(f"k{n % 20}", rng.randrange(5)) for n in range(100)]


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_only_keys_above_hot_key_threshold(frame, rows):
    df = frame(rows, SCHEMA)
    assert set(
        collect_sorted_rows(df.filter(skew.detect_hot_keys(df, ["key"])), "key")
    ) == {("hot",)}
    assert skew.detect_hot_keys(df.filter("key <> 'hot'"), ["key"]) is None


def test_detects_hot_keys_independently_per_key_set(frame, configure):
    configure(skew.SMALL_INPUT_BYTES_SETTING, 0)
    configure(skew.HOT_KEY_ROWS_SETTING, 50)
    rows = [("hot", n) for n in range(1, 500)] + [(f"k{n}", 0) for n in range(500)]
    df = frame(rows, SCHEMA)
    is_hot_key, is_hot_value, is_hot_pair = skew.detect_hot_keys_per_key_set(
        df, ["key"], ["value"], ["key", "value"]
    )
    assert set(collect_sorted_rows(df.filter(is_hot_key), "key")) == {("hot",)}
    assert set(collect_sorted_rows(df.filter(is_hot_value), "value")) == {(0,)}
    assert is_hot_pair is None


def test_small_input_has_no_hot_keys(frame, configure):
    configure(skew.HOT_KEY_ROWS_SETTING, 2)
    assert skew.detect_hot_keys(frame([("hot", 1)] * 100, SCHEMA), ["key"]) is None


def test_lag_columns_span_slice_and_chunk_boundaries(frame, rows, monkeypatch):
    monkeypatch.setattr(ordering, "_COPIES_PER_CHUNK", 7)
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        values = [value for _, value in group]
        for row_number, (value, previous) in enumerate(
            zip(values, [None, *values]), start=1
        ):
            expected.append((key, value, row_number, previous))

    df = frame(rows, SCHEMA)
    skew_aware_df = ordering.with_lag_columns(
        df, ["key"], ["value"], skew.detect_hot_keys(df, ["key"])
    )
    assert_same_rows(skew_aware_df, expected)
    assert_same_rows(ordering.with_lag_columns(df, ["key"], ["value"], None), expected)
    assert get_max_partition_rows(skew_aware_df) < 200


def test_running_aggregates_cover_exactly_the_preceding_rows(frame, rows):
    expected = []
    for key, group in groupby(sorted(rows, reverse=True), key=lambda row: row[0]):
        values = [value for _, value in group]
        for index, value in enumerate(values):
            scores = [preceding % 97 for preceding in values[:index]]
            expected.append(
                (key, value, sum(values[:index]), min(scores, default=None))
            )

    df, value = frame(rows, SCHEMA), col("value")
    aggregates = {"sum": ordering.total(value), "least": ordering.lowest(value % 97)}
    for is_hot_key in (None, skew.detect_hot_keys(df, ["key"])):
        result_df = ordering.add_running_aggregates(
            df, ["key"], [value.desc()], aggregates, is_hot_key
        )
        assert_same_rows(result_df, expected)


def test_row_numbers_are_consecutive(frame, rows):
    numbered_df = ordering.add_row_numbers(
        frame(rows, SCHEMA), ["value", "key"], "number", start=1
    )
    sorted_rows = sorted(rows, key=lambda row: row[::-1])
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_salted_join_preserves_matches_and_distributes_hot_key(frame, rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = frame(rows, SCHEMA).repartition(8)
    lookup_df = frame(
        [("hot", "H"), ("k1", "K"), ("unused", "-")], build_schema(key=TEXT, name=TEXT)
    )
    joined_df = skew.salted_join(
        skewed_df, lookup_df, ["key"], skew.detect_hot_keys(skewed_df, ["key"])
    )
    names_by_key = {"hot": "H", "k1": "K"}
    assert_same_rows(
        joined_df,
        [(*row, names_by_key[row[0]]) for row in rows if row[0] in names_by_key],
    )
    assert get_max_partition_rows(joined_df) < 400
