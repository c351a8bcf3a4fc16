"""Tests that physical plans keep the properties the design relies on at scale."""

import re

import pytest

from footfall.operators import skew
from footfall.operators.monitoring import join_actuals
from footfall.queries.catalog import QUERIES
from footfall.queries.dataset import Dataset
from footfall.schemas import ACTUALS, FEED_RESPONSES, PREDICTIONS
from footfall.sources import tables
from footfall.sources.scratch import materialize
from tests.support import assert_matches_sql, parse_ts, make_prediction


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        df = QUERIES[query](spark, tiny_dir) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_readings", 0),
        ("counter_deltas", 1),
        ("ridership_series", 2),
        ("station_daily_flows", 2),
        ("time_aligned_features", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_counter_deltas_use_bounded_partition_sizes(spark, tiny_dir, configure):
    configure(skew.ROWS_PER_SORT_SETTING, 400)
    dataset = Dataset(spark, tiny_dir)
    assert (
        dataset.deltas().rdd.getNumPartitions()
        >= dataset.table("raw_readings").count() / 400
        > 1
    )
    counts_df = QUERIES["stage_row_counts"](spark, tiny_dir)
    assert_matches_sql(counts_df, "stage_row_counts", tiny_dir)


def test_ridership_series_prunes_unused_columns(plan_of):
    assert not re.search(
        "description|line_name|division|received_at", plan_of("ridership_series")
    )


def test_read_predictions_for_day_prunes_partitions(spark, frame, plan_of, tmp_path):
    tables.append_predictions(
        frame([make_prediction("2022-05-04", 1.0)], PREDICTIONS), str(tmp_path)
    )
    predictions_df = tables.read_predictions_for_day(spark, str(tmp_path), "2022-05-04")
    assert re.search(
        r"PartitionFilters: .*forecast_date#\d+ = 2022-05-04", plan_of(predictions_df)
    )


@pytest.fixture
def forecast_day(spark, frame, tmp_path):
    """Return predictions and actuals stored under ``tmp_path`` in the daily job's directory layout."""
    duplicates = [make_prediction("2022-05-19 04:00", 7.0)] * 4
    unmatched = [
        make_prediction("2022-05-19 08:00", 1.0),
        make_prediction("2022-05-19 04:00", 2.0, None),
    ]
    actual = {
        "group_key": "A_U",
        "datetime": parse_ts("2022-05-19 04:00"),
        "actual_ridership": 10.0,
    }

    def write_and_read(name, rows, schema):
        tables.replace_table(frame(rows, schema), f"{tmp_path}/{name}")
        return tables.read_table(spark, f"{tmp_path}/{name}", schema)

    predictions_df = write_and_read(
        "predictions/as_of=2022-05-19", duplicates + unmatched, PREDICTIONS
    )
    return predictions_df, write_and_read("actuals", [actual], ACTUALS)


@pytest.mark.parametrize("salted", [False, True])
def test_join_actuals_broadcasts_neither_side(request, forecast_day, plan_of, salted):
    if salted:
        request.getfixturevalue("hot_keys_everywhere")
    joined_df = join_actuals(*forecast_day)
    assert [row.abs_error for row in joined_df.collect()] == [3.0] * 4
    plan = plan_of(joined_df)
    assert ("_salt" in plan) == salted
    assert "Broadcast" not in plan
