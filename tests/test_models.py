"""Tests of model properties on a small synthetic network with a known demand pattern."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, timestamp_seconds, when

from footfall.errors import ModelError
from footfall.models.encoding import DAY_AHEAD_SPEC
from footfall.models.forecaster import (
    ROWS_PER_TASK_SETTING,
    Forecaster,
    fit_forecaster,
    training_set,
)
from footfall.models.seasonal import fit_seasonal
from footfall.operators.features import time_aligned_features, add_training_features
from footfall.operators.series import ridership_series
from footfall.schemas import FEATURES, RECEIVED_READINGS, SERIES_KEY_COLUMNS
from footfall.session import create_small_df
from footfall.sources.scratch import materialize
from tests.support import assert_same_rows, parse_ts, generate_network_readings

MONDAY = parse_ts("2022-05-23")


@pytest.fixture(scope="module")
def features(spark):
    raw_df = create_small_df(spark, generate_network_readings(), RECEIVED_READINGS)
    return materialize(add_training_features(ridership_series(raw_df)), "test")


def test_training_set_preserves_all_rows_and_values(features, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    with training_set(features, DAY_AHEAD_SPEC) as training:
        assert training.matrix.rdd.getNumPartitions() == 6
        training_rows = [
            (row.label, *row.features.toArray()[:5].tolist())
            for row in training.matrix.collect()
        ]
    assert_same_rows(
        training_rows,
        features.fillna(-1e30).select(DAY_AHEAD_SPEC.label, *DAY_AHEAD_SPEC.numeric),
    )


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return more rows than are sampled for split thresholds, with zeros, null lags and uneven groups."""
    level = col("id") % 97 * 7.0
    lags = {
        name: when(rand(seed) > 0.1, F.round(level * rand(seed + 10)))
        for seed, name in enumerate(DAY_AHEAD_SPEC.history)
    }
    df = spark.range(0, 20_000, numPartitions=1).withColumns(
        {
            "group_key": (col("id") % 97).cast("string"),
            "datetime": timestamp_seconds("id").cast("timestamp_ntz"),
            "ridership_4h": F.round(level * (1 + col("id") % 6) * (1 + rand(5))),
            "hour": (col("id") % 6 * 4).cast("int"),
            "day_of_week": (col("id") % 7).cast("int"),
            **lags,
        }
    )
    return materialize(df.select(*FEATURES.names), "test")


def test_forecaster_raises_on_empty_input_or_missing_saved_model(
    spark, frame, tmp_path
):
    with pytest.raises(ModelError, match="no rows"):
        fit_forecaster(frame([], FEATURES))
    with pytest.raises(ModelError, match="no saved model"):
        Forecaster.load(spark, str(tmp_path))


def test_seasonal_fit_matches_marginal_totals_on_irregular_series(features):
    is_zero_demand = (
        (col("group_key") == "G0_U") | (col("day_of_week") == 6) | (col("hour") < 4)
    )
    irregular_df = features.where(F.hash(*SERIES_KEY_COLUMNS) % 3 != 0).select(
        *SERIES_KEY_COLUMNS,
        when(is_zero_demand, 0.0).otherwise(col("ridership_4h")).alias("ridership_4h"),
    )
    model = fit_seasonal(irregular_df)
    assert (
        model.converged and not fit_seasonal(irregular_df, max_iterations=1).converged
    )

    fitted_pdf = model.predict(irregular_df).toPandas()
    for dimension in (
        fitted_pdf.group_key,
        fitted_pdf.datetime.dt.hour // 4,
        fitted_pdf.datetime.dt.weekday,
    ):
        totals = fitted_pdf.groupby(dimension)[
            ["ridership_4h", "fitted_ridership"]
        ].sum()
        np.testing.assert_allclose(
            totals.fitted_ridership, totals.ridership_4h, rtol=1e-6
        )


def get_cached_rdd_sizes(spark) -> dict[int, int]:
    """Return the size in bytes of each cached RDD, keyed by RDD ID."""
    jsc = spark.sparkContext._jsc
    jsc.sc().listenerBus().waitUntilEmpty()
    persisted_rdds = jsc.getPersistentRDDs()
    storage_info = jsc.sc().getRDDStorageInfo()
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in storage_info
        if rdd.id() in persisted_rdds
    }


@pytest.fixture
def few_cores(monkeypatch) -> None:
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
