"""Jobs that build training and inference feature tables from raw readings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import TimestampLike
from footfall.operators import features, splits
from footfall.operators.readings import counter_deltas
from footfall.operators.series import ridership_series, build_unfiltered_series
from footfall.schemas import FEATURES, GROUP_CODES, RAW_READINGS, SPLIT_SNAPSHOT
from footfall.sources.scratch import materialize
from footfall.sources.tables import Table, observe_row_count, read_table, replace_table

log = logging.getLogger(__name__)

MODES = ("train", "inference")


def build_features(
    spark: SparkSession,
    source: Table,
    target: Table,
    mode: str,
    own_hours: bool = False,
) -> dict[str, int]:
    """Overwrite ``target`` with training features or next-day inference features.

    In ``inference`` mode, ``own_hours`` restricts each group to its reporting hours and excludes
    placeholder zeros from the lags. Returns the ``loaded``, ``aggregated`` and ``saved`` row counts.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    if target == source:
        raise ValueError("the features would replace the readings they are made from")
    raw_df = read_table(spark, source, RAW_READINGS)
    if mode == "train":
        n_aggregated = n_saved = replace_table(
            features.add_training_features(ridership_series(raw_df)), target
        )
    else:
        series_df, get_row_count = observe_row_count(ridership_series(raw_df))
        n_saved = save_next_day_rows(
            materialize(series_df, "series"), target, own_hours
        )
        n_aggregated = get_row_count()
    row_counts = {
        "loaded": raw_df.count(),
        "aggregated": n_aggregated,
        "saved": n_saved,
    }
    log.info("%s features in %s: %s", mode, target, row_counts)
    return row_counts


def save_next_day_rows(
    series_df: DataFrame, target: Table, own_hours: bool = False
) -> int:
    """Overwrite ``target`` with next-day features for a stored series, such as a training table."""
    feature_fn = (
        features.own_hours_features if own_hours else features.inference_features
    )
    return replace_table(feature_fn(series_df), target)


def prepare_holdout(
    spark: SparkSession, feature_table: Table, codes_table: Table
) -> DataFrame:
    """Hold out the last 24 hours of training features for validation and add ``group_code``.

    Codes are derived from the training split only and saved to ``codes_table`` for scoring. Groups
    that appear only in the validation split get a null code.
    """
    split_df = splits.split_trailing(read_table(spark, feature_table, FEATURES))
    n_groups = replace_table(
        splits.group_codes(splits.side(split_df, splits.TRAIN)), codes_table
    )
    split_counts = dict(split_df.groupBy("split").count().collect())
    log.info(
        "%d training rows of %d groups, %d validation rows",
        split_counts.get(splits.TRAIN, 0),
        n_groups,
        split_counts.get(splits.VALIDATION, 0),
    )
    return split_df.join(
        read_table(spark, codes_table, GROUP_CODES), "group_key", "left"
    )


def save_split_snapshot(
    spark: SparkSession, source: Table, snapshot_path: str, cutoff: TimestampLike
) -> DataFrame:
    """Split the exploratory features at ``cutoff``, overwrite the snapshot and read it back.

    The ``split=train`` and ``split=test`` partitions can be loaded independently.
    """
    series_df = build_unfiltered_series(
        counter_deltas(read_table(spark, source, RAW_READINGS))
    )
    split_df = splits.split_at(features.add_short_horizon_features(series_df), cutoff)
    log.info(
        "saved %d rows in %s",
        replace_table(split_df, snapshot_path, ["split"]),
        snapshot_path,
    )
    return read_table(spark, snapshot_path, SPLIT_SNAPSHOT)
