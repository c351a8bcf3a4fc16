"""Queries that build and audit model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import DateLike
from footfall.models.encoding import DAY_AHEAD_SPEC
from footfall.operators import audits, features, series
from footfall.plans import features as jobs
from footfall.queries.dataset import (
    EXPERIMENT_CUTOFF,
    FIRST_BACKTEST_DAY,
    LAST_BACKTEST_DAY,
    Dataset,
    get_table_path,
)
from footfall.schemas import FEATURES, SERIES_KEY_COLUMNS
from footfall.sources.scratch import create_scratch_dir
from footfall.sources.tables import read_table


def build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: the series with lag, rolling and calendar features."""
    return read_table(spark, Dataset(spark, data_dir).feature_table("train"), FEATURES)


def build_inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-day inference features for every combination of group and observed hour."""
    return read_table(
        spark, Dataset(spark, data_dir).feature_table("inference"), FEATURES
    )


def build_group_hours_inference_features(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build next-day features at each group's reporting hours, without placeholder zeros in lags."""
    features_df = features.own_hours_features(Dataset(spark, data_dir).stored_series())
    return features_df.drop("ridership_4h")


def time_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features with time-based rather than row-based lags."""
    return features.time_aligned_features(Dataset(spark, data_dir).series())


def short_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory features for predicting the next interval."""
    unfiltered_df = series.build_unfiltered_series(Dataset(spark, data_dir).deltas())
    return features.add_short_horizon_features(unfiltered_df)


def split_snapshot(
    spark: SparkSession, data_dir: str, cutoff: str = EXPERIMENT_CUTOFF
) -> DataFrame:
    """Save a train/test split of the exploratory features and read both sets back."""
    snapshot_path = f"{create_scratch_dir(spark, 'snapshot')}/snapshot"
    return jobs.save_split_snapshot(
        spark, get_table_path(data_dir, "raw_readings"), snapshot_path, cutoff
    )


def holdout_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features with the last 24 hours held out and group codes from the training split."""
    codes_path = f"{create_scratch_dir(spark, 'holdout')}/group_codes"
    split_df = jobs.prepare_holdout(
        spark, Dataset(spark, data_dir).feature_table("train"), codes_path
    )
    return split_df.select(
        *SERIES_KEY_COLUMNS,
        "split",
        "group_code",
        *DAY_AHEAD_SPEC.numeric,
        DAY_AHEAD_SPEC.label,
    )


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each group's row-based lags reference the wrong timestamp."""
    return audits.lag_alignment(Dataset(spark, data_dir).series())


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error of each historical feature when used as a naive forecast."""
    return audits.naive_backtest(
        features.add_training_features(Dataset(spark, data_dir).series())
    )


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the historical features."""
    series_df = Dataset(spark, data_dir).stored_series()
    train_df = features.add_training_features(series_df)
    inference_df = features.inference_features(series_df)
    return audits.feature_skew(train_df, inference_df)
