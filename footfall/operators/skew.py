"""Detect hot keys, which have too many rows for a single task.

A window sends all rows of a key to one task, and adaptive query execution (AQE) cannot split it.
Before a window over a key of unbounded size, :func:`detect_hot_keys` finds the skewed keys so that
the operators in :mod:`footfall.operators.ordering` can distribute them across many tasks. Both code
paths return the same rows, so the estimate made here affects only performance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Session settings: the hot key row threshold, the input size below which detection is skipped, and
# the target row count per sort task.
HOT_KEY_ROWS_SETTING = "spark.footfall.skew.hotKeyRows"
SMALL_INPUT_BYTES_SETTING = "spark.footfall.skew.smallInputBytes"
ROWS_PER_SORT_SETTING = "spark.footfall.skew.rowsPerSort"
_DEFAULTS = {
    HOT_KEY_ROWS_SETTING: 500_000,
    SMALL_INPUT_BYTES_SETTING: 16 * 1024 * 1024,
    ROWS_PER_SORT_SETTING: 500_000,
}

_SAMPLED_ROWS_PER_HOT_KEY = 50
# Any key outside the top 10,000 has under 0.01% of the rows and is treated as non-skewed.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096

HotKeyPredicate = Column | None


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeyPredicate:
    """Return a predicate on ``keys`` that matches the hot keys, or ``None`` if there are none.

    This runs one job over just the key columns, so pass a DataFrame that is cheap to scan, such as
    a stored table. The predicate also applies to any DataFrame derived from it.
    """
    return detect_hot_keys_per_key_set(df, keys)[0]


def detect_hot_keys_per_key_set(
    df: DataFrame, *key_sets: Sequence[str]
) -> list[HotKeyPredicate]:
    """Like :func:`detect_hot_keys`, but for several sets of key columns in a single scan."""
    if _estimate_input_bytes(df) < _get_setting(df, SMALL_INPUT_BYTES_SETTING):
        return [None] * len(key_sets)
    threshold = _get_setting(df, HOT_KEY_ROWS_SETTING)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hashes = [xxhash64(*keys) for keys in key_sets]
    hot_key_counts = (
        df.select(*sorted(set().union(*key_sets)))
        .sample(fraction, seed=0)
        .select(posexplode(array(*key_hashes)).alias("key_set", "fingerprint"))
        .groupBy("key_set", "fingerprint")
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS * len(key_sets))
    )
    hot_hashes = [
        [row.fingerprint for row in hot_key_counts if row.key_set == i]
        for i in range(len(key_sets))
    ]
    return [
        column.isin(values) if values else None
        for column, values in zip(key_hashes, hot_hashes)
    ]


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeyPredicate,
) -> DataFrame:
    """Inner join ``skewed_df`` to ``lookup_df``, which has one row per key, salting the hot keys.

    The salt is derived from the input partition ID. This spreads out exact duplicates and, unlike
    a random salt, is deterministic across task retries.
    """
    if hot is None:
        return skewed_df.join(lookup_df, list(keys))
    num_salts = min(get_shuffle_partitions(skewed_df), _MAX_SALTS)
    salt = when(hot, spark_partition_id() % num_salts).otherwise(0)
    salts = sequence(lit(0), when(hot, num_salts - 1).otherwise(0))
    return (
        skewed_df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", explode(salts)), [*keys, "_salt"])
        .drop("_salt")
    )


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Return the number of tasks needed to sort a stored DataFrame, or ``None`` if one is enough.

    AQE sizes partitions by compressed bytes, and readings compress very well. An explicit count
    limits the rows per task instead, and therefore its memory use.
    """
    num_tasks = math.ceil(df.count() / _get_setting(df, ROWS_PER_SORT_SETTING))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(num_tasks / num_cores) * num_cores if num_tasks > 1 else None


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_setting(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df``. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
