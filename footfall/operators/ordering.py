"""Order-dependent operators that stay parallel on skewed data.

Non-skewed keys use a plain window. Hot keys are range-partitioned into consecutive slices of the
sort order. Each slice is reduced to a partial aggregate, and the partials of all preceding slices
are combined with a window inside the current slice. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from footfall.operators.skew import HotKeyPredicate, get_shuffle_partitions
from footfall.sources.scratch import materialize

SortOrder = Sequence[Column | str]
_Transform = Callable[[DataFrame], DataFrame]

_COPIES_PER_CHUNK = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is 0 over an empty frame."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum, which is null over an empty frame."""
    return RunningAggregate(value, F.min, least)


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null over an empty frame."""
    return RunningAggregate(value, F.max, greatest)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    folds: Mapping[str, RunningAggregate],
    hot: HotKeyPredicate,
) -> DataFrame:
    """Add a column for each running aggregate in ``folds``, per key, excluding the current row."""

    def apply_window(df: DataFrame) -> DataFrame:
        window = _preceding_rows_window(keys, order)
        return df.withColumns(
            {
                name: agg.combine(lit(None), agg.aggregate(agg.value).over(window))
                for name, agg in folds.items()
            }
        )

    return _route_by_skew(
        rows, hot, apply_window, lambda df: _aggregate_in_slices(df, keys, order, folds)
    )


def add_row_numbers(
    rows: DataFrame, order: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Add consecutive, globally ordered row numbers without a single-partition sort."""
    numbered_df = _aggregate_in_slices(rows, (), order, {name: total(lit(1))})
    return numbered_df.withColumn(name, col(name) + start)


def with_lag_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeyPredicate,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each key and a ``previous_<column>`` lag per order column.

    Exact duplicates are kept and get consecutive positions. ``num_partitions``, if given, sets the
    partition count for non-skewed keys.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return (df.repartition(num_partitions, *keys) if num_partitions else df).select(
            "*",
            row_number().over(window).cast("long").alias("position"),
            *[lag(column).over(window).alias(f"previous_{column}") for column in order],
        )

    def apply_sliced_window(df: DataFrame) -> DataFrame:
        # Range partitioning cannot split duplicates, so collapse them into one row with a count.
        distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
        aggregates = {
            "_before": total(col("_copies")),
            "_last": highest(struct(*order)),
        }
        expanded_df = _expand_copies(
            _aggregate_in_slices(distinct_df, keys, order, aggregates), df.columns
        )
        previous = when(col("_copy") == 0, col("_last")).otherwise(struct(*order))
        return expanded_df.select(
            *df.columns,
            (col("_before") + col("_copy") + 1).alias("position"),
            *[previous[column].alias(f"previous_{column}") for column in order],
        )

    return _route_by_skew(rows, hot, apply_window, apply_sliced_window)


def _route_by_skew(
    rows: DataFrame,
    hot: HotKeyPredicate,
    default_fn: _Transform,
    hot_key_fn: _Transform,
) -> DataFrame:
    if hot is None:
        return default_fn(rows)
    return default_fn(rows.filter(~hot)).unionByName(hot_key_fn(rows.filter(hot)))


def _preceding_rows_window(keys: Sequence[str], order: SortOrder):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled. Materialize to keep slice IDs consistent across both reads
    # below, and across task retries after an executor is lost.
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, "slices")
    slice_keys = [*keys, "_slice"]

    partial_aggs = sliced_df.groupBy(*slice_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in folds.items()]
    )
    # This window has one row per slice, so its size is bounded by the shuffle partition count.
    prefix_aggs = partial_aggs.withColumns(
        {
            name: agg.aggregate(col(name)).over(
                _preceding_rows_window(keys, ["_slice"])
            )
            for name, agg in folds.items()
        }
    )
    slice_window = _preceding_rows_window(slice_keys, order)
    return (
        sliced_df.join(prefix_aggs, slice_keys)
        .withColumns(
            {
                name: agg.combine(
                    col(name), agg.aggregate(agg.value).over(slice_window)
                )
                for name, agg in folds.items()
            }
        )
        .select(*rows.columns, *folds)
    )


def _expand_copies(rows: DataFrame, identity_cols: Sequence[str]) -> DataFrame:
    """Explode each row into ``_copies`` rows, indexed by ``_copy``, in chunks of bounded size."""
    last_index = col("_copies") - 1
    chunks = rows.withColumn(
        "_chunk", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    # An explicit partition count stops AQE from coalescing the unexpanded chunks into one task.
    num_partitions = get_shuffle_partitions(rows)
    chunk_end = least(last_index, col("_chunk") + _COPIES_PER_CHUNK - 1)
    return chunks.repartition(num_partitions, *identity_cols, "_chunk").withColumn(
        "_copy", explode(sequence("_chunk", chunk_end))
    )
