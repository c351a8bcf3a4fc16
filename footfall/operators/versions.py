"""Compute the change history of the ridership series across all landing days in a single pass."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    col,
    desc,
    element_at,
    explode,
    getbit,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import clock
from footfall.operators.ordering import (
    add_running_aggregates,
    highest,
    lowest,
    with_lag_columns,
)
from footfall.operators.readings import READING_ORDER, SPIKE_LIMIT, group_key
from footfall.operators.skew import HotKeyPredicate
from footfall.schemas import DEVICE_KEY_COLUMNS, SERIES_KEY_COLUMNS

# Decimal sums are exact, so a reverted value compares equal to the original.
_EXACT_DECIMAL_TYPE = "decimal(17, 12)"


def compute_changes_by_landing_day(
    readings: DataFrame,
    landing_days: Sequence[dt.date],
    hot: HotKeyPredicate,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the new ``ridership_4h`` (null if deleted) of each series row changed on ``valid_from``.

    ``readings`` must be clean and include ``received_at``. ``landing_days`` are the sorted days to
    report on. Readings that landed on any other day are treated as the initial state (step 0).
    """
    step = array_position(lit(list(landing_days)), clock.day_of("received_at"))
    step_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("step")
    running_total = when(
        F.sum("n_kept").over(step_window) > 0, F.sum("ridership").over(step_window)
    )

    # Most intervals never change once their reading lands. Only the rest need a predecessor search.
    intervals = _with_final_predecessor(
        readings.withColumn("step", step), hot, num_partitions
    )
    unrevised_df = intervals.filter(~col("is_revised")).select(
        group_key(),
        "later.datetime",
        "later.step",
        _valid_delta().alias("ridership"),
        lit(1).alias("n_kept"),
    )
    return (
        unrevised_df.dropna(subset="ridership")
        .unionByName(_revisions(intervals, len(landing_days), hot))
        .groupBy(*SERIES_KEY_COLUMNS, "step")
        .agg(F.sum("ridership").alias("ridership"), F.sum("n_kept").alias("n_kept"))
        .withColumn("value", running_total)
        .withColumn("changed", ~col("value").eqNullSafe(lag("value").over(step_window)))
        .filter(col("changed") & (col("step") > 0))
        .select(
            *SERIES_KEY_COLUMNS,
            element_at(lit(list(landing_days)), col("step").cast("int")).alias(
                "valid_from"
            ),
            col("value").cast("double").alias("ridership_4h"),
        )
    )


def _valid_delta() -> Column:
    """Return the ridership delta from ``earlier`` to ``later``, or null if negative or a spike."""
    later, earlier = col("later"), col("earlier")
    ridership = (later["entries"] - earlier["entries"]) + (
        later["exits"] - earlier["exits"]
    )
    return when((ridership >= 0) & (ridership < SPIKE_LIMIT), ridership).cast(
        _EXACT_DECIMAL_TYPE
    )


def _with_final_predecessor(
    readings: DataFrame, hot: HotKeyPredicate, num_partitions: int | None
) -> DataFrame:
    """Pair each reading (``later``) with its predecessor (``earlier``) once all data has landed.

    ``is_overtaken`` flags a late arrival, meaning a subsequent reading landed before it.
    ``is_revised`` flags a reading whose predecessor is a late arrival. Among duplicates that land
    together, only the first can be flagged, since no reading can sort between them.
    """
    order = [*READING_ORDER, "step"]
    step = col("step")
    lagged_df = with_lag_columns(
        readings.select(*DEVICE_KEY_COLUMNS, *order),
        DEVICE_KEY_COLUMNS,
        order,
        hot,
        num_partitions,
    )
    lagged_df = add_running_aggregates(
        lagged_df,
        DEVICE_KEY_COLUMNS,
        [desc("position")],
        {"soonest": lowest(step)},
        hot,
    )
    earlier = struct(*[col(f"previous_{column}").alias(column) for column in order])
    later = struct(*order)
    min_step = least(step, "soonest")
    is_first_occurrence = ~earlier.eqNullSafe(later)
    return lagged_df.select(
        *DEVICE_KEY_COLUMNS,
        when(col("position") > 1, earlier).alias("earlier"),
        later.alias("later"),
        (is_first_occurrence & (step > min_step)).alias("is_overtaken"),
        (is_first_occurrence & (zeroifnull("previous_step") > min_step)).alias(
            "is_revised"
        ),
    )


def _revisions(intervals: DataFrame, num_steps: int, hot: HotKeyPredicate) -> DataFrame:
    """Compute the per-step adjustments to ``ridership`` and ``n_kept`` for revised readings.

    A revised reading's only possible predecessors are the consecutive late arrivals before it and
    the reading immediately before those.
    """
    is_revised = col("is_revised")
    current_reading = struct(col("later").alias("reading"), is_revised)
    boundary_reading = struct(
        when(~is_revised, col("earlier")).alias("reading"), is_revised
    )
    candidate_readings = (
        intervals.filter(col("is_overtaken") | is_revised)
        .select(*DEVICE_KEY_COLUMNS, inline(array(current_reading, boundary_reading)))
        .filter(col("reading").isNotNull())
        .groupBy(*DEVICE_KEY_COLUMNS, "reading")
        .agg(F.max(is_revised).alias("is_revised"))
        .select(
            *DEVICE_KEY_COLUMNS,
            col("reading").withField("is_revised", is_revised).alias("reading"),
        )
    )
    step_window = Window.partitionBy(*DEVICE_KEY_COLUMNS, "later").orderBy("step")

    def diff_from_previous_step(value: Column) -> Column:
        return value - zeroifnull(lag(value).over(step_window))

    return (
        _build_candidate_intervals(candidate_readings, num_steps, hot)
        .filter("later.is_revised")
        .groupBy(*DEVICE_KEY_COLUMNS, "later", "step")
        .agg(F.max("earlier").alias("earlier"))
        .withColumn("earlier", F.max("earlier").over(step_window))
        .select(
            group_key(),
            "later.datetime",
            "step",
            diff_from_previous_step(zeroifnull(_valid_delta())).alias("ridership"),
            diff_from_previous_step(_valid_delta().isNotNull().cast("int")).alias(
                "n_kept"
            ),
        )
    )


def _build_candidate_intervals(
    readings: DataFrame, num_steps: int, hot: HotKeyPredicate
) -> DataFrame:
    """Return pairs of ``earlier`` and ``later`` readings that may be adjacent from ``step`` onward.

    At any step, a reading's actual predecessor is the nearest candidate paired with it so far.

    When a reading lands, it is paired with its nearest neighbours from the same step and from
    earlier steps. The earlier steps decompose into one block per set bit of its step number, so the
    search needs one window per bit, whereas a full replay would need one per step.
    """
    reading = col("reading")
    level = col("level")
    step = col("reading.step")
    is_same_step = level < 0
    is_upper_half = getbit(step, greatest(level, lit(0))) == 1
    candidate = when(is_same_step | ~is_upper_half, reading)
    keys = [*DEVICE_KEY_COLUMNS, "level", "block"]
    df = readings.withColumn(
        "level", explode(lit(list(range(-1, num_steps.bit_length()))))
    )
    df = df.withColumn("block", call_function("shiftright", step, level + 1))
    df = add_running_aggregates(
        df, keys, [reading], {"before": highest(candidate)}, hot
    )
    df = add_running_aggregates(
        df, keys, [reading.desc()], {"after": lowest(candidate)}, hot
    )

    def make_pair(earlier: Column, later: Column) -> Column:
        return struct(earlier.alias("earlier"), later.alias("later"))

    pairs = array(make_pair(col("before"), reading), make_pair(reading, col("after")))
    return (
        df.filter(is_same_step | is_upper_half)
        .select(*DEVICE_KEY_COLUMNS, step, inline(pairs))
        .dropna()
    )
