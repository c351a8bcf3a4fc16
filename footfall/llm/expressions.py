"""Column expressions shared by the text operators. All of them run inside the JVM."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    transform,
    when,
)

from footfall.operators.skew import get_shuffle_partitions

# Range bounds are embedded in the query plan, so their number is capped. Past the cap, ranges grow.
MAX_RANGES = 65_536


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an accumulator would copy it for every element. A Hillis-Steele scan, which adds
    the element 1, 2, 4, ... positions back, takes ``n log n`` steps instead.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(levels, values, scan_step)

    return let(numbers.cast("array<long>"), scan)


def choose_num_ranges(df: DataFrame, n_rows: int, rows_per_range: int) -> int:
    """Choose a range count: at least one per shuffle partition, capped at ``MAX_RANGES``."""
    return min(
        MAX_RANGES, max(get_shuffle_partitions(df), math.ceil(n_rows / rows_per_range))
    )


def string_array(values: Sequence[str]) -> Column:
    """Build a constant string array from a single literal. Values must not contain newlines."""
    return (
        split(lit("\n".join(values)), "\n") if values else array().cast("array<string>")
    )


def find_range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = string_array(bounds)
    steps = [1 << level for level in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)
