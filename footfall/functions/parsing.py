"""Strict parsers for numbers, dates and times in string columns.

Spark's casts are too lenient for counters: they parse ``12d`` as 12, ``NaN`` as a number and an
empty time as midnight. These parsers validate the format first and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    floor,
    get,
    lit,
    replace,
    reverse,
    substring,
    when,
)

_DIGITS_PATTERN = r"\A[0-9]{1,30}+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and both infinities; Spark orders NaN above every other number."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def is_number(text: Column) -> Column:
    """Check for a finite ASCII decimal; sign, fraction, exponent and padding are allowed."""
    # Fast path: nearly all counters are plain digits, which need neither the full regex nor a cast.
    return text.rlike(_DIGITS_PATTERN) | (
        text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double"))
    )


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, or return null if it is invalid."""
    return when(is_number(text), text.try_cast("double"))


def to_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, or return null if it is not a valid date."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def is_unreadable_day(text: Column) -> Column:
    """Check whether text fails to parse as a date. Returns false for null."""
    return text.isNotNull() & to_day(text).isNull()


def is_time_of_day(text: Column) -> Column:
    """Check whether text is exactly ``HH:mm:ss``, from 00:00:00 to 23:59:59."""
    return text.rlike(_TIME_PATTERN)


def seconds_of_day(text: Column) -> Column:
    """Convert a time validated by :func:`is_time_of_day` to seconds since midnight."""
    hhmmss = replace(text, lit(":"), lit("")).try_cast("int")
    return floor(hhmmss / 10_000) * 3600 + floor(hhmmss / 100) % 100 * 60 + hhmmss % 100


def get_last_value(entries: Column, key: str) -> Column:
    """Return the last value for ``key`` in an array of key-value pairs, or null if absent."""
    position_from_end = array_position(reverse(entries["key"]), key).cast("int")
    return get(entries["value"], array_size(entries) - position_from_end)
