"""Strict parsing of JSON documents stored in a string column."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, MapType

from footfall.schemas import TEXT, build_schema

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that it cannot collide with a key in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# JSON numbers that Spark would reformat: fractions, exponents and negative zero.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0"
)


def parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Parse text that must be exactly one JSON value of type ``data_type``.

    On its own, ``from_json`` ignores trailing content and accepts a single object as a one-element
    array. Wrapping the text in an envelope object prevents both. The envelope must have exactly one
    other key, the sentinel, so the text cannot inject fields or close it early.
    Store the result in a column so that it is parsed only once, and unwrap it with
    :func:`get_parsed_value`.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    envelope_schema = build_schema(
        **{_SENTINEL: MapType(TEXT, data_type)}, malformed=TEXT
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "malformed"}
    return from_json(wrapped, envelope_schema, options)


def get_parsed_value(parsed: Column) -> Column:
    """Return the value of a parsed document, or null if any part of it was malformed."""
    has_expected_keys = map_keys(parsed[_SENTINEL]) == lit(["value", _SENTINEL])
    return when(
        has_expected_keys & parsed["malformed"].isNull(), parsed[_SENTINEL]["value"]
    )


def may_have_reformatted_numbers(
    text: Column, objects: Column, fields: Sequence[str]
) -> Column:
    """Check whether parsing ``text`` into ``objects`` may have reformatted an unquoted number.

    When parsing numbers as strings, Spark returns ``1e3`` as ``1000.0``, ``-0`` as ``0`` and
    ``1e400`` as ``"Infinity"``.
    """
    values = concat_ws("|", lit(""), *[objects[field] for field in fields], lit(""))
    # A regex scan costs as much as parsing the document, so first check the parsed values for
    # signs of reformatting. Ignore the decimal point in a timestamp's fractional seconds.
    is_candidate = replace(values, lit(":00.")).contains(".") | values.contains("|0|")
    is_candidate |= values.contains("Infinity")
    return is_candidate & text.rlike(
        rf":\s*+(?:{_REFORMATTED_NUMBER_PATTERN})\s*+[,}}]"
    )


def quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote the numbers in ``fields`` that Spark would reformat, so they are parsed verbatim."""
    field_pattern = "|".join(re.escape(field) for field in fields)
    pattern = (
        rf'("(?:{field_pattern})"\s*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})(?=\s*+[,}}])'
    )
    return regexp_replace(text, pattern, '$1"$2"')
