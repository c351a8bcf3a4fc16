"""PII detection in text using only DataFrame operations.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
raise or lower their score. No shuffle is needed, and the cost is roughly linear in text length
regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    when,
)

from footfall.llm.expressions import array_sum, let, running_totals, sanitize_text

CONTEXT_CHARS = 40
CUE_BONUS, DOUBT_PENALTY = 0.3, 0.2
# Keywords suggesting that a nearby number is a false positive.
NEGATIVE_CONTEXT_PATTERN = (
    "order|invoice|tracking|serial|version|build|isbn|sku|part|example|sample|dummy"
)

_MARK, _MARK_STAND_IN = "\x00", "\x01"
_CONTEXT_PIECES = 5


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Return whether ``match`` has 13 to 19 digits and a valid Luhn check digit."""

    def weight_digit(char: Column, index: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = array_sum(
        transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    )
    return length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """Return whether ``match`` has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(....)(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex that must not match the empty string, and ``confirms`` validates a
    match. A valid span gets ``score``, plus a bonus if a keyword from ``cues`` appears nearby.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    confirms: Callable[[Column], Column] | None = None


_PHONE_CONTEXT_PATTERN = "phone|telephone|tel|mobile|cell|call|fax"

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows in Java's regex engine on long runs of letters or digits.
# These four kinds score high enough to pass the default threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        "ip|address|host|client",
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        0.7,
        "card|credit|debit|visa|payment",
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_PATTERN,
        _has_phone_length,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        "iban|account|bank|transfer",
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        "ssn|social security|taxpayer",
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        "(?![.-]?[0-9])",
        0.3,
        _PHONE_CONTEXT_PATTERN,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each match.

    Offsets are zero-based code point positions, with an exclusive end. Spans follow the order of
    ``recognizers``, then start offset. Each kind yields its leftmost non-overlapping matches, and
    substrings of a match that fails validation are not retried. Different kinds may overlap.

    Null or empty text yields no spans. All rows, including duplicates, and all columns are
    preserved, except that an existing ``spans`` column is replaced.
    """

    def find_all_spans(text: Column) -> Column:
        spans = concat(*[_find_spans(text, recognizer) for recognizer in recognizers])
        return F.filter(spans, lambda span: span.score >= min_score)

    clean_text = replace(sanitize_text(text_column), lit(_MARK), lit(_MARK_STAND_IN))
    return docs.withColumn("spans", let(clean_text, find_all_spans))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Split the text into alternating gaps and matches, and derive offsets from their lengths."""

    def build_spans(segments: Column, ends: Column) -> Column:
        def build_span(segment: Column, index: Column) -> Column:
            is_valid = (
                recognizer.confirms(segment) if recognizer.confirms else lit(True)
            )
            span = struct(
                lit(recognizer.kind).alias("kind"),
                ends[index - 1].alias("start"),
                ends[index].alias("end"),
                let(
                    _extract_context(segments, index),
                    lambda context: _score_match(context, recognizer),
                ).alias("score"),
            )
            return when((index % 2 == 1) & is_valid, span)

        return F.filter(transform(segments, build_span), lambda span: span.isNotNull())

    def segments_to_spans(segments: Column) -> Column:
        ends = running_totals(transform(segments, lambda segment: length(segment)))
        return let(ends, lambda bound_ends: build_spans(segments, bound_ends))

    delimited = regexp_replace(text, recognizer.pattern, f"{_MARK}$0{_MARK}")
    spans = let(split(delimited, _MARK), segments_to_spans)
    return when(text.rlike(recognizer.pattern), spans).otherwise(array())


def _extract_context(segments: Column, index: Column) -> Column:
    """Return the text on each side of segment ``index``, crossing at most two other matches."""
    n_before = least(index, lit(_CONTEXT_PIECES))
    before = array_join(F.slice(segments, index - n_before + 1, n_before), "")
    after = array_join(F.slice(segments, index + 2, _CONTEXT_PIECES), "")
    sides = substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), substring(
        after, 1, CONTEXT_CHARS
    )
    return concat_ws("\n", *sides)


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)(?<![\w.@])(?:{keywords})s?\b").cast("int")

    adjustment = CUE_BONUS * has_keyword(recognizer.cues) - DOUBT_PENALTY * has_keyword(
        NEGATIVE_CONTEXT_PATTERN
    )
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 4)
