"""Format multimodal conversations as training text, using only DataFrame operations.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
:data:`PART_SCHEMA`. A visitor flattens each part: text is escaped, while images, audio and
documents become numbered placeholders, each with metadata for its URI and expanded token count.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

SEGMENT_TURNS = 256

BEGIN = "<s>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"
# Strings that must be escaped in text: the markers above, the placeholder prefix, and the
# instruction markers that common tokenizers treat as special tokens.
SPECIAL_TOKENS = (BEGIN, END, "<|", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Matches the first character of a special token, even if it is already escaped with backslashes.
_SPECIAL_TOKEN_START_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in SPECIAL_TOKENS
)
_SEGMENT_KEYS = ("conv_id", "segment")


def escape(text: Column) -> Column:
    r"""Escape special tokens: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return regexp_replace(text, _SPECIAL_TOKEN_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Unescape special tokens; the exact inverse of :func:`escape`."""
    return regexp_replace(text, rf"({_SPECIAL_TOKEN_START_PATTERN})\\", "$1")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    null_fields = [lit(None)] * 5
    return array(struct(lit("text"), text, *null_fields).cast(PART_SCHEMA))


def segment_index(turn_column: str, segment_turns: int = SEGMENT_TURNS) -> Column:
    """Compute a message's segment index within its conversation from ``turn_column``."""
    return floor(col(turn_column) / segment_turns).alias("segment")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type, one method per type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating null as text and unknown types as documents."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into its ``kind``, escaped ``text``, ``uri`` and expanded ``tokens``.

    Token counts are estimated from patch count for images, duration for audio, page count for
    documents and byte length for text. Attachments without a valid size use ``unsized_tokens``.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        tokens = ceil(octet_length(text) / self.bytes_per_token)
        return self._piece("text", escape(text), lit(None), tokens)

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._attachment(
            "image", part, when(patches_x > 0, patches_x * patches_y)
        )

    def audio(self, part: Column) -> Column:
        return self._attachment("audio", part, part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def _attachment(self, part_type: str, part: Column, size: Column) -> Column:
        tokens = when((size > 0) & (size < 2**31), ceil(size)).otherwise(
            self.unsized_tokens
        )
        return self._piece(part_type, lit(None), part["uri"], tokens)

    @staticmethod
    def _piece(part_type: str, text: Column, uri: Column, tokens: Column) -> Column:
        flat_part = struct(lit(part_type), text, uri, tokens)
        return flat_part.cast("struct<kind:string,text:string,uri:string,tokens:long>")


def format_chats(
    messages: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format each conversation as ``<s>``, then ``<|turn|>role<|content|>parts</s>`` per message.

    Parts are joined with newlines, and attachments appear as ``<|image_1|>``, ``<|audio_2|>`` and
    so on. A new ``segment``, with its own row, starts every ``segment_turns`` turn numbers, so a
    very long conversation is distributed across tasks without being truncated.

    Returns ``conv_id``, ``segment``, ``n_turns``, ``formatted``, ``loss_spans`` (``start`` and
    ``end`` of each text part from ``trained_role``), ``attachments`` (``start``, ``end``, ``turn``,
    ``kind``, ``uri`` and ``tokens`` of each placeholder) and ``expanded_tokens`` (over all parts).
    Offsets are zero-based code point positions in ``formatted``, and ends are exclusive.

    Null roles, null text and messages without parts are treated as empty. Null turns sort last.
    Messages with the same turn are all kept, ordered by role and parts. Null ids are grouped into
    one conversation. Other columns are ignored, and empty input returns no rows.
    """
    rendered_parts = _render_parts(
        _flatten_messages(messages, flattener, segment_turns)
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_text = col("kind") == "text"
    return rendered_parts.groupBy(*_SEGMENT_KEYS).agg(
        F.max("message").cast("long").alias("n_turns"),
        array_join(collect_sorted(lit(True), "piece")["piece"], "").alias("formatted"),
        collect_sorted(is_text & (col("role") == trained_role), "end").alias(
            "loss_spans"
        ),
        collect_sorted(~is_text, "end", "turn", "kind", "uri", "tokens").alias(
            "attachments"
        ),
        F.sum("tokens").alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, CONTENT, 1)
        text = substring_index(substring_index(turn, CONTENT, -1), END, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, re.escape(TURN)), lambda _, i: i > 0), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the substring for each of ``spans``."""
    return transform(
        spans,
        lambda span: unescape(
            substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _flatten_messages(
    messages: DataFrame, flattener: PartFlattener, segment_turns: int
) -> DataFrame:
    """Explode to one row per part, with its per-segment ``message`` number and index ``place``."""
    parts = when(F.size("parts") > 0, col("parts")).otherwise(text_parts(lit("")))
    message_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("turn", "role", "parts")
    return (
        messages.select(
            "conv_id",
            segment_index("turn", segment_turns),
            col("turn").cast("long"),
            coalesce("role", lit("")).alias("role"),
            parts.alias("parts"),
        )
        .withColumns(
            {"message": row_number().over(message_window), "n_parts": F.size("parts")}
        )
        .select("*", posexplode("parts").alias("place", "part"))
        .withColumn("flat", flattener.visit(col("part")))
        .select(*_SEGMENT_KEYS, "turn", "role", "message", "place", "n_parts", "flat.*")
    )


def _render_parts(parts: DataFrame) -> DataFrame:
    """Add each part's rendered text (``piece``) and its body's ``start`` and ``end`` offsets."""
    running_window = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("message", "place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attachment_number = count_if(col("kind") != "text").over(running_window)
    body = coalesce("text", format_string("<|%s_%d|>", "kind", attachment_number))

    turn_marker = when(col("message") == 1, BEGIN + TURN).otherwise(TURN)
    header = concat(turn_marker, escape(col("role")), lit(CONTENT))
    prefix = when(col("place") == 0, header).otherwise("\n")
    suffix = when(col("place") == col("n_parts") - 1, END).otherwise("")
    return (
        parts.withColumn("text", body)
        .withColumns(
            {"piece": concat(prefix, "text", suffix), "length": length("text")}
        )
        .withColumn("end", F.sum(length("piece")).over(running_window) - length(suffix))
        .withColumn("start", col("end") - col("length"))
    )
