"""Main text extraction by diffing each web page against its neighbours in URL order.

Pages on one host that are adjacent in URL order share a template. Each page's lines are aligned
with those of its neighbours by longest common subsequence, and shared lines are removed. Two
safeguards prevent removing article content:

* A neighbour that shares most of the article is treated as a near-duplicate and ignored.
* Articles can share a sentence by chance, so an article line is removed only if there are several
  neighbours and all of them contain it.

Reader comments and adverts vary between pages, but their headings do not, so an entire panel
outside the article is removed if its first line is shared.

Diffing cannot detect varying boilerplate without a heading, or any on a single-page host. A final
pass drops lines that the markup identifies as boilerplate or places outside a declared article.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lower,
    lpad,
    regexp_extract,
    sequence,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.expressions import choose_num_ranges, find_range_index, sanitize_text
from footfall.llm.html_lines import FURNITURE, PLAIN, Line, parse_lines
from footfall.operators.ordering import add_row_numbers

# Minimum number of neighbours that must all share an article line for it to count as template.
MIN_NEIGHBOURS = 4

_PAGES_PER_RANGE = 50_000
_MIN_PAGES_PER_RANGE = 64
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
# Columnar representation of a page's lines, with the line texts joined by newlines.
_LINES_TYPE = pa.struct(
    {
        "text": pa.string(),
        "signatures": pa.list_(pa.int64()),
        "zones": pa.list_(pa.int8()),
        "boxes": pa.list_(pa.int32()),
        "panels": pa.list_(pa.int32()),
    }
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_shared": pa.int64(), "n_marked": pa.int64()}
)


def extract_main_text(pages: DataFrame, window_radius: int = 3) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``), one block per line.

    Each page is compared with the ``window_radius`` pages before and after it on its host. Returns
    ``page_id``, ``url``, ``text``, ``n_shared`` (lines removed as shared) and ``n_marked`` (further
    lines dropped based on markup) for every row; other columns are ignored. Pages are parsed before
    the single shuffle, and a large host is spread over many tasks without changing any page's
    neighbours.

    Null HTML yields empty text. A page without a host has no neighbours. Pages with the same URL
    are ordered by id, and duplicate rows are preserved. Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_LINES_TYPE))
    def parse_html(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_lines_to_columns(parse_lines(html.as_py())) for html in htmls],
            _LINES_TYPE,
        )

    @arrow_udf(from_arrow_type(_EXTRACTION_TYPE))
    def diff_pages(page_lines: pa.Array, neighbour_signatures: pa.Array) -> pa.Array:
        pairs = (
            (_columns_to_lines(**page.as_py()), sigs.as_py())
            for page, sigs in zip(page_lines, neighbour_signatures)
        )
        return pa.array(
            [remove_boilerplate(lines, neighbours) for lines, neighbours in pairs],
            _EXTRACTION_TYPE,
        )

    host = lower(regexp_extract(sanitize_text("url"), _URL_PATTERN, 1))
    path = regexp_extract(sanitize_text("url"), _URL_PATTERN, 2)
    sort_key = concat_ws(" ", host, path, lpad(col("page_id").cast("string"), 40, "0"))
    parsed_pages = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        translate(sort_key, "\n", " ").alias("place"),
        parse_html(sanitize_text("html")).alias("lines"),
    )

    host_window = Window.partitionBy("range", "host").orderBy("place", "lines.text")
    signatures = collect_list(when(col("host") != "", col("lines.signatures")))
    signatures_by_side = [
        signatures.over(host_window.rowsBetween(*frame))
        for frame in ((-window_radius, -1), (1, window_radius))
    ]
    return (
        _partition_with_overlap(parsed_pages, window_radius)
        .withColumn("neighbours", concat(*signatures_by_side))
        .where(col("range") == col("home"))
        .select("page_id", "url", diff_pages("lines", "neighbours").alias("extract"))
        .select("page_id", "url", "extract.*")
    )


def remove_boilerplate(
    lines: Sequence[Line], neighbours: Sequence[Sequence[int]]
) -> tuple[str, int, int]:
    """Remove a page's boilerplate, given the line signatures of its neighbours.

    Returns the main text, the number of lines removed as shared, and the number dropped by markup.
    """
    signatures = [line.signature for line in lines]
    overlaps = [
        set(longest_common_subsequence(signatures, neighbour))
        for neighbour in neighbours
    ]
    top_zone = max([PLAIN, *(line.zone for line in lines)])
    article = _find_article_lines(lines, overlaps, top_zone)

    def count_chars(indices: set[int]) -> int:
        return sum(len(lines[i].text) for i in indices)

    valid_overlaps = [
        overlap
        for overlap in overlaps
        if 2 * count_chars(overlap & article) <= count_chars(article)
    ]
    template = set().union(*valid_overlaps) - article
    panels = [range(i, i + lines[i].panel) for i in template]
    template.update(*filter(article.isdisjoint, panels))
    if len(valid_overlaps) >= MIN_NEIGHBOURS:
        template |= set.intersection(*valid_overlaps)
    remaining = [line for i, line in enumerate(lines) if i not in template]
    content_lines = [line.text for line in remaining if line.zone == top_zone]
    return "\n".join(content_lines), len(template), len(remaining) - len(content_lines)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return indices in ``left`` of a longest common subsequence, in linear space (Hirschberg)."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    if len(left) <= 1 or left == right:
        return indices
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    first = longest_common_subsequence(left[:mid], right[:split])
    second = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in first] + [indices[mid + i] for i in second]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (values == value))
        )
    return row


def _find_article_lines(
    lines: Sequence[Line], overlaps: Sequence[set[int]], top_zone: int
) -> set[int]:
    """Return line indices of the declared article, or else the container with most unique text."""
    if top_zone > PLAIN:
        return {i for i, line in enumerate(lines) if line.zone == top_zone}
    match_counts = Counter(i for overlap in overlaps for i in overlap)
    container_scores = Counter()
    for i, line in enumerate(lines):
        if line.zone != FURNITURE:
            # Text shared by all neighbours keeps a small weight, in case they are all duplicates.
            container_scores[line.box] += len(line.text) * (
                len(overlaps) + 0.5 - match_counts[i]
            )
    best_container = max(container_scores, key=container_scores.get, default=None)
    return {
        i
        for i, line in enumerate(lines)
        if line.box == best_container and line.zone != FURNITURE
    }


def _partition_with_overlap(pages: DataFrame, overlap: int) -> DataFrame:
    """Range-partition by ``place``, replicating pages near a boundary into the adjacent range."""
    n_pages = pages.count()
    n_ranges = choose_num_ranges(pages, n_pages, _PAGES_PER_RANGE)
    range_size = max(
        math.ceil(n_pages / n_ranges), _MIN_PAGES_PER_RANGE, 2 * overlap + 1
    )

    # Collect three sort keys per boundary: at the boundary and ``overlap`` pages to either side.
    ranked = add_row_numbers(
        pages.select("place").distinct(), ["place"], "rank", start=overlap
    )
    offset = (col("rank") % range_size).alias("step")
    bounds = ranked.where(
        (col("rank") >= range_size) & offset.isin(0, overlap, 2 * overlap)
    )
    bounds = sorted(bounds.select("rank", offset, "place").collect())

    def get_range_index(offset: int) -> Column:
        return find_range_index(
            col("place"), [row.place for row in bounds if row.step == offset]
        )

    return (
        pages.withColumn("home", get_range_index(overlap))
        .withColumn(
            "range", explode(sequence(get_range_index(2 * overlap), get_range_index(0)))
        )
        .repartitionById(n_ranges, "range")
    )


def _lines_to_columns(lines: Sequence[Line]) -> tuple:
    texts, *other_columns = zip(*lines) if lines else [()] * len(Line._fields)
    return "\n".join(texts), *other_columns


def _columns_to_lines(text: str, **other_columns: list[int]) -> list[Line]:
    return list(map(Line, text.split("\n"), *other_columns.values()))
