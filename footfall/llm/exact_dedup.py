"""Sort-based exact deduplication, using only DataFrame operations.

The normalised bytes are range-partitioned on sampled bounds. Spark's external sort makes equal
texts adjacent within a range, and each text is compared in full with the previous one. Digests only
determine a text's range, so a hash collision never merges two different texts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    get,
    lag,
    lit,
    ntile,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    substring,
    when,
    xxhash64,
)

from footfall.llm.expressions import choose_num_ranges, find_range_index, string_array
from footfall.sources.scratch import materialize

_ROWS_PER_RANGE = 100_000
_SAMPLES_PER_RANGE = 20
_PREFIX_BYTES = 8


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming the ends."""
    # Single spaces need no change, so skipping them saves one replacement per word.
    return regexp_replace(text, r"[\x09-\x0D ](?:[\x09-\x0D ]++|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents by normalised text and mark the smallest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text) for every row of ``docs``; other columns are ignored. Ids may have any orderable type.

    Null text is treated as empty, and null ids sort last. Duplicate rows are counted separately,
    and exactly one row per group is ``kept``. Empty input returns no rows.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    texts = docs.select(col(id_column).alias("doc_id"), text.alias("text"))

    n_rows = texts.count()
    n_ranges = choose_num_ranges(texts, n_rows, _ROWS_PER_RANGE)
    sample = texts.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1)), seed=0
    )
    bounds = _compute_range_bounds(_with_sort_key(sample, normalise), n_ranges)

    runs = materialize(
        _group_within_ranges(_with_sort_key(texts, normalise), bounds), "runs"
    )
    return runs.join(
        broadcast(_merge_boundary_groups(runs)), ["range", "run"], "left"
    ).select(
        "doc_id",
        coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "size").alias("group_size"),
        (col("opens_run") & coalesce("leads_group", lit(True))).alias("kept"),
        "text_sha256",
    )


def _with_sort_key(df: DataFrame, normalise: Callable[[Column], Column]) -> DataFrame:
    """Add a compact ``key`` for range partitioning.

    The key starts with the text's leading bytes. The digest then distributes texts with a common
    prefix, and the id hash acts as a salt so that a large duplicate group can span ranges.
    """
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    return (
        df.select("doc_id", normalise(col("text")).cast("binary").alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("content_key", concat(prefix, "text_sha256"))
        .withColumn("key", concat("content_key", F.hex(xxhash64("doc_id"))))
    )


def _compute_range_bounds(sample: DataFrame, n_ranges: int) -> list[str]:
    """Return up to ``n_ranges - 1`` keys that split the bounded-size sample into equal parts."""
    buckets = sample.select(
        "key", ntile(n_ranges).over(Window.orderBy("key")).alias("part")
    )
    lower_bounds = (
        buckets.filter(col("part") > 1).groupBy("part").agg(F.min("key").alias("key"))
    )
    return sorted(row.key for row in lower_bounds.collect())


def _group_within_ranges(keyed_df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Sort each range and number its runs of equal texts.

    The text is dropped, except on the first row of a run that may continue in an adjacent range.
    """
    bounds_array = string_array(bounds)
    range_bounds = array(
        get(bounds_array, col("range") - 1), get(bounds_array, col("range"))
    )
    at_boundary = exists(
        range_bounds, lambda bound: bound.startswith(col("content_key"))
    )

    sort_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id")
    )
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    return (
        keyed_df.withColumn("range", find_range_index(col("key"), bounds))
        .select(
            "range", "content", "doc_id", "text_sha256", at_boundary.alias("at_border")
        )
        .repartitionById(len(bounds) + 1, "range")
        .select(
            "*",
            row_number().over(sort_window).alias("position"),
            (~col("content").eqNullSafe(lag("content").over(sort_window))).alias(
                "opens_run"
            ),
        )
        .withColumn(
            "content", when(col("opens_run") & col("at_border"), col("content"))
        )
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "size": count("*").over(run_window),
            }
        )
        .drop("at_border", "position")
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """Merge runs that are split across range boundaries. Each range has at most two."""
    group_window = Window.partitionBy("content")
    rank = row_number().over(group_window.orderBy(asc_nulls_last("keep_id"), "range"))
    return runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("keep_id").over(group_window).alias("whole_keep_id"),
        F.sum("size").over(group_window).alias("whole_size"),
        (rank == 1).alias("leads_group"),
    )
