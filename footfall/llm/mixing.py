"""Mixing of corpus sources to target weights by systematic sampling.

Within each source, expected copy counts are accumulated from a single random offset, and a document
is emitted once for each integer that its interval of the running sum crosses. Documents are sorted
by size, so a source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.expressions import sanitize_text
from footfall.operators.ordering import add_running_aggregates, add_row_numbers, total
from footfall.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for expected copy counts, so that sums do not depend on the order of addition.
_COPY_SCALE = 1 << 24


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(
        *[lit(item) for name, w in weights.items() for item in (name, float(w))]
    )
    weight = try_element_at(weight_map.cast("map<string,double>"), "source")
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(default)))


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_numbers(sources, [asc_nulls_last("source")], "rank")
        weight = lit([float(w) for w in cycle])[(col("rank") % len(cycle)).cast("int")]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_repeats`` times its size, and any excess is redistributed to the rest.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's
    target word count) and ``copies`` for every row of ``docs``; other columns are ignored. The
    result depends on ``seed`` but not on row order or partitioning.

    Null text has no words, and a null source is treated as a regular source. A source without words
    gets no copies. Null ids and duplicate rows are sampled like other rows. Empty input returns no
    rows.
    """
    word_count = regexp_count(
        sanitize_text(text_column), lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    # The struct is never null, so a null source needs no special handling in joins and windows.
    stratum = struct(col(source_column).cast("string").alias("source")).alias("stratum")
    doc_sizes = docs.select(
        col(id_column).alias("doc_id"), stratum, word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "sizes")

    sources = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources = materialize(weights(sources.select("*", "stratum.source")), "sources")
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    targets = _with_targets(sources, budget, max_repeats).withColumn(
        "expected", F.round(sampling_rate * _COPY_SCALE).cast("long")
    )

    # Any source may be very large, so treat them all as hot keys and sum them in slices.
    cumulative_df = add_running_aggregates(
        doc_sizes.join(targets, "stratum").withColumn(
            "shuffle", xxhash64(lit(seed), "doc_id")
        ),
        keys=["stratum"],
        order=["size", "shuffle", "doc_id"],
        folds={"before": total(col("expected"))},
        hot=lit(True),
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(_COPY_SCALE))
    remainder = (offset + col("before")) % _COPY_SCALE
    copies = floor((remainder + col("expected")) / _COPY_SCALE).alias("copies")
    return cumulative_df.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until no further source reaches its cap.
    """
    cap = col("source_size") * float(max_repeats)
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, stats.left / stats.open_weight)
        n_capped = stats.n_full
