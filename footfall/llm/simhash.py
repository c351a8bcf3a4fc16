"""Near-duplicate detection with SimHash, using Golay-code LSH to generate candidates.

Texts are read once and never shuffled. Fingerprints are deduplicated and bucketed by the keys from
:func:`~footfall.llm.golay.compute_lsh_keys`, then candidates within each bucket are verified by
exact Hamming distance. Each bucket emits a spanning forest rather than all matching pairs.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.llm.components import find_connected_components, union_components
from footfall.llm.expressions import sanitize_text
from footfall.llm.golay import MAX_DISTANCE, compute_lsh_keys
from footfall.llm.words import offsets
from footfall.operators.skew import get_shuffle_partitions
from footfall.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_SAMPLES_PER_FULL_BUCKET = 32
_SMALL_CELL, _PAIRS_AT_ONCE = 16, 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates,
    after ASCII lowercasing. A text shorter than ``shingle_words`` forms a single shingle, and a
    text with no words hashes to 0.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, skip, None) for skip in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the :func:`fingerprint` of each text in a column, which must not contain nulls."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find connected components of documents with fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for every
    row of ``docs``; other columns are ignored. Ids may have any orderable type. No edge is missed.

    Null and blank texts have fingerprint 0 and are matched normally. Rows with a null id are also
    matched, but ``component_id`` is null only if every id in the component is null. Duplicate rows
    are preserved. Empty input returns no rows.
    """
    fingerprints = docs.select(
        col(id_column).alias("doc_id"),
        simhash(sanitize_text(text_column), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = 32_768,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Buckets with more than about ``bucket_rows`` distinct fingerprints are split into tiles, and
    each pair of tiles is compared in its own cell. This reduces skew without changing the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints in _rebatch_by_cell(batches):
            forest = _build_spanning_forest(cells, fingerprints, max_distance)
            yield pa.record_batch(list(forest), ["node", "other"])

    # An explicit count stops AQE from coalescing partitions whose rows are about to be exploded.
    n_partitions = get_shuffle_partitions(fingerprints_df)
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, xxhash64("fingerprint"))
    )
    edges = (
        _assign_cells(distinct_df, bucket_rows)
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_candidates, "node long, other long")
    )
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    with_roots = fingerprints_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names"
    )
    return with_roots.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def _explode_lsh_keys(distinct_df: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys = compute_lsh_keys(fingerprints)
            repeated_fingerprints = np.repeat(fingerprints, (keys >= 0).sum(axis=1))
            yield pa.record_batch(
                [keys[keys >= 0], repeated_fingerprints], ["key", "fingerprint"]
            )

    return distinct_df.mapInArrow(explode_keys, "key long, fingerprint long")


def _assign_cells(distinct_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Emit a row per fingerprint and comparison ``cell``, estimating bucket sizes from a sample."""
    sample_interval = max(1, bucket_rows // _SAMPLES_PER_FULL_BUCKET)
    skewed_buckets = (
        _explode_lsh_keys(
            distinct_df.filter(F.hash("fingerprint") % sample_interval == 0)
        )
        .groupBy("key")
        .agg(ceil(count("*") * sample_interval / bucket_rows).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    n_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    cell = xxhash64("key", least(tile, "partner"), greatest(tile, "partner"))
    return (
        _explode_lsh_keys(distinct_df)
        .join(materialize(skewed_buckets, "crowded-buckets"), "key", "left")
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .select(cell.alias("cell"), "fingerprint")
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell spans a batch boundary."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Union matching pairs within cells and link each fingerprint to its component's minimum."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    bounds = offsets(np.unique(cells, return_counts=True)[1])
    sizes = np.diff(bounds)

    root_rows = np.arange(len(cells))
    for start, end in zip(
        bounds[:-1][sizes > _SMALL_CELL], bounds[1:][sizes > _SMALL_CELL]
    ):
        root_rows[start:end] = start + _flood_fill_components(
            bits[start:end], max_distance
        )
    roots = union_components(roots, node_ids, node_ids[root_rows])

    # Vectorize across small cells: compare each row with those 1, 2, ... rows later in its cell.
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_CELL, sizes))
    ends = bounds[1:].repeat(sizes)
    for shift in range(1, _SMALL_CELL):
        rows = rows[rows + shift < ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + shift]) <= max_distance
        ]
        roots = union_components(roots, node_ids[matches], node_ids[matches + shift])
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots[has_parent]]


def _flood_fill_components(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the first index in each fingerprint's connected component, within one large cell.

    Visited fingerprints are not compared with each other, so dense clusters need few iterations.
    """
    roots = np.arange(len(bits))
    unvisited = np.arange(len(bits))
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            frontier, batch = np.split(
                frontier, [-1 - _PAIRS_AT_ONCE // len(unvisited)]
            )
            is_match = (
                np.bitwise_count(bits[batch, None] ^ bits[unvisited]).min(0)
                <= max_distance
            )
            roots[unvisited[is_match]] = root
            frontier = np.append(frontier, unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots
