"""Substring deduplication: remove passages found in earlier documents using fixed-block anchors.

When a document is split into ``b``-word blocks, any duplicate span of ``2b - 1`` words contains a
complete block, regardless of alignment. Only those blocks therefore need to be indexed:

1. **Probe.** Look up every sliding window of ``b`` words in the index. A block that matches a
   window at any other position is an *anchor*. Most text has no anchors and needs no further work.
2. **Extend.** Extend each anchor left and right to every possible span of the minimum length, and
   group equal extensions to find their earliest document. Documents are never compared pairwise, so
   the cost per document is the same whether a passage occurs in two documents or a billion.
3. **Cut.** Merge overlapping extensions into maximal duplicate spans and remove them.

Texts are shuffled once, into shards of bounded size. Shards and index buckets then exchange packets
of sorted keys. A shard sends each key at most twice, so frequent passages cannot skew a bucket.
Extensions are compared by a 64-bit hash within a bucket chosen by a second hash, so the probability
of a false match is about 10^-7 per bucket, regardless of corpus size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)

from footfall.llm.expressions import sanitize_text
from footfall.llm.words import TokenizedTexts, offsets, hash_windows
from footfall.operators.skew import get_shuffle_partitions

_PACKET_SCHEMA = "part int, sender int, payload binary, plain array<long>"
_MIN_COMPRESSED_ENTRIES = 64
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>,"
    " text string, copies long"
)
_MAX_ID = 2**63 - 1
_ID_BYTES = 8
_COPIES_PER_CHUNK = 10_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 12 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs in a document with a smaller id.

    Spans are matched against the original input, not the deduplicated text. Words are split on
    ASCII whitespace and compared exactly. Each task needs about 15 times ``shard_bytes`` of memory.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (``start`` and exclusive ``end`` of
    each maximal span, as zero-based word offsets) and ``text`` (the remaining words, joined by
    spaces) for every row of ``docs``; other columns are ignored. Ids must be integers.

    Null text has no words, and null ids sort last. Duplicates within one document, or among rows
    with the same id, are not removed. Duplicate rows are all returned; if the copies of one row
    would overflow a shard, they are counted first and processed once. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    df = docs.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    size_counts = df.groupBy(
        "doc_id", (octet_length("text") + _ID_BYTES).alias("size")
    ).count()
    n_bytes, max_duplicate_bytes = size_counts.selectExpr(
        "sum(size * count)", "max(size * (count - 1))"
    ).first()
    n_partitions = get_shuffle_partitions(docs)
    search = _Search(
        min_words,
        parts=n_partitions * math.ceil((n_bytes or 1) / (n_partitions * shard_bytes)),
    )

    if (max_duplicate_bytes or 0) <= shard_bytes:
        with_copies = df.withColumn("copies", lit(1).cast("long"))
        return _deduplicate_shards(with_copies, search, n_partitions).drop("copies")
    distinct_docs = df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    return _replicate_rows(
        _deduplicate_shards(distinct_docs, search, n_partitions), n_partitions
    )


def _replicate_rows(df: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each row ``copies`` times, in chunks distributed across partitions."""
    chunk_starts = sequence(lit(1), "copies", lit(_COPIES_PER_CHUNK))
    chunk_end = least("copies", col("first") + _COPIES_PER_CHUNK - 1)
    return (
        df.withColumn("first", explode(chunk_starts))
        .repartition(n_partitions, "doc_id", "text", "first")
        .withColumn("copy", explode(sequence("first", chunk_end)))
        .drop("copies", "first", "copy")
    )


def _deduplicate_shards(
    docs: DataFrame, search: "_Search", n_partitions: int
) -> DataFrame:
    """Run the steps of ``search``, alternating between shards and buckets."""

    def group_by_part(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "part").groupBy("part")

    def shard_docs() -> GroupedData:
        # All three uses have the same plan, so Spark reuses the exchange and shuffles texts once.
        part = pmod(F.hash("doc_id", "text"), lit(search.parts))
        return group_by_part(docs.withColumn("part", part))

    def map_buckets(step: Callable, packets: DataFrame) -> DataFrame:
        return group_by_part(packets).applyInArrow(
            lambda part, rows: step(part, rows), _PACKET_SCHEMA
        )

    def map_shards(step: Callable, packets: DataFrame, schema: str) -> DataFrame:
        cogrouped = shard_docs().cogroup(group_by_part(packets))
        return cogrouped.applyInArrow(
            lambda part, shard, rows: step(part, shard, rows), schema
        )

    windows = shard_docs().applyInArrow(
        lambda part, shard: search.send_windows(part, shard), _PACKET_SCHEMA
    )
    anchors = map_buckets(search.probe_blocks, windows)
    extensions = map_shards(search.extend_anchors, anchors, _PACKET_SCHEMA)
    return map_shards(
        search.cut, map_buckets(search.find_earliest, extensions), _RESULT_SCHEMA
    )


class _Shard(TokenizedTexts):
    """A shard's tokenized documents, with word ``hashes`` and document ``ids``."""

    def __init__(self, docs: pa.Table):
        super().__init__(docs["text"].combine_chunks())
        self.ids = docs["doc_id"].fill_null(_MAX_ID).to_numpy()
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        self.hashes = hashes[encoded.indices.to_numpy()]

    def places(self, starts: np.ndarray) -> np.ndarray:
        """Convert the shard-level word offsets in ``starts`` to document-relative offsets."""
        return starts - self.bounds[self.owner[starts]]


@dataclass(frozen=True)
class _Search:
    """Per-shard and per-bucket search steps. ``parts`` is both the shard and the bucket count."""

    min_words: int
    parts: int

    @property
    def block(self) -> int:
        """The largest block size for which every span of ``min_words`` contains a full block."""
        return (self.min_words + 1) // 2

    def send_windows(self, part: tuple, docs: pa.Table) -> pa.Table:
        """Send each sliding window's key to its bucket, flagging blocks in the lowest bit."""
        shard = _Shard(docs)
        starts = shard.window_starts(self.block)
        is_block = shard.places(starts) % self.block == 0
        entries = np.sort(self._block_keys(shard, starts) << 1 | is_block)
        entries = np.concatenate(
            [entries[:2], entries[2:][entries[2:] != entries[:-2]]]
        )
        return _encode_packets(part, entries >> 33, entries)

    def probe_blocks(self, part: tuple, packets: pa.Table) -> pa.Table:
        """Send blocks that match a window other than themselves back to their shards."""
        senders, entries = _decode_packets(packets, 1)
        is_block = entries & 1 == 1
        block_keys = entries[is_block] >> 1
        window_keys = np.sort(entries >> 1)
        is_anchor = np.isin(
            block_keys, window_keys[1:][window_keys[1:] == window_keys[:-1]]
        )
        return _encode_packets(
            part, senders[is_block][is_anchor], block_keys[is_anchor]
        )

    def extend_anchors(
        self, part: tuple, docs: pa.Table, packets: pa.Table
    ) -> pa.Table:
        """Emit each anchor extension with the ids of the first and last documents containing it."""
        shard, (_, anchor_keys) = _Shard(docs), _decode_packets(packets, 1)
        starts = shard.window_starts(self.block)
        block_starts = starts[shard.places(starts) % self.block == 0]
        is_anchor = np.zeros(len(shard.hashes), bool)
        is_anchor[block_starts] = np.isin(
            self._block_keys(shard, block_starts), anchor_keys
        )

        starts = shard.window_starts(self.min_words)
        starts = starts[is_anchor[starts + -shard.places(starts) % self.block]]
        keys = self._run_keys(shard, starts)
        ids = shard.ids[shard.owner[starts]]
        buckets = self._bucket(
            hash_windows(shard.hashes, starts, self.min_words, seed=1)
        )
        order = np.lexsort((ids, keys, buckets))
        redundant = np.flatnonzero(keys[order[2:]] == keys[order[:-2]]) + 1
        order = np.delete(order, redundant)
        return _encode_packets(part, buckets[order], keys[order], ids[order])

    def find_earliest(self, part: tuple, packets: pa.Table) -> pa.Table:
        """Send each extension's earliest document id to the shards with a later occurrence."""
        senders, keys, ids = _decode_packets(packets, 2)
        unique_keys, group = np.unique(keys, return_inverse=True)
        min_ids = np.full(len(unique_keys), _MAX_ID)
        np.minimum.at(min_ids, group, ids)
        is_later = ids > min_ids[group]
        return _encode_packets(
            part, senders[is_later], keys[is_later], min_ids[group[is_later]]
        )

    def cut(self, _part: tuple, docs: pa.Table, packets: pa.Table) -> pa.Table:
        """Remove the spans of each document that also occur in an earlier document."""
        shard, (_, keys, min_ids) = _Shard(docs), _decode_packets(packets, 2)
        starts = shard.window_starts(self.min_words)
        indices = pc.index_in(self._run_keys(shard, starts), pa.array(keys)).fill_null(
            len(keys)
        )
        min_ids = np.append(min_ids, _MAX_ID)[indices.to_numpy()]
        starts = starts[min_ids < shard.ids[shard.owner[starts]]]

        coverage_deltas = np.zeros(len(shard.hashes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.min_words] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        retained_bounds = offsets(keep_mask)[shard.bounds]
        retained_words = pa.ListArray.from_arrays(
            retained_bounds, shard.values.filter(keep_mask)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": shard.counts,
                "n_removed": shard.counts - np.diff(retained_bounds),
                "removed": self._maximal_stretches(shard, starts),
                "text": pc.binary_join(
                    retained_words, pa.scalar(" ", shard.values.type)
                ),
                "copies": docs["copies"],
            }
        )

    def _maximal_stretches(self, shard: _Shard, starts: np.ndarray) -> pa.Array:
        """Merge the overlapping or adjacent spans at ``starts`` within each document."""
        doc_indices = shard.owner[starts]
        positions = shard.places(starts)
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.min_words
        )
        bounds = [
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + self.min_words,
        ]
        span_counts = np.bincount(doc_indices[is_span_start], minlength=len(shard.ids))
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets(span_counts), spans)

    def _block_keys(self, shard: _Shard, starts: np.ndarray) -> np.ndarray:
        """Pack a bucket id and 32 hash bits into each key. A collision only wastes an extension."""
        hashes = hash_windows(shard.hashes, starts, self.block)
        return self._bucket(hashes) << 32 | hashes.astype(np.uint32)

    def _run_keys(self, shard: _Shard, starts: np.ndarray) -> np.ndarray:
        return hash_windows(shard.hashes, starts, self.min_words).view(np.int64)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.parts >> 32).view(np.int64)


def _encode_packets(
    sender: tuple, recipients: np.ndarray, keys: np.ndarray, *extra_columns: np.ndarray
) -> pa.Table:
    """Encode the keys and extra columns as one packet per run of equal ``recipients``.

    Large packets use ``payload``: sorted keys are delta-encoded and bytes are grouped by
    significance, so a key compresses to little more than the bits that differ from its neighbours.
    Packets shrink as the shard count grows; small ones are stored uncompressed in ``plain`` and
    sliced in a single vectorized operation.
    """
    entries = np.stack([keys, *extra_columns], axis=1)
    starts = np.flatnonzero(np.diff(recipients, prepend=-1))
    sizes = np.diff(starts, append=len(entries))
    is_small = sizes < _MIN_COMPRESSED_ENTRIES

    compressor = zstandard.ZstdCompressor(level=1)
    payloads = np.full(len(starts), None)
    for i in np.flatnonzero(~is_small):
        table = entries[starts[i] : starts[i] + sizes[i]].copy()
        table[1:, 0] = np.diff(table[:, 0])
        payloads[i] = compressor.compress(table.view(np.uint8).T.tobytes())
    plain_bounds = offsets(sizes * is_small) * entries.shape[1]
    plain = entries[is_small.repeat(sizes)].ravel()
    return pa.table(
        {
            "part": pa.array(recipients[starts], pa.int32()),
            "sender": pa.repeat(sender[0], len(starts)),
            "payload": pa.array(payloads, pa.binary()),
            "plain": pa.ListArray.from_arrays(plain_bounds, plain),
        }
    )


def _decode_packets(packets: pa.Table, n_columns: int) -> tuple[np.ndarray, ...]:
    """Return each entry's sender, followed by the columns passed to :func:`_encode_packets`."""
    plain = packets["plain"].combine_chunks()
    tables = [plain.flatten().to_numpy().reshape(-1, n_columns)]
    senders = [
        packets["sender"]
        .to_numpy()
        .repeat(plain.value_lengths().to_numpy() // n_columns)
    ]

    decompressor = zstandard.ZstdDecompressor()
    for packet in packets.select(["sender", "payload"]).drop_null().to_pylist():
        byte_planes = np.frombuffer(
            decompressor.decompress(packet["payload"]), np.uint8
        )
        table = byte_planes.reshape(8 * n_columns, -1).T.copy().view(np.int64)
        table[:, 0] = np.cumsum(table[:, 0])
        tables.append(table)
        senders.append(np.full(len(table), packet["sender"], np.int32))
    return np.concatenate(senders), *np.concatenate(tables).T
