"""Detect benchmark items in training documents, including edited or reworded copies.

Rare word n-grams from the items are used as *seeds*. When a document contains one, the surrounding
passage is aligned with that item using Smith-Waterman, which tolerates substitutions, insertions
and deletions.

An n-gram's rarity is estimated from the corpus frequencies of its individual words. Its own count
is not used, because an item that leaked into a million documents would look like a common phrase.

The corpus is never shuffled. Items are sent to the tasks in blocks of bounded size, and each block
requires two passes over the corpus.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.llm.expressions import sanitize_text
from footfall.llm.words import TokenizedTexts, offsets, split_batches, hash_windows
from footfall.operators.ordering import add_running_aggregates, total
from footfall.sources.scratch import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# Smoothing term added to the total word count, so a few occurrences cannot make a word common.
_PRIOR_WORDS = 1_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words with an estimated probability of at most
    ``max_seed_chance``; the rarer half of an item's n-grams are always seeds. Scores are normalized
    so that 1 equals an exact match of the whole item, or of ``full_words`` words of a longer item.
    An alignment is a leak if it scores at least ``min_score`` and its raw score is at least that of
    ``min_words`` matching words, or of the whole item if shorter.

    An excerpt with the raw score of ``excerpt_words`` matching words is a leak regardless of its
    normalized score. Boilerplate, such as an instruction, does not count towards an excerpt. It is
    defined as any n-gram of ``min_words`` words shared by at least ``stock_items`` distinct items
    in a block.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    full_words: int = 50
    min_score: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    stock_items: int = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = 16 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find passages in ``docs`` that align with one of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``score``, ``start`` and ``end`` (zero-based word offsets in
    the document, end exclusive) for the best alignment around each seed cluster. Case and
    punctuation are ignored. At most ``block_bytes`` of items, plus one item, are in memory at once.

    Null text and items shorter than a seed never match. Ids may be null or of any type.
    Duplicate documents and items are each reported. Returns no rows if either input is empty.
    """
    corpus = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    items = items.select("item_id", sanitize_text("text").alias("text"))
    schema = StructType([corpus.schema["doc_id"], items.schema["item_id"]])
    schema.add("score", "double").add("start", "long").add("end", "long")

    def find_block_leaks(block: DataFrame) -> DataFrame:
        item_block = _ItemBlock(block.toArrow())
        index = _SeedIndex(
            item_block, _compute_word_frequencies(corpus, item_block), config
        )
        return materialize(corpus.mapInArrow(index.search, schema), "leaks")

    return functools.reduce(
        DataFrame.union, map(find_block_leaks, _split_into_blocks(items, block_bytes))
    )


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the best ``score`` and sorted ``item_ids`` for each row.

    Clean documents have a score of 0 and no items. Rows with the same id get the same result.
    """
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaked_id")).agg(
        F.max("score").alias("score"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    ids = docs.select(col(id_column).alias("doc_id"))
    return ids.join(
        leaks_by_doc, col("doc_id").eqNullSafe(col("leaked_id")), "left"
    ).select(
        "doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("score", lit(0.0)).alias("score"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in ``item`` and ``passage``."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, skipping passage words reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), item_end, int(end)
    return best


def _split_into_blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    item_bytes = octet_length("text").cast("long") + 16
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items
        return
    order = [xxhash64("item_id", "text")]
    with_offsets = add_running_aggregates(
        items, [], order, {"before": total(item_bytes)}, hot=lit(True)
    )
    with_offsets = materialize(with_offsets, "items")
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(col("before").between(start, start + block_bytes - 1))


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


class _ItemBlock:
    """A block of benchmark items, with words encoded as indices into a shared vocabulary."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self.words = _normalize_and_tokenize(texts)
        self._text_numbers = texts.dictionary_encode().indices.to_numpy()
        self.vocabulary = self.words.values.unique()
        self.codes = self.encode(self.words)

    def encode(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word to its code. All out-of-vocabulary words share the last code."""
        indices = pc.index_in(words.values, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        return indices.to_numpy().astype(np.int64)

    def without_stock_phrases(self, ngram_size: int, min_items: int) -> np.ndarray:
        """Return the codes, masking n-grams shared by at least ``min_items`` texts with -1."""
        starts = self.words.window_starts(ngram_size)
        hashes = hash_windows(self.codes.view(np.uint64), starts, ngram_size).view(
            np.int64
        )
        per_text_hashes, _ = np.unique(
            [hashes, self._text_numbers[self.words.owner[starts]]], axis=1
        )
        unique_hashes, text_counts = np.unique(per_text_hashes, return_counts=True)
        boilerplate_starts = starts[
            np.isin(hashes, unique_hashes[text_counts >= min_items])
        ]
        codes = self.codes.copy()
        codes[boilerplate_starts[:, None] + np.arange(ngram_size)] = -1
        return codes


def _compute_word_frequencies(corpus: DataFrame, items: _ItemBlock) -> np.ndarray:
    """Compute the smoothed relative frequency of each word code in the corpus."""
    n_codes = len(items.vocabulary) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_codes, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                items.encode(_normalize_and_tokenize(batch["text"])), minlength=n_codes
            )
        seen_codes = np.flatnonzero(counts)
        yield pa.record_batch([seen_codes, counts[seen_codes]], ["code", "count"])

    partial_counts = corpus.select("text").mapInArrow(
        count_words, "code long, count long"
    )
    totals = partial_counts.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_codes)
    counts[totals["code"].to_numpy()] = totals["count"].to_numpy()
    return counts / (counts.sum() + _PRIOR_WORDS)


class _SeedIndex:
    """An inverted index from each seed in a block to the items that contain it."""

    def __init__(
        self, items: _ItemBlock, word_freqs: np.ndarray, config: ContaminationConfig
    ):
        self._items, self._sensitivity = items, config
        self._own = items.without_stock_phrases(config.min_words, config.stock_items)
        ngram_size = config.seed_words
        starts = items.words.window_starts(ngram_size)
        item_indices = items.words.owner[starts]
        hashes = hash_windows(items.codes.view(np.uint64), starts, ngram_size)

        # An n-gram shared by many items, such as an instruction, is proportionally less selective.
        _, inverse, ngram_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        ngrams = items.codes[starts[:, None] + np.arange(ngram_size)]
        probs = word_freqs[ngrams].prod(axis=1) * ngram_counts[inverse]
        ranks = np.argsort(np.lexsort((probs, item_indices))) - np.searchsorted(
            item_indices, item_indices
        )
        is_rare = (probs <= config.max_seed_chance) | (
            2 * ranks < np.bincount(item_indices)[item_indices]
        )

        seeds, self._holders = np.unique(
            [hashes[is_rare].view(np.int64), item_indices[is_rare]], axis=1
        )
        self._seeds, self._n_holders = np.unique(seeds, return_counts=True)
        self._first_holder = offsets(self._n_holders)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in batches of ``doc_id`` and ``text``."""
        for batch in split_batches(batches):
            if leaks := list(self._leaks(_normalize_and_tokenize(batch["text"]))):
                doc_indices, item_indices, *match_columns = map(pa.array, zip(*leaks))
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(doc_indices),
                        self._items.ids.take(item_indices),
                        *match_columns,
                    ],
                    ["doc_id", "item_id", "score", "start", "end"],
                )

    def _leaks(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, float, int, int]]:
        codes = self._items.encode(words)
        config = self._sensitivity
        bounds = self._items.words.bounds
        for item, first_hit, last_hit in self._seed_clusters(words, codes):
            item_codes = self._items.codes[bounds[item] : bounds[item + 1]]
            doc = words.owner[first_hit]
            margin = 3 * len(item_codes) // 2
            passage_start = max(words.bounds[doc], first_hit - margin)
            passage = codes[
                passage_start : min(words.bounds[doc + 1], last_hit + margin)
            ]

            raw_score, item_end, end = smith_waterman(item_codes, passage)
            score = min(
                1.0, raw_score / (MATCH * min(len(item_codes), config.full_words))
            )
            is_copy = score >= config.min_score and raw_score >= MATCH * min(
                len(item_codes), config.min_words
            )
            masked_codes = self._own[bounds[item] : bounds[item + 1]]
            min_excerpt_score = MATCH * config.excerpt_words
            if is_copy or (
                raw_score >= min_excerpt_score
                and smith_waterman(masked_codes, passage)[0] >= min_excerpt_score
            ):
                _, _, length = smith_waterman(
                    item_codes[:item_end][::-1], passage[:end][::-1]
                )
                end += int(passage_start - words.bounds[doc])
                yield int(doc), int(item), score, end - length, end

    def _seed_clusters(
        self, words: TokenizedTexts, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Cluster nearby seed hits within each document as (item, first position, last position)."""
        ngram_size = self._sensitivity.seed_words
        starts = words.window_starts(ngram_size)
        hashes = hash_windows(codes.view(np.uint64), starts, ngram_size).view(np.int64)
        seeds = pc.index_in(hashes, pa.array(self._seeds)).fill_null(-1).to_numpy()
        starts = starts[seeds >= 0]
        seeds = seeds[seeds >= 0]

        counts = self._n_holders[seeds]
        index_shifts = np.repeat(
            self._first_holder[seeds] - offsets(counts)[:-1], counts
        )
        items = self._holders[np.arange(len(index_shifts)) + index_shifts]
        positions = np.repeat(starts, counts)
        order = np.lexsort((positions, items))
        items, positions = items[order], positions[order]
        is_cluster_start = (
            (np.diff(items, prepend=-1) != 0)
            | (np.diff(words.owner[positions], prepend=-1) != 0)
            | (np.diff(positions, prepend=0) > self._items.words.counts[items])
        )
        return zip(
            items[is_cluster_start],
            positions[is_cluster_start],
            positions[np.roll(is_cluster_start, -1)],
        )
