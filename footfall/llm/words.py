"""Splitting Arrow arrays of texts into words, inside a task."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 4 * 1024 * 1024


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of ``text``, which bounds the working arrays."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _BATCH_BYTES)) + 1
        for start, end in itertools.pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


class TokenizedTexts:
    """The words of some texts, end to end. A word is a run without ASCII white space.

    Text ``i`` has the ``values`` from ``bounds[i]`` up to ``bounds[i + 1]``, and ``owner`` gives
    the text of each word.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        self.values = pieces.values if is_word.all() else pieces.values.filter(is_word)
        self.bounds = offsets(is_word)[pieces.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Every place where ``length`` consecutive words of one text begin."""
        return np.flatnonzero(
            np.arange(len(self.owner)) + length <= self.bounds[1:][self.owner]
        )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_windows(
    values: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of the ``length`` unsigned ``values`` from each start. Seeds are unrelated."""
    keys = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(
        np.random.PCG64(seed).random_raw(length) | np.uint64(1)
    ):
        keys += values[offset:].take(starts) * factor
    return keys
