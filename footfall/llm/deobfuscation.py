"""Text deobfuscation with a noisy-channel model.

To evade filters, writers replace letters with homoglyphs, space them out or repeat them. Each
obfuscated word is expanded into a lattice of candidates with their edit costs, and Viterbi decoding
finds the most likely path under a character language model.
"""

import itertools
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.expressions import sanitize_text
from footfall.llm.words import split_batches

# Candidate letters for leetspeak, masking characters and Cyrillic homoglyphs of Latin letters.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "i",
        "|": "il",
        "+": "t",
        "€": "e",
        "*": "aeiou",
    },
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}
# Edit costs in nats. Leaving a digit undecoded among letters has its own penalty.
SWAP_COST = 2.0
DOUBLING_COST = 7.0
JOIN_COST = 0.5
DIGIT_COST = 5.0

# The model's alphabet is the word boundary, a to z, and 13 buckets for all other letters.
ORDER, SYMBOLS, _GAP = 4, 40, 0
_NUM_STATES = SYMBOLS ** (ORDER - 1)
_SMOOTHING = 2.0

_SPACED_LETTERS_PATTERN = re.compile(r" \S(?: \S){2,}(?!\w)")
_OBFUSCATION_PATTERN = re.compile(
    rf"(.)\1+|[{''.join(filter(str.isalpha, HOMOGLYPHS))}]"
)
_SEGMENT_PATTERN = re.compile(r"(?P<plain>(?:([a-z])(?!\2))+)|(?P<other>.)(?P=other)*")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_PUNCTUATION = "".join(char for char in string.punctuation if char not in HOMOGLYPHS)
_CACHED_WORDS, _CACHED_LENGTH = 500_000, 40

Lattice = Iterator[list[tuple[str, float]]]


def _encode_char(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % (SYMBOLS - 27) if character.isalpha() else _GAP


def count_ngrams(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Count the character n-grams of length :data:`ORDER` across all texts.

    Counts are pre-aggregated in each task. The result has a fixed size regardless of the corpus.
    """
    symbol_table = np.array(
        [_encode_char(chr(code).lower()[0]) for code in range(1 << 16)], np.int32
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in split_batches(batches):
            for text in batch["text"].to_pylist():
                code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
                symbols = symbol_table.take(code_points, mode="clip")
                symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) != _GAP)]
                ngrams = symbols[: 1 - ORDER]
                for shift in range(1, ORDER):
                    ngrams = ngrams * SYMBOLS + symbols[shift : shift + len(ngrams)]
                np.add.at(counts, ngrams, 1)
        observed = np.flatnonzero(counts)
        yield pa.record_batch([observed, counts[observed]], ["gram", "count"])

    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape([SYMBOLS] * ORDER)


def boost_word_counts(
    counts: np.ndarray, frequencies: Mapping[str, float]
) -> np.ndarray:
    """Return a copy of ``counts`` with each word's n-grams added at its relative frequency."""
    boosted = counts.copy()
    suffix_counts = counts[..., _GAP]
    for word, frequency in frequencies.items():
        symbols = [*map(_encode_char, f" {word} ")]
        for end in range(2, len(symbols) + 1):
            ngram = symbols[max(0, end - ORDER) : end]
            # The unknown context before a word follows the distribution of all word suffixes.
            boosted[(..., *ngram)] += frequency * suffix_counts.sum(
                axis=tuple(range(len(ngram) - 1))
            )
    return boosted


def build_language_model(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's cost in nats given its context, smoothed with lower-order n-grams."""
    probs = np.float64(1 / SYMBOLS)
    for n_dropped_axes in range(ORDER - 1, -1, -1):
        marginals = counts.sum(axis=tuple(range(n_dropped_axes)))
        probs = (marginals + _SMOOTHING * probs) / (
            marginals.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return -np.log(probs).astype(np.float32)


def build_lattice(token: str) -> Lattice:
    """Yield ``(candidate, cost)`` lists, one per plain segment or run of a single character."""
    for segment in _SEGMENT_PATTERN.finditer(token):
        if segment["plain"]:
            yield [(segment["plain"], 0.0)]
            continue
        character, length = segment["other"], len(segment[0])
        letters = [(letter, SWAP_COST) for letter in HOMOGLYPHS.get(character, "")]
        if character.isalpha():
            letters.append((character, 0.0))
        candidates = [
            (letter, cost + DOUBLING_COST * (length == 2)) for letter, cost in letters
        ]
        if length > 1:
            candidates += [(2 * letter, cost) for letter, cost in letters]
        if character.isdigit():
            candidates.append((character * length, DIGIT_COST))
        elif not character.isalpha():
            candidates += [(" ", 0.0), ("", JOIN_COST)]
        yield candidates


class Deobfuscator(dict):
    """Deobfuscates text with a model from :func:`build_language_model`, caching decoded words."""

    def __init__(self, costs: np.ndarray):
        super().__init__()
        self._costs = memoryview(costs.ravel())

    def restore(self, text: str) -> str:
        """Return the most likely original words of ``text``, lowercased and joined by spaces."""
        padded = f" {text.lower()}".replace("\n", " ")
        tokens = _SPACED_LETTERS_PATTERN.sub(
            lambda match: " " + match[0][1:].replace(" ", "_"), padded
        ).split()
        return " ".join(filter(None, map(self.__getitem__, tokens)))

    def __missing__(self, token: str) -> str:
        word = unicodedata.normalize("NFKC", token).lower().strip(_PUNCTUATION)
        if not word.isalpha() or (
            _OBFUSCATION_PATTERN.search(word) and self._is_surprising(word)
        ):
            word = (
                self._decode(build_lattice(word))
                if any(map(str.isalpha, word))
                else word
            )
            word = " ".join(_WORD_PATTERN.findall(word))
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(token) <= _CACHED_LENGTH:
            self[token] = word
        return word

    def _is_surprising(self, word: str) -> bool:
        """Check for signs of obfuscation, ignoring double letters within ``DOUBLING_COST``."""
        for match in _OBFUSCATION_PATTERN.finditer(word):
            if len(match[0]) != 2:
                return True
            ngrams = 0
            for character in f"  {word} "[match.start() : match.start() + ORDER + 1]:
                ngrams = ngrams * SYMBOLS + _encode_char(character)
            if (
                self._costs[ngrams // SYMBOLS] + self._costs[ngrams % SYMBOLS**ORDER]
                > DOUBLING_COST
            ):
                return True
        return False

    def _decode(self, lattice: Lattice) -> str:
        """Find the lowest-cost path with Viterbi. A state is the last three symbols of a path."""
        costs, paths = self._costs, {_GAP: (0.0, None)}
        for candidates in itertools.chain(lattice, [[(" ", 0.0)]]):
            next_paths: dict[int, tuple] = {}
            for prev_state, (path_cost, backpointer) in paths.items():
                for candidate, cost in candidates:
                    state, cost = prev_state, path_cost + cost
                    for symbol in map(_encode_char, candidate):
                        if symbol != _GAP or state % SYMBOLS != _GAP:
                            ngram = state * SYMBOLS + symbol
                            state = ngram % _NUM_STATES
                            cost = cost + costs[ngram]
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (candidate, backpointer)
            paths = next_paths

        segments, (_, backpointer) = [], min(paths.values(), key=lambda path: path[0])
        while backpointer:
            candidate, backpointer = backpointer
            segments.append(candidate)
        return "".join(reversed(segments))
