"""Toxicity scoring on deobfuscated text.

Texts are first normalized by :mod:`footfall.llm.deobfuscation`, then scored by logistic regression.
The features are words, prefixes and suffixes overrepresented in texts labelled toxic; there is no
built-in word list. Weights are non-negative, so padding with harmless words has little effect.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from footfall.llm.deobfuscation import (
    Deobfuscator,
    count_ngrams,
    boost_word_counts,
    build_language_model,
)
from footfall.llm.expressions import sanitize_text
from footfall.llm.labelled import LabelledExamples, sigmoid, sample_examples

_AFFIX_LENGTHS = range(3, 9)
_MAX_FEATURES = 1000
_TERM_FREQUENCY_CAP = 8
# Minimum association between a feature and the toxic class, as a log-likelihood ratio.
_MIN_FEATURE_SCORE = 7.0
# Insults are obfuscated far more often than other words, so this share of toxic words is added
# to the corpus counts of the character language model.
_TOXIC_WORD_SHARE = 0.2
_L2_PENALTY = 0.05
_NUM_ITERATIONS = 60
_SKETCH_WORDS, _MIN_SKETCHED_WORDS = 4, 30


class _FeatureCounter:
    """Counts vocabulary terms in deobfuscated text in a single Aho-Corasick pass."""

    def __init__(self, vocabulary: Sequence[str]):
        self._size = len(vocabulary)
        self._automaton = ahocorasick.Automaton()
        for index, term in enumerate(vocabulary):
            self._automaton.add_word(term, index)
        self._automaton.make_automaton()

    def features(self, text: str) -> np.ndarray:
        """Return the capped, log-scaled frequency of each term."""
        matches = self._automaton.iter(f" {text} ") if self._size else ()
        indices = np.fromiter((index for _, index in matches), np.int64)
        return np.log1p(
            np.minimum(np.bincount(indices, minlength=self._size), _TERM_FREQUENCY_CAP)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Language model ``costs`` (10 MB for any corpus) and a logistic regression over ``cues``."""

    costs: np.ndarray
    cues: list[str]
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 1024 * 1024,
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the character language model on all ``docs`` and the classifier on a labelled sample.

    The sample is drawn from the documents in ``labels`` (``doc_id``, ``label``), up to ``max_rows``
    untruncated texts and ``max_bytes`` in total. Without labels every text scores 0.5.
    """
    ngram_counts = count_ngrams(docs, text_column)
    return train_model(
        sample_examples(docs, labels, max_rows, max_bytes, text_column), ngram_counts
    )


def train_model(examples: LabelledExamples, ngram_counts: np.ndarray) -> ToxicityModel:
    """Fit the classifier on deobfuscated examples, then boost toxic words in the language model."""
    texts = list(
        map(Deobfuscator(build_language_model(ngram_counts)).restore, examples.texts)
    )
    vocabulary = _select_features(texts, examples.labels)
    features = np.array(list(map(_FeatureCounter(vocabulary).features, texts)))
    weights, bias = _fit_logistic(
        features.reshape(len(texts), len(vocabulary)), examples
    )

    word_weights = {
        term.strip(): weight
        for term, weight in zip(vocabulary, weights)
        if term[0] == term[-1] == " "
    }
    scale = _TOXIC_WORD_SHARE / (sum(word_weights.values()) or 1)
    shares = {word: scale * weight for word, weight in word_weights.items() if weight}
    return ToxicityModel(
        build_language_model(boost_word_counts(ngram_counts, shares)),
        vocabulary,
        weights,
        bias,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the toxicity probability, computed only from each row's full text.

    Null text is scored as an empty string. All rows, including duplicates, and all columns are
    preserved, except that an existing ``score`` is overwritten. Requires no shuffle.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.costs)
        counter = _FeatureCounter(model.cues)
        for texts in batches:
            deobfuscated = (deobfuscator.restore(text.as_py()) for text in texts)
            raw_scores = [
                counter.features(text) @ model.weights for text in deobfuscated
            ]
            yield pa.array(sigmoid(model.bias + np.array(raw_scores)))

    return docs.withColumn("score", score(sanitize_text(text_column)))


def _extract_word_features(word: str) -> list[str]:
    """Return the word, its prefixes and its suffixes, with spaces marking word boundaries."""
    lengths = [length for length in _AFFIX_LENGTHS if length <= len(word)]
    return [
        f" {word} ",
        *(f" {word[:n]}" for n in lengths),
        *(f"{word[-n:]} " for n in lengths),
    ]


def _select_features(texts: Sequence[str], labels: np.ndarray) -> list[str]:
    """Select the terms most associated with the toxic class, counting each word once per text."""
    word_counts = (Counter(), Counter())
    seen_sketches = set()
    for text, label in zip(texts, labels):
        unique_words = set(text.split())
        # Skip near-duplicates, or every word of a frequently copied toxic text would be selected.
        sketch = (
            label,
            *sorted(map(xxhash.xxh32_intdigest, unique_words))[:_SKETCH_WORDS],
        )
        if sketch not in seen_sketches or len(unique_words) < _MIN_SKETCHED_WORDS:
            seen_sketches.add(sketch)
            word_counts[label].update(unique_words)
    toxic_counts = Counter()
    for word, count in word_counts[1].items():
        for term in _extract_word_features(word):
            toxic_counts[term] += count
    # A term that only occurs inside one longer term is redundant and only adds false positives.
    redundant = {
        part
        for term in toxic_counts
        for part in (term[1:], term[:-1])
        if toxic_counts[part] == toxic_counts[term]
    }
    clean_counts = {
        term: 0
        for term, count in toxic_counts.items()
        if count > 1 and term not in redundant
    }
    for word, count in word_counts[0].items():
        for term in _extract_word_features(word):
            if term in clean_counts:
                clean_counts[term] += count

    terms = sorted(clean_counts)
    counts = (
        np.array([[clean_counts[term], toxic_counts[term]] for term in terms]).reshape(
            -1, 2
        )
        + 0.5
    )
    class_totals = np.array([word_counts[0].total(), word_counts[1].total()]) + 1.0
    log_lift = np.log(
        counts / counts.sum(axis=1, keepdims=True) * class_totals.sum() / class_totals
    )
    scores = (counts * log_lift).sum(axis=1) * (
        log_lift[:, 1] - log_lift[:, 0] > np.log(8)
    )
    top_indices = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    return [terms[i] for i in top_indices if scores[i] >= _MIN_FEATURE_SCORE]


def _fit_logistic(
    features: np.ndarray, examples: LabelledExamples
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with non-negative weights by coordinate descent."""
    columns = [*features.T, np.ones(len(features))]
    nonzero_rows = [np.flatnonzero(column) for column in columns]
    lower_bounds = [0.0] * features.shape[1] + [-np.inf]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(features))
    for _ in range(_NUM_ITERATIONS):
        for i, (column, rows, lower_bound) in enumerate(
            zip(columns, nonzero_rows, lower_bounds)
        ):
            predicted = sigmoid(logits[rows])
            weighted = examples.weights[rows] * column[rows]
            gradient = (
                weighted @ (predicted - examples.labels[rows])
                + _L2_PENALTY * weights[i]
            )
            hessian = (
                weighted @ (column[rows] * predicted * (1 - predicted)) + _L2_PENALTY
            )
            step = max(min(-gradient / hessian, 1.0), -1.0, lower_bound - weights[i])
            weights[i] += step
            logits[rows] += step * column[rows]
    return weights[:-1], float(weights[-1])
