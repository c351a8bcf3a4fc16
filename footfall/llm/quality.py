"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Bytes are embedded and convolved with learned filters in overlapping chunks that cover the whole
text. Global max pooling and a logistic output layer then produce a single probability. A filter
cannot compare two positions, so each byte's embedding also encodes a repetition flag (``echo``):
whether the byte ends an eight-byte sequence that also occurred shortly before.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from footfall.llm.expressions import sanitize_text
from footfall.llm.labelled import LabelledExamples, sigmoid, sample_examples

FILTERS = 16
FILTER_BYTES = 32
STRIDE = 8
CHANNELS = 8
CHUNK_BYTES = 16 * 1024

_ECHO_BYTES, _ECHO_REACH = 8, 32
# Windows per matrix product: few enough that BLAS starts no threads, which stall on a busy host.
_CHUNKS_PER_BATCH = 32
# Texts are padded with a byte that UTF-8 never uses.
_PAD = b"\xff"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _encode_chunks(text: bytes) -> Iterator[np.ndarray]:
    """Yield chunks of token ids (byte value, plus 256 for a repeat) covering all filter windows."""
    lookback = _ECHO_REACH + _ECHO_BYTES - 1
    overlap = FILTER_BYTES - STRIDE
    # Only empty text produces an all-padding window, so a filter can learn to detect it.
    text = text or _PAD
    padded = _PAD * lookback + text + _PAD * (overlap + -len(text) % STRIDE)
    for start in range(0, len(text), CHUNK_BYTES):
        chunk = padded[start : start + lookback + CHUNK_BYTES + overlap]
        ngrams = np.ndarray(len(chunk) - _ECHO_BYTES + 1, "<u8", chunk, strides=1)
        hashes = (ngrams * _GOLDEN_RATIO >> 32).astype(np.uint32)
        shifted = sliding_window_view(hashes, len(hashes) - _ECHO_REACH)
        is_repeat = (shifted[:-1] == shifted[-1]).any(axis=0)
        byte_values = np.frombuffer(chunk, np.uint8, offset=lookback)
        yield byte_values + 256 * (is_repeat & (byte_values != _PAD[0]))


class ByteNetwork(NamedTuple):
    """Network weights (about 25 KB). Also used to hold their gradients."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    def predict(self, texts: Iterator[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        table = self._symbol_table()
        return np.array(
            [self._top(self._pool(text, table)[0])[1] for text in texts], np.float64
        )

    def gradient(
        self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray
    ) -> "ByteNetwork":
        """Compute the mean log loss gradient. It flows only through each filter's argmax window."""
        table = self._symbol_table()
        pooled, tokens = map(
            np.stack, zip(*(self._pool(text, table) for text in texts))
        )
        features, probabilities = self._top(pooled)
        d_logit = (probabilities - labels) * weights / len(texts)
        d_pooled = np.outer(d_logit, self.head) * features * (1 - features)
        d_table = np.zeros_like(table)
        np.add.at(
            d_table,
            tokens,
            (d_pooled[:, :, None, None] * self.filters).astype(np.float32),
        )
        return ByteNetwork(
            embedding=d_table[:256] + d_table[256:],
            echo=d_table[256:].sum(axis=0),
            filters=np.einsum("tf,tfwc->fwc", d_pooled, table[tokens]),
            thresholds=-d_pooled.sum(axis=0),
            head=d_logit @ features,
            bias=d_logit.sum(),
        )

    def _symbol_table(self) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.echo])

    def _pool(self, text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the text and the tokens that produced it."""
        pooled = np.full(FILTERS, -np.inf, np.float32)
        tokens = np.zeros((FILTERS, FILTER_BYTES), np.int64)
        for chunk in _encode_chunks(text):
            embedded = table.take(chunk, axis=0).ravel()
            windows = sliding_window_view(embedded, FILTER_BYTES * CHANNELS)[
                :: STRIDE * CHANNELS
            ]
            indices = np.arange(len(windows) + -len(windows) % _CHUNKS_PER_BATCH) % len(
                windows
            )
            batched = (
                windows[indices.reshape(-1, _CHUNKS_PER_BATCH)]
                @ self.filters.reshape(FILTERS, -1).T
            )
            activations = batched.reshape(-1, FILTERS)
            argmax = indices[activations.argmax(axis=0)]
            chunk_max = activations.max(axis=0)
            is_new_max = chunk_max > pooled
            pooled[is_new_max] = chunk_max[is_new_max]
            tokens[is_new_max] = chunk[
                STRIDE * argmax[is_new_max, None] + np.arange(FILTER_BYTES)
            ]
        return pooled, tokens

    def _top(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = sigmoid(pooled - self.thresholds)
        return features, sigmoid(features @ self.head + self.bias)


def train_network(
    examples: LabelledExamples,
    steps: int = 800,
    batch_size: int = 16,
    lr: float = 0.06,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam and learning rate decay. With no examples, it predicts 0.5."""
    rng = np.random.default_rng(seed)
    # Filters start nearly constant across their width, so they first measure the byte distribution.
    filters = rng.normal(size=(FILTERS, 1, CHANNELS)) + rng.normal(
        scale=0.1, size=(FILTERS, FILTER_BYTES, CHANNELS)
    )
    initial_params = ByteNetwork(
        embedding=rng.normal(scale=0.02, size=(256, CHANNELS)),
        echo=rng.normal(scale=0.5, size=CHANNELS),
        filters=filters / FILTER_BYTES,
        # Initialize filters as inactive defect detectors: one bad passage makes a text low quality.
        thresholds=np.full(FILTERS, 3.0),
        head=np.full(FILTERS, -1.0 if examples.texts else 0.0),
        bias=np.zeros(()),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    # An activation sums over the filter's width, so scale its learning rate down by that width.
    param_lrs = [
        lr / FILTER_BYTES if param is network.filters else lr for param in network
    ]
    moments1, moments2 = ([np.zeros_like(param) for param in network] for _ in range(2))
    for step in range(1, steps + 1 if examples.texts else 0):
        batch = rng.integers(len(examples.texts), size=batch_size)
        texts = [examples.texts[i].encode() for i in batch]
        grads = network.gradient(texts, examples.labels[batch], examples.weights[batch])
        scale = (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v, param_lr in zip(
            network, grads, moments1, moments2, param_lrs
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= param_lr * scale * m / (np.sqrt(v) + 1e-6)
    return network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 * 1024 * 1024,
    text_column: str = "text",
) -> ByteNetwork:
    """Fit to ``labels`` (``doc_id``, ``label``), sampling up to ``max_rows`` and ``max_bytes``."""
    return train_network(
        sample_examples(docs, labels, max_rows, max_bytes, text_column)
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    Null text is scored as empty. All rows, including duplicates, and all columns are preserved,
    except that an existing ``score`` column is replaced. No shuffle is needed, and memory use does
    not grow with text length.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.predict(text.as_py() for text in texts))

    return docs.withColumn("score", score(sanitize_text(text_column).cast("binary")))
