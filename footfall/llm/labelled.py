"""Size-bounded stratified sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from footfall.llm.expressions import sanitize_text
from footfall.sources import scratch


@dataclass(frozen=True)
class LabelledExamples:
    """Full texts with 0/1 labels and sample weights (mean 1) that restore the class proportions."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    text_column: str = "text",
) -> LabelledExamples:
    """Sample at most ``max_rows`` documents and ``max_bytes`` of text, half for each label.

    Both DataFrames need a ``doc_id``, and ``labels`` needs a ``label``. Rows with a null id or a
    label other than 0 or 1 are excluded. Ids are deduplicated by taking the maximum label and text.
    Sampling uses a hash of the id, so it does not depend on row order or partitioning. Only the
    sampled texts are shuffled.
    """
    texts = docs.select("doc_id", sanitize_text(text_column).alias("text"))
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    text_bytes = octet_length("text")
    with scratch.scope():
        valid_labels = scratch.materialize(valid_labels, "labels")
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        negatives, positives = (
            valid_labels.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        sample = (
            texts.join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .filter(text_bytes <= max_bytes // 2)
        )
        sample = scratch.materialize(sample, "examples")
        within_budget = (
            sample.select("doc_id", "label", text_bytes.alias("size"))
            .withColumn(
                "so_far",
                F.sum("size").over(Window.partitionBy("label").orderBy(*sort_keys)),
            )
            .filter(col("so_far") <= max_bytes // 2)
        )
        table = (
            sample.join(broadcast(within_budget), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )

    label_values = table["label"].to_numpy()
    weights = (
        np.array([class_counts[label] for label in label_values])
        / np.bincount(label_values)[label_values]
    )
    return LabelledExamples(
        table["text"].to_pylist(),
        label_values,
        weights * len(label_values) / (weights.sum() or 1),
    )


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logit, np.float64))
