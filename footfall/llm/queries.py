"""Queries that run the text operators with production settings, given a session and data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``,
``html``), each stored as ``<name>.parquet``. Long outputs are reported as digests.
"""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from footfall.llm.decontamination import find_leaks, flag_contaminated
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.html_extraction import extract_main_text
from footfall.llm.mixing import cycling_weights, mix_sources
from footfall.llm.pii import BASE_RECOGNIZERS, detect_pii
from footfall.llm.quality import fit_quality, score_quality
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.substring_dedup import remove_duplicate_substrings
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.queries.dataset import get_table_path

THRESHOLD = 0.3
REPEAT_WORDS = 13
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
MIX_PARAMS = {"weights": cycling_weights([5, 2, 1]), "budget": 1.5, "max_repeats": 2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for query ``name``. It reads views named after the tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


@dataclass(frozen=True)
class Holdout:
    """A ``labels`` column and the fold held out from training, assigned by CRC-32 of the id."""

    label: str
    folds: int
    fold: int

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for rows outside the held-out fold."""
        labels = read(spark, data_dir, "labels").filter(~self._held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def report(self, scored: DataFrame) -> DataFrame:
        """Return each document's holdout flag, score and predicted label."""
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self._held_out().alias("held_out"), "score", predicted
        )

    def _held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(self.fold)


QUALITY_HOLDOUT = Holdout("quality", folds=5, fold=0)
TOXICITY_HOLDOUT = Holdout("toxic", folds=4, fold=2)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and flag the document to keep."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read(spark, data_dir, "documents")
    network = fit_quality(docs, QUALITY_HOLDOUT.training_labels(spark, data_dir))
    return QUALITY_HOLDOUT.report(score_quality(docs, network))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, after deobfuscating its words."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, TOXICITY_HOLDOUT.training_labels(spark, data_dir))
    return TOXICITY_HOLDOUT.report(score_toxicity(docs, model))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read(spark, data_dir, "documents")
    return flag_contaminated(docs, find_leaks(docs, read(spark, data_dir, "benchmark")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduped = remove_duplicate_substrings(
        read(spark, data_dir, "documents"), REPEAT_WORDS
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read(spark, data_dir, "documents"), **SIMHASH_PARAMS)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    plan = mix_sources(read(spark, data_dir, "documents"), **MIX_PARAMS)
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared", "n_marked")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
