"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the output of the previous stage and the data directory described in
:mod:`footfall.llm.queries`, and preserves all input columns regardless of their names. Null text
is treated as empty but stays null in the output, null ids sort last, and empty input produces
empty output.

From the command line, ``spark-submit corpus_pipeline.py DATA OUTPUT`` runs :func:`build`.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from footfall.llm.decontamination import find_leaks
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.mixing import mix_sources
from footfall.llm.queries import (
    MIX_PARAMS,
    SIMHASH_PARAMS,
    THRESHOLD,
    TOXICITY_HOLDOUT,
    read,
)
from footfall.llm.selection import DocumentSelector
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.queries.dataset import get_table_path
from footfall.session import get_or_create_session
from footfall.sources import files
from footfall.sources.scratch import materialize, scope
from footfall.sources.tables import append_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the dataset's labels. Duplicates score the same."""
    model = fit_toxicity(
        read(spark, sf_dir, "documents"),
        TOXICITY_HOLDOUT.training_labels(spark, sf_dir),
    )
    scored = score_toxicity(docs.select(struct("*").alias("row")), model, "row.text")
    return scored.filter(col("score") < THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    selector = DocumentSelector(docs)
    return selector.one_each(find_exact_duplicates(selector.view).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    selector = DocumentSelector(docs)
    clusters = find_near_duplicates(selector.view, **SIMHASH_PARAMS)
    return selector.one_each(clusters.filter(col("doc_id") == col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicates get the same result."""
    selector = DocumentSelector(docs)
    return selector.without(find_leaks(selector.view, read(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per sampled copy of each document, numbered in a new ``copy`` column."""
    selector = DocumentSelector(docs, inputs=("text", "source"))
    return selector.repeated(mix_sources(selector.view, **MIX_PARAMS), col("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, sf_dir: str, folder: str) -> list[dict]:
    """Like :func:`run`, but checkpoint each stage to ``folder`` so an interrupted build can resume.

    Returns one report per ``stage`` with its ``input`` and ``output`` paths and row count
    (``rows``); the last output is the mix. Completed stages are matched by input path, so changed
    data needs a new folder. Every attempt writes a new table; none is overwritten or deleted.
    """
    input_path = get_table_path(sf_dir, "documents")
    reports = []
    for name, stage in STAGES:
        report = files.read_json(spark, f"{folder}/{name}.json")
        if not report or report["input"] != input_path:
            output_path = f"{folder}/{name}-{uuid.uuid4().hex}.parquet"
            with scope():
                n_rows = append_table(
                    stage(spark, spark.read.parquet(input_path), sf_dir), output_path
                )
            report = {
                "stage": name,
                "input": input_path,
                "output": output_path,
                "rows": n_rows,
            }
            files.write_json(spark, f"{folder}/{name}.json", report)
        input_path = report["output"]
        reports.append(report)
    return reports


def main() -> None:
    """Build a training mix, and print a line of JSON for each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="the folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args()
    for report in build(
        get_or_create_session("corpus-pipeline"), args.data, args.output
    ):
        print(json.dumps(report))


if __name__ == "__main__":
    main()
