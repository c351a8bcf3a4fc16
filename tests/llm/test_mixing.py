import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.llm.mixing import cycling_weights, fixed_weights, mix_sources
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def skewed(table):
    rng = random.Random(0)
    sizes = [int(rng.paretovariate(1.5) * 5) for _ in range(4000)]
    return table(
        [(n, "w " * size, rng.choice("aaabc")) for n, size in enumerate(sizes)], SCHEMA
    )


def test_redistributes_excess_budget_from_capped_sources(table):
    sizes = {"Z": 10, "a": 90, "é": 400, None: 500}
    docs_df = table(
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        SCHEMA,
    )
    plan_df = mix_sources(docs_df, cycling_weights([5, 2, 1]), budget=0.98)
    assert_same_rows(
        plan_df.select("source", "target"),
        [("Z", 20), ("a", 180), ("é", 130), (None, 650)],
    )


def test_each_source_is_within_one_document_of_target(skewed):
    plan_df = mix_sources(skewed, fixed_weights({"a": 1, "b": 1.1}), budget=0.6)
    sampling_rate = col("target") / col("source_size")
    assert plan_df.filter(F.abs(col("copies") - sampling_rate) >= 1).isEmpty()
    summary_df = plan_df.groupBy("source").agg(
        F.abs(F.sum(col("size") * col("copies")) - F.max("target")) < F.max("size"),
        F.abs(F.sum(col("copies") - sampling_rate)) < 1,
        F.max("copies"),
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", True, True, 1),
        ("b", True, True, 2),
        ("c", True, True, 0),
    ]


def test_sampling_depends_on_seed_but_not_on_partitioning(skewed, configure):
    def sample_copy_counts(docs_df, seed):
        return collect_sorted_rows(
            mix_sources(docs_df, cycling_weights([1]), seed=seed), "doc_id", "copies"
        )

    baseline = sample_copy_counts(skewed, 1)
    configure("spark.sql.shuffle.partitions", 17)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        baseline
        == sample_copy_counts(skewed.repartition(5), 1)
        != sample_copy_counts(skewed, 2)
    )


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    plan_df = mix_sources(odd_docs, cycling_weights([1]), budget=9)
    expected = [
        (doc_id, len((text or "").encode().split()), 2)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(plan_df.select("doc_id", "size", "copies"), expected)
    empty_text_plan_df = mix_sources(
        odd_docs.filter("doc_id IN (1, 2)"), cycling_weights([1])
    )
    assert collect_sorted_rows(empty_text_plan_df, "target", "copies") == [
        (0, 0),
        (0, 0),
    ]
    assert mix_sources(odd_docs.limit(0), cycling_weights([1])).isEmpty()
