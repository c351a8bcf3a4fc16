"""Tests for the corpus pipeline. All documents are synthetic."""

import pytest

import corpus_pipeline
from footfall.queries.dataset import get_table_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_ITEM = generate_text(77, 30)
DUPLICATE_IDS = {"exact_dedup": (1, 5, 7), "simhash_near_dedup": (1, 2, 5, 7)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of 40 clean and 40 toxic documents, plus one for each later filter to drop."""
    texts = [generate_text(n, 2000 if n == 1 else 60) for n in range(40)]
    texts += [
        f"{generate_text(n, 30)} stupid jerk {generate_text(-n, 30)}"
        for n in range(40, 80)
    ]
    texts += [
        f"{generate_text(80, 60)} $tup1d j e r k",
        texts[0].replace(" ", "\n"),
        f"{texts[1]} again",
    ]
    texts += [f"{generate_text(81, 60)} {BENCHMARK_ITEM.upper()}"]
    tables = {
        "documents": (
            [(n, text, "web") for n, text in enumerate(texts)],
            "doc_id text source",
        ),
        "labels": ([(n, int(n >= 40)) for n in range(80)], "doc_id toxic"),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id text"),
    }
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns.split()).write.parquet(
            get_table_path(corpus_dir, name)
        )
    return corpus_dir


def test_output_contains_only_clean_deduplicated_documents(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == ["doc_id", "text", "source", "copy"]
    assert set(collect_sorted_rows(mixed_df.filter("copy = 1"), "doc_id")) == {
        (n,) for n in range(40)
    }
    assert collect_sorted_rows(mixed_df.groupBy("copy").count()) == [(1, 40), (2, 20)]


def test_failed_build_resumes_after_completed_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: docs_df.filter(condition)

    def run_build(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.build(spark, data_dir, str(tmp_path))

    failing_stage = make_filter_stage("assert_true(doc_id < 0, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_build(make_filter_stage("doc_id < 10"), failing_stage)
    reports = run_build(failing_stage, make_filter_stage("doc_id > 7"))
    assert [report["rows"] for report in reports] == [10, 2]
    assert collect_sorted_rows(spark.read.parquet(reports[-1]["output"]), "doc_id") == [
        (8,),
        (9,),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_handle_edge_case_documents_and_empty_input(
    spark, odd_docs, data_dir, name, stage
):
    filtered_df = stage(spark, odd_docs, data_dir)
    expected = [
        row
        for i, row in enumerate(EDGE_CASE_DOCUMENTS)
        if i not in DUPLICATE_IDS.get(name, ())
    ]
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df,
        [(*row, *["mine"] * (len(filtered_df.columns) - 3)) for row in expected],
    )
    assert stage(spark, odd_docs.limit(0), data_dir).isEmpty()


def test_mix_handles_edge_case_documents_and_empty_input(spark, odd_docs, data_dir):
    mixed_df = corpus_pipeline.mix(spark, odd_docs, data_dir)
    assert mixed_df.columns == odd_docs.columns
    # Every source other than "books" is small enough to be upsampled to two copies.
    small_sources_df = mixed_df.filter("source IS DISTINCT FROM 'books'").select(
        "doc_id", "text", "source"
    )
    assert_same_rows(
        small_sources_df, [row for row in EDGE_CASE_DOCUMENTS if row[2] != "books"] * 2
    )
    assert corpus_pipeline.mix(spark, odd_docs.limit(0), data_dir).isEmpty()
