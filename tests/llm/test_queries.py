"""Validate the text queries on sample tables against SQL, brute force and held-out labels."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.queries.dataset import get_table_path
from tests.llm.test_pii import by_plain_rules
from tests.llm.test_simhash import bit_by_bit, reference_simhash_clusters
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def sample(small_dir):
    return lambda table_name, *columns: collect_sorted_rows(
        pq.read_table(get_table_path(small_dir, table_name)), *columns
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_deduplication_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(get_table_path(small_dir, "documents")).create_view(
            "documents"
        )
        expected = conn.sql(queries.get_reference_sql(query.__name__)).to_arrow_table()
    result_df = query(spark, small_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_simhash_clusters_match_brute_force(spark, small_dir, sample):
    fingerprints = [
        (doc_id, bit_by_bit(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{bits % 2**64:016x}", cluster_id)
        for doc_id, bits, cluster_id in reference_simhash_clusters(fingerprints)
    ]
    assert_same_rows(queries.simhash_dedup(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query, holdout",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_classifiers_meet_minimum_per_class_recall_on_holdout(
    spark, small_dir, sample, query, holdout
):
    predictions = dict(
        collect_sorted_rows(
            query(spark, small_dir).where("held_out"), "doc_id", "predicted"
        )
    )
    ids = [doc_id for (doc_id,) in sample("documents", "doc_id")]
    assert set(predictions) == {
        doc_id
        for doc_id in ids
        if zlib.crc32(b"%d" % doc_id) % holdout.folds == holdout.fold
    }
    labels = [
        row
        for row in sample("labels", "doc_id", holdout.label)
        if row[0] in predictions
    ]
    for true_label in (0, 1):
        class_predictions = [
            predictions[doc_id] for doc_id, label in labels if label == true_label
        ]
        assert class_predictions.count(true_label) >= 0.8 * len(class_predictions) > 0


def test_flags_documents_containing_benchmark_items(spark, small_dir, sample):
    items = sample("benchmark", "item_id", "text")
    expected = [
        (doc_id, sorted(item_id for item_id, item in items if item in text))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_same_rows(result_df.select("doc_id", "item_ids"), expected)


def test_page_texts_extracts_articles_and_removes_boilerplate(spark, small_dir, sample):
    def extract_article_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    result = queries.page_texts(spark, small_dir).toArrow()
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in sample("pages", "page_id", "html")
    }
    assert dict(collect_sorted_rows(result, "page_id", "text")) == expected
    # Sample pages are assigned random templates, so neighbouring pages only sometimes share one.
    n_shared, n_marked = (
        sum(result[name].to_pylist()) for name in ("n_shared", "n_marked")
    )
    boilerplate_matches = [
        re.findall('<li>|<footer>|class="ad"', page)
        for (page,) in sample("pages", "html")
    ]
    assert n_shared > 0 and n_shared + n_marked == sum(map(len, boilerplate_matches))


def test_pii_spans_match_reference_rules(spark, small_dir, sample):
    expected = [
        (doc_id, ",".join(":".join(map(str, span)) for span in by_plain_rules(text)))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.personal_data(spark, small_dir).select("doc_id", "spans"), expected
    )


def test_source_mix_allocates_full_budget_and_meets_targets(spark, small_dir):
    plan_pdf = queries.source_mix(spark, small_dir).toPandas()
    summary_pdf = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert summary_pdf.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    assert ((summary_pdf.taken - summary_pdf.target).abs() < summary_pdf["size"]).all()
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
