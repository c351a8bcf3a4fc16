import hashlib
import random
import re

import pytest

from footfall.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, collect_sorted_rows


def reference_exact_dedup(docs):
    ids_by_text = {}
    for doc_id, text, *_ in docs:
        ids_by_text.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


def test_normalises_only_ascii_whitespace_runs(table):
    texts = ["a b", "a\t\r\n b", "a\x0bb", " a b", "A b", "a b"]
    groups = collect_sorted_rows(
        find_exact_duplicates(table(enumerate(texts))), "doc_id", "keep_id"
    )
    assert groups == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5)]


@pytest.mark.parametrize("tasks", [1, 23])
def test_groups_duplicates_across_range_partitions(table, configure, tasks):
    configure("spark.sql.shuffle.partitions", tasks)
    rng = random.Random(tasks)
    ids = rng.sample(range(-3000, 3000), 3000)
    docs = [
        (doc_id, f"same opening {rng.choice(['hot', rng.randrange(400)])}")
        for doc_id in ids
    ]
    assert_same_rows(find_exact_duplicates(table(docs)), reference_exact_dedup(docs))


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs), reference_exact_dedup(EDGE_CASE_DOCUMENTS)
    )
    assert find_exact_duplicates(odd_docs.limit(0)).isEmpty()
