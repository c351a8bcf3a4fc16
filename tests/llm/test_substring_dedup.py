import itertools
import random
import re

import pytest

from footfall.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(docs, ngram_size):
    tokenized_docs = [
        (doc_id, re.findall("[^ \t-\r]+", text or "")) for doc_id, text, *_ in docs
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        tokenized_docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        removal_mask = [False] * len(words)
        for i in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + ngram_size]), doc_id)
                != doc_id
            ):
                removal_mask[i : i + ngram_size] = [True] * ngram_size
        runs = [
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removal_mask), removed_spans, deduplicated_text


def test_removes_duplicate_13_grams_at_any_offset_but_keeps_12_grams(table):
    docs = []
    for offset in range(8):
        passage = generate_text(offset, 13)
        docs += [
            (offset, f"{generate_text(100 + offset, offset)} {passage} end"),
            (10 + offset, f"one two\n{passage.replace(' ', '  ')} three"),
            (20 + offset, f"four {passage.rsplit(maxsplit=1)[0]} five"),
        ]
    modified_docs = collect_sorted_rows(
        remove_duplicate_substrings(table(docs)).filter("n_removed > 0"),
        "doc_id",
        "text",
    )
    assert modified_docs == [(10 + offset, "one two three") for offset in range(8)]


@pytest.mark.parametrize(
    "length, vocabulary", [(13, "ab"), (6, "abcde"), (1, range(9000))]
)
def test_overlapping_duplicates_match_brute_force(table, length, vocabulary):
    rng = random.Random(length)
    texts = [
        " ".join(map(str, rng.choices(vocabulary, k=rng.randrange(90))))
        for _ in range(150)
    ]
    docs = list(zip(rng.sample(range(-500, 500), 250), texts + [texts[0] + " a"] * 100))
    deduplicated_df = remove_duplicate_substrings(table(docs), length, shard_bytes=1500)
    assert_same_rows(deduplicated_df, reference_substring_dedup(docs, length))


def test_finds_long_duplicates_across_mixed_packet_sizes(table):
    docs = [
        (n, f"{generate_text(n, 20)} {generate_text(n % 3, 3000 if n < 6 else 15)}")
        for n in range(60)
    ]
    assert_same_rows(
        remove_duplicate_substrings(table(docs), shard_bytes=8000),
        reference_substring_dedup(docs, 13),
    )


def test_preserves_row_count_when_duplicate_rows_exceed_shard_size(table):
    docs = [(n, generate_text(n, 20)) for n in range(30)] + [
        (None, generate_text(3, 25))
    ] * 10_001
    assert_same_rows(
        remove_duplicate_substrings(table(docs), shard_bytes=200_000),
        reference_substring_dedup(docs, 13),
    )


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    assert_same_rows(
        remove_duplicate_substrings(odd_docs),
        reference_substring_dedup(EDGE_CASE_DOCUMENTS, 13),
    )
    assert remove_duplicate_substrings(odd_docs.limit(0)).isEmpty()
