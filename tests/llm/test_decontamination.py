import random

import numpy as np
import pytest

from footfall.llm.decontamination import find_leaks, flag_contaminated, smith_waterman
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_alignment(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max(), *np.unravel_index(scores.argmax(), scores.shape)


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(20)) for _ in range(2))
        assert smith_waterman(item, passage) == reference_alignment(item, passage)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_detects_exact_and_edited_copies_but_not_short_quotes(table, block_bytes):
    items = [(n, generate_text(n, 30)) for n in range(4)]
    words = items[1][1].split()
    passages = {
        "verbatim": items[0][1],
        "restyled": "“" + ",\n".join(words).upper() + "”",
        "reworded": " ".join(
            "other" if i % 4 == 3 else word for i, word in enumerate(words)
        ),
        "gapped": " ".join(
            words[:8] + words[11:20] + ["some", "new", "words"] + words[20:]
        ),
        "quoted": " ".join(words[:7]),
        "shuffled": " ".join(random.Random(0).sample(words, 30)),
    }
    docs = [
        (name, f"{generate_text(50, 100)} {text} {generate_text(51, 100)}")
        for name, text in passages.items()
    ]
    leaks_df = find_leaks(
        table(docs, "doc_id string, text string"),
        table(items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert_same_rows(
        leaks_df,
        [
            ("verbatim", 0, 1.0, 100, 130),
            ("restyled", 1, 1.0, 100, 130),
            ("reworded", 1, (23 * 2 - 7) / 60, 100, 130),
            ("gapped", 1, (27 * 2 - 6) / 60, 100, 130),
        ],
    )


def test_detects_13_gram_overlap_but_ignores_shared_instruction(table):
    instruction = generate_text(90, 18)
    words = generate_text(0, 80).split()
    items = [(n, f"{instruction} {generate_text(n, 80)}") for n in range(5)]
    passages = [words[30:43], words[30:42], instruction.split()]
    docs = [
        (n, f"before {' '.join(passage)} after") for n, passage in enumerate(passages)
    ]
    assert_same_rows(
        find_leaks(table(docs), table(items, ITEM_SCHEMA)), [(0, 0, 0.26, 1, 14)]
    )


def test_duplicate_benchmark_items_are_not_treated_as_boilerplate(table):
    items = [(n, generate_text(0, 80)) for n in range(6)]
    leaks_df = find_leaks(table([(1, generate_text(0, 13))]), table(items, ITEM_SCHEMA))
    assert_same_rows(leaks_df, [(1, n, 0.26, 0, 13) for n in range(6)])


def test_detects_edited_copy_in_single_document_corpus(table):
    item = generate_text(0, 30)
    edited = " ".join(
        "other" if i % 4 == 3 else word for i, word in enumerate(item.split())
    )
    assert (
        find_leaks(table([(1, edited)]), table([(7, item)], ITEM_SCHEMA)).count() == 1
    )


def test_frequently_leaked_item_is_not_treated_as_common_phrase(table):
    item = generate_text(0, 20)
    docs_df = table(
        [(n, generate_text(n, 20) if n % 3 else item) for n in range(1, 901)]
    )
    flagged_df = flag_contaminated(
        docs_df, find_leaks(docs_df, table([(7, item)], ITEM_SCHEMA))
    )
    expected = [
        (n, False, 0.0, []) if n % 3 else (n, True, 1.0, [7]) for n in range(1, 901)
    ]
    assert_same_rows(flagged_df, expected)


def test_handles_edge_cases_and_empty_inputs(odd_docs, table, with_clashes):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, "text"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(4, 40)),
    ]
    items_df = with_clashes(table(rows, ITEM_SCHEMA))
    leaks_df = find_leaks(odd_docs, items_df)
    assert_same_rows(
        leaks_df, [(4, 4, 1.0, 59_980, 60_000)] * 2 + [(None, None, 1.0, 0, 40)]
    )
    assert flag_contaminated(odd_docs, leaks_df).count() == odd_docs.count()
    assert find_leaks(odd_docs.limit(0), items_df).isEmpty()
    assert find_leaks(odd_docs, items_df.limit(0)).isEmpty()
