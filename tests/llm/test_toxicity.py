"""Tests for the toxicity classifier. All insults and their obfuscated variants are synthetic."""

import random

import pytest
from pyspark.sql.types import StructType

from footfall.llm.deobfuscation import Deobfuscator
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.session import create_small_df
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import collect_sorted_rows

POLITE_WORDS = "you are a very good and kind person who will meet all the little people at school".split()
INSULTS = "idiot stupid loser worthless fool".split()


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        words = rng.choices(POLITE_WORDS, k=30) + rng.choices(
            INSULTS, k=2 * (n % 4 == 0)
        )
        rows.append(
            {
                "doc_id": n,
                "text": " ".join(rng.sample(words, len(words))),
                "label": n % 4 == 0,
            }
        )
    docs_df = create_small_df(
        spark, rows, StructType.fromDDL("doc_id long, text string, label boolean")
    )
    return fit_toxicity(docs_df, docs_df)


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("You 1d10t!", "you idiot"),
        ("$tup!d w0rthle$$ f00l", "stupid worthless fool"),
        ("very s t u p i d person", "very stupid person"),
        ("you are a l o s e r.", "you are a loser"),
        ("i.d.i.o.t l-0-s-3-r stu​pid", "idiot loser stupid"),
        ("loooooser fooooool stuupid", "loser fool stupid"),
        ("id*ot ｉｄｉｏｔ lоsеr", "idiot idiot loser"),
        ("All good,people (2024) will meet!!", "all good people 2024 will meet"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(
    model, disguised, restored
):
    assert Deobfuscator(model.costs).restore(disguised) == restored


def test_insult_score_is_independent_of_obfuscation_and_position(model, table):
    texts = ["you stupid idiot", "you $tuuupid 1 d 1 0 t", f"{LONG_TEXT} stupid idiot"]
    texts += ["you are very kind", LONG_TEXT]
    scored_df = score_toxicity(table(enumerate(texts)), model)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] == scores[2] > 0.9 and max(scores[3:]) < 0.1


def test_restores_insults_with_low_corpus_frequency(table):
    rows = [
        (n, generate_text(n, 60) + " worthless idiot" * (n < 8), n < 8)
        for n in range(100)
    ]
    docs_df = table(
        [*rows, (100, LONG_TEXT, None)], "doc_id long, text string, label boolean"
    )
    deobfuscator = Deobfuscator(fit_toxicity(docs_df, docs_df).costs)
    assert deobfuscator.restore("w0r7h1355 !d!07") == "worthless idiot"
    assert deobfuscator.restore(generate_text(200, 300)) == generate_text(200, 300)


def test_handles_edge_cases_and_empty_input(odd_docs, table):
    labels_df = table(
        [(1, 0), (2, None), (None, 1), (5, 1), (5, 0), (4, 0)], "doc_id long, label int"
    )
    scored_df = score_toxicity(odd_docs, fit_toxicity(odd_docs, labels_df))
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert scored_df.columns == odd_docs.columns and len(scores) == odd_docs.count()
    assert dict(scores)[1] == dict(scores)[2] and all(
        0 < score < 1 for _, score in scores
    )

    untrained_model = fit_toxicity(odd_docs.limit(0), labels_df)
    assert set(
        collect_sorted_rows(score_toxicity(odd_docs, untrained_model), "score")
    ) == {(0.5,)}
    assert score_toxicity(odd_docs.limit(0), untrained_model).isEmpty()
