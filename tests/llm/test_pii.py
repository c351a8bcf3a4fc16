"""Tests for PII detection. All addresses, numbers and accounts are synthetic."""

import random
import re

import pytest

from footfall.llm.pii import BASE_RECOGNIZERS, detect_pii
from tests.support import collect_sorted_rows


def luhn(match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def by_plain_rules(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture
def spans_of(table):
    def detect_spans(texts, **options):
        spans_by_doc_id = dict(
            collect_sorted_rows(
                detect_pii(table(enumerate(texts)), **options), "doc_id", "spans"
            )
        )
        return [
            [tuple(span.values()) for span in spans_by_doc_id[i]]
            for i in range(len(texts))
        ]

    return detect_spans


def test_base_recognizers_match_reference_regexes_on_fuzzed_text(spans_of):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "0000255.",
        "256.",
        "+44 20 7946",
    ]
    fragments += [
        *"0189 .-+@()x\n\x00",
        "😀",
        " order ",
        "4222222222222",
        "99999999999.",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    actual = spans_of(texts, recognizers=BASE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(by_plain_rules, texts)
    )


def test_validates_card_and_iban_checksums(spans_of):
    texts = ["4111-1111-1111-1111", "4111-1111-1111-1112"]
    texts += ["to GB82 WEST 1234 5698 7654 32.", "to GB83 WEST 1234 5698 7654 32."]
    assert spans_of(texts) == [[("card", 0, 19, 0.7)], [], [("iban", 3, 30, 0.8)], []]


def test_context_is_required_for_weak_matches_and_only_rescores_strong_matches(
    spans_of,
):
    expected = {
        "219-09-9999": [],
        "SSNs 219-09-9999, 219-09-9998": [("ssn", 5, 16, 0.6), ("ssn", 18, 29, 0.6)],
        "SSN 666-09-9999": [],
        "(202) 555-0143 is my mobile": [("local_phone", 0, 14, 0.6)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.4)],
        f"ssn{' ' * 50}219-09-9999": [],
    }
    assert spans_of(list(expected)) == list(expected.values())


def test_handles_long_repetitive_text_and_many_spans(spans_of):
    long_text_spans, dense_spans = spans_of(
        ["1 " * 100_000 + "a" * 200_000 + " b@c" + ".d" * 50_000, "é@ a@b.c " * 30_000]
    )
    assert [span[:3] for span in long_text_spans] == [("email", 400_001, 500_004)]
    assert [span[1] for span in dense_spans] == list(range(3, 270_000, 9))


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    result_df = detect_pii(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert collect_sorted_rows(result_df, "spans") == [([],)] * odd_docs.count()
    assert detect_pii(odd_docs.limit(0)).isEmpty()
