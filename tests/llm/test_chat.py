"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from footfall.llm.chat import (
    SPECIAL_TOKENS,
    PART_SCHEMA,
    escape,
    format_chats,
    extract_span_texts,
    parse_turns,
)
from tests.llm.corpus import LONG_TEXT
from tests.support import assert_same_rows, collect_sorted_rows


def make_text_content(text):
    return [{"type": "text", "text": text}]


@pytest.fixture
def messages(table):
    return lambda rows: table(
        rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def parse_formatted_chats(chats_df):
    return chats_df.select(
        "conv_id",
        "segment",
        parse_turns(col("formatted")).alias("turns"),
        extract_span_texts(col("formatted"), col("loss_spans")).alias("trained"),
    )


def test_attachments_become_numbered_placeholders_excluded_from_loss_spans(messages):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    other_attachments = [
        {"type": "document", "uri": "a.pdf", "pages": 2},
        {"type": "video", "uri": "b.mp4"},
    ]
    rows = [
        (1, 1, "assistant", [*make_text_content("é😀"), audio]),
        (1, 0, "user", [image, *make_text_content("Who?"), *other_attachments]),
    ]
    chat = format_chats(messages(rows)).first()

    assert chat.formatted == (
        "<s><|turn|>user<|content|><|image_1|>\nWho?\n<|document_2|>\n<|document_3|></s>"
        "<|turn|>assistant<|content|>é😀\n<|audio_4|></s>"
    )
    assert [chat.formatted[span.start : span.end] for span in chat.loss_spans] == [
        "é😀"
    ]
    actual = [
        (chat.formatted[a.start : a.end], a.turn, a.uri, a.tokens)
        for a in chat.attachments
    ]
    assert actual == [
        ("<|image_1|>", 0, "cat.png", 6),
        ("<|document_2|>", 0, "a.pdf", 512),
        ("<|document_3|>", 0, "b.mp4", 256),
        ("<|audio_4|>", 1, "purr.wav", 38),
    ]
    assert (chat.n_turns, chat.expanded_tokens) == (2, 6 + 512 + 256 + 38 + 1 + 2)


def test_adversarial_texts_and_roles_round_trip(messages, table):
    fragments = [
        *SPECIAL_TOKENS,
        *"<[\\/|>\n$",
        "s>",
        "INST]",
        "<|turn|>",
        "<|content|>",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    conversations = [
        [(text[::-1], text), ("assistant", text), (text, "")] for text in texts
    ]
    rows = [
        (conv_id, turn, role, make_text_content(text))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    expected = [
        (
            conv_id,
            0,
            [{"role": role, "text": text} for role, text in turns],
            [texts[conv_id]],
        )
        for conv_id, turns in enumerate(conversations)
    ]
    assert_same_rows(parse_formatted_chats(format_chats(messages(rows))), expected)

    escaped = collect_sorted_rows(table(enumerate(texts)).select(escape(col("text"))))
    assert not any(token in text for (text,) in escaped for token in SPECIAL_TOKENS)


def test_splits_long_conversation_into_segments_without_losing_turns(messages):
    rows = [(1, turn, "assistant", make_text_content(str(turn))) for turn in range(25)]
    segments = collect_sorted_rows(
        parse_formatted_chats(format_chats(messages(rows), segment_turns=10)),
        "segment",
        "trained",
    )
    assert [len(loss_texts) for _, loss_texts in segments] == [10, 10, 5]
    assert [text for _, loss_texts in segments for text in loss_texts] == list(
        map(str, range(25))
    )


def test_handles_edge_case_messages_and_empty_input(messages, with_clashes):
    rows = [
        (1, 2, "user", make_text_content("b")),
        (1, 2, "user", make_text_content("a")),
        (1, 2, "user", make_text_content("a")),
    ]
    rows += [
        (1, 0, None, None),
        (1, 1, "assistant", make_text_content(None)),
        (1, None, "user", []),
    ]
    rows += [(None, 0, "assistant", [None, *make_text_content(LONG_TEXT)])]
    chats_df = parse_formatted_chats(format_chats(with_clashes(messages(rows))))
    assert_same_rows(
        chats_df.select("conv_id", "segment", "turns.role", "turns.text", "trained"),
        [
            (
                1,
                0,
                ["", "assistant", "user", "user", "user"],
                ["", "", "a", "a", "b"],
                [""],
            ),
            (1, None, ["user"], [""], []),
            (None, 0, ["assistant"], [f"\n{LONG_TEXT}"], ["", LONG_TEXT]),
        ],
    )
    assert format_chats(messages([])).isEmpty()
