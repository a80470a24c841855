"""Tests that chat formatting is lossless. All conversations are synthetic."""

import random
from hashlib import sha256

from riskgate.llm.chat import (
    PART_FIELDS,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
    with_text_parts,
)
from riskgate.schemas import to_ddl
from tests.compare import collect_by_key, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, table, add_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{to_ddl(PART_FIELDS)}>>"
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"kind": "text", "text": "😀 see <image/> "},
        {"kind": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"kind": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"kind": "text", "text": "a & b"},
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        None,
        {"kind": "video", "text": "done"},
        {"kind": "audio", "seconds": float("nan")},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    (row,) = collect_rows(format_conversations(table(spark, turns, TYPED_TURN_SCHEMA)))

    def get_span_text(span: dict) -> str:
        return row["formatted"][span["start"] : span["end"]]

    assert row["formatted"] == (
        '<turn role="user">😀 see &lt;image/> <image/><audio/></turn>\n'
        '<turn role="assistant">a &amp; b<document/>done<audio/></turn>\n'
        '<turn role="assistant"></turn>\n'
    )
    assert [
        (get_span_text(item), item["uri"], item["tokens"])
        for item in row["attachments"]
    ] == [
        ("<image/>", "cat.png", 6),
        ("<audio/>", "purr.wav", 38),
        ("<document/>", "cats.pdf", 512),
        ("<audio/>", None, 1),
    ]
    assert list(map(get_span_text, row["loss_spans"])) == ["a &amp; b", "done"]
    assert row["n_tokens"] == 557 + 7 + 6


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, None, None),
    ]
    rows += [(1, -1, "system", "x")] * 2 + [(None, 0, "user", "nobody's")]
    turns = add_conflicting_columns(
        table(spark, rows, TURN_SCHEMA), "offset", "segment", "body", "parts"
    )
    actual = collect_by_key(format_conversations(with_text_parts(turns)), "conv_id")
    expected = [("system", "x")] * 2 + [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_turns(actual[1]["formatted"]) == expected
    assert parse_turns(actual[None]["formatted"]) == [("user", "nobody's")]
    assert compute_conversation_digests(
        format_conversations(with_text_parts(turns.limit(0)))
    ).isEmpty()


def test_skewed_conversation_with_control_strings_round_trips_in_bounded_segments(
    cramped,
):
    rng = random.Random(5)
    control_strings = [
        "</turn>\n",
        '<turn role="assistant">',
        "&lt;",
        "&amp;",
        "&",
        '"',
        "\\",
        "<",
        "é",
    ]
    texts = ["".join(rng.choices(control_strings, k=6)) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS[1:], "long & " * 300_000]
    turns = [(rng.choice(["user", "assistant", 'a">\n<b']), text) for text in texts]
    rows = [(None, i, *turn) for i, turn in enumerate(turns)] + [(8, 0, "user", "")]
    rng.shuffle(rows)

    formatted = format_conversations(
        with_text_parts(table(cramped, rows, TURN_SCHEMA)), segment_chars=999
    )
    segments = collect_rows(formatted.where("conv_id IS NULL").orderBy("segment"))
    assert [
        turn for segment in segments for turn in parse_turns(segment["formatted"])
    ] == turns
    assert max(len(segment["formatted"]) for segment in segments[:-2]) < 1_200

    digests = collect_by_key(compute_conversation_digests(formatted), "conv_id")
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert digests[None]["turns_sha256"] == digest(
        "".join(f"{role}\n{text}\n" for role, text in turns)
    )
    assert (digests[None]["loss_chars"], digests[None]["loss_sha256"]) == (
        len(assistant_text),
        digest(assistant_text),
    )
    assert (digests[8]["n_turns"], digests[8]["n_attachments"]) == (1, 0)
    assert (digests[8]["loss_chars"], digests[8]["loss_sha256"]) == (0, digest(""))
