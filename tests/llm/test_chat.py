"""Tests for layout detection and lossless chat template round trips. All conversations are synthetic."""

import hashlib
import json
import random

from tallyflow.llm.chat import (
    TURN_START,
    digest_conversations,
    format_conversations,
    parse_turns,
    unescape,
)
from tallyflow.llm.chat_layouts import (
    Layout,
    FixedRoleTurn,
    canonical_turns,
    match_layouts,
    parse_records,
)
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def _collect_turns(turns_df) -> dict[int, list]:
    conversations: dict[int, list] = {}
    for conv_id, _, role, text in collect_sorted_values(
        turns_df, "conv_id", "step", "role", "text"
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def _digest(turns: list[tuple[str, str]]) -> tuple:
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return len(turns), turns_sha256, len(loss_text), loss_sha256


def test_detects_layout_per_record_in_mixed_input(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Q", "name": "x"},
                {"role": "assistant", "content": "A"},
            ],
            "id": 7,
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A"},
        {"completion": "A", "prompt": "Q", "text": "Q A"},
        {"question": "Q", "answer": "A", "context": None},
        {"system": "S", "instruction": "Q", "context": "C", "response": "A"},
        {"prompt": "Q"},
        {"prompt": "Q", "answer": "A"},
    ]
    json_df = table(
        spark,
        enumerate([*map(json.dumps, records), "{broken", None]),
        "conv_id long, json string",
    )
    parsed_df = parse_records(json_df)
    with_context = [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")]
    assert _collect_turns(canonical_turns(parsed_df)) == dict(
        enumerate([EXCHANGE] * 5 + [with_context])
    )
    assert collect_sorted_values(
        match_layouts(parsed_df).filter("layout IS NULL"), "conv_id"
    ) == [6, 7, 8, 9]


def test_supports_custom_nested_layout(spark):
    layout = Layout(
        "calls",
        [
            FixedRoleTurn("user", ["call.request.text"]),
            FixedRoleTurn("assistant", ["call.reply"]),
        ],
    )
    json_df = table(
        spark,
        [(1, '{"call": {"request": {"text": "Q"}, "reply": "A"}}')],
        "conv_id long, json string",
    )
    assert _collect_turns(
        canonical_turns(parse_records(json_df, [layout]), [layout])
    ) == {1: EXCHANGE}


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns_df = table(
        spark,
        [(1, 0, "user", "hi"), (1, 1, "assistant", "\U0001f600<|im_end|>")],
        TURN_SCHEMA,
    )
    [row] = collect_rows(format_conversations(canonical_turns(turns_df)))
    user_turn = "<|im_start|>user\nhi<|im_end|>\n"
    assert (
        row["formatted"]
        == user_turn + "<|im_start|>assistant\n\U0001f600<\\|im_end|><|im_end|>\n"
    )
    assert row["loss_spans"] == [{"start": 52, "end": 64}]


def test_adversarial_texts_and_roles_round_trip_through_size_bounded_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "$1",
        "%0A",
        "+",
        " ",
        "é",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def generate_conversation(turn_count):
        return [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(turn_count)
        ]

    conversations = {
        conv_id: generate_conversation(3 if conv_id else 303) for conv_id in range(40)
    }
    conversations[40] = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    parts_df = format_conversations(
        canonical_turns(table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)),
        part_chars=500,
    )

    parts = collect_sorted_values(
        parts_df, "conv_id", "part", "formatted", "loss_spans"
    )
    assert max(len(formatted) for _, _, formatted, _ in parts) < 800
    assert sum(formatted.count(TURN_START) for _, _, formatted, _ in parts) == len(rows)
    assert [
        turn for _, _, formatted, _ in parts for turn in parse_turns(formatted)
    ] == [row[2:] for row in rows]
    loss_texts = [
        unescape(formatted[span["start"] : span["end"]])
        for _, _, formatted, spans in parts
        for span in spans
    ]
    assert loss_texts == [text for _, _, role, text in rows if role == "assistant"]
    digests = collect_by_id(
        digest_conversations(parts_df),
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    assert digests == {
        conv_id: _digest(turns) for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_long_text_and_conflicting_columns(spark):
    long_text = "x" * 3_000_000
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "tie"),
        (None, 1, "a", long_text),
        *[(None, 0, None, None)] * 2,
    ]
    records_df = with_conflicting_columns(
        table(spark, rows, TURN_SCHEMA), "step layout part end content prompt"
    )
    digests_df = digest_conversations(format_conversations(canonical_turns(records_df)))
    expected = [("", ""), ("", ""), ("a", long_text), ("b", "tie"), ("a", "last")]
    assert collect_by_id(
        digests_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == {None: _digest(expected)}


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(canonical_turns(table(spark, [], TURN_SCHEMA)))
        ).collect()
        == []
    )
