"""Tests for chat layout normalization and template round trips. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from holderscope.llm.chat_layouts import (
    LAYOUTS,
    normalize_turns,
    make_prompt_response_layout,
    group_turns,
)
from holderscope.llm.chat_template import ChatTemplate, extract_masked_texts
from holderscope.sources.schemas import BIGINT, STRING, make_schema
from holderscope.sources.storage import create_literal_df
from tests.compare import get_physical_plan

RECORDS_SCHEMA = make_schema(id=BIGINT, record=STRING)
BASIC_TURNS = [("user", "Hi"), ("assistant", "Hello")]
TURNS_WITH_SYSTEM_PROMPT = [("system", "Be brief"), *BASIC_TURNS]
CONTENT_PARTS = [{"type": "text", "text": "One"}, {"type": "text", "text": "Two"}]
MESSAGES = [{"role": role, "content": text} for role, text in TURNS_WITH_SYSTEM_PROMPT]
CASES = [
    ({"messages": MESSAGES}, "messages", TURNS_WITH_SYSTEM_PROMPT),
    ({"meta": {"a": [1]}, "messages": MESSAGES[1:]}, "messages", BASIC_TURNS),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "message_parts",
        [("user", "One\nTwo")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "tool", "content": "[1]"},
            ]
        },
        "mixed_messages",
        [("user", "One\nTwo"), ("tool", "[1]")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        BASIC_TURNS,
    ),
    (
        {"system": "Be brief", "instruction": "Hi", "input": "", "output": "Hello"},
        "instruction",
        TURNS_WITH_SYSTEM_PROMPT,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "system": None},
        "completion",
        BASIC_TURNS,
    ),
    ({"prompt": "Hi", "response": "Hello"}, "response", BASIC_TURNS),
    ({"question": "Hi", "answer": ""}, "question", [("user", "Hi"), ("assistant", "")]),
    ({"prompt": {"text": "Hi"}, "completion": "Hello"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    return create_literal_df(spark, enumerate(texts), RECORDS_SCHEMA).repartition(2)


def test_detects_layout_from_fingerprint(spark):
    texts = [*(json.dumps(record) for record, _, _ in CASES), "{broken", "", None]
    conflicting_df = make_records_df(spark, texts).withColumns(
        {"turns": F.lit(1), "input_id": F.lit(2)}
    )
    rows = sorted(normalize_turns(conflicting_df).collect())
    assert [(row.layout, row.turns) for row in rows] == [c[1:] for c in CASES] + [
        (None, None)
    ] * 3
    assert rows[0].fingerprint == rows[1].fingerprint != rows[3].fingerprint
    assert {row.input_id for row in rows} == {2}


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    nested_layout = make_prompt_response_layout(
        "nested", ("request.body",), "reply.choices[].text"
    )
    record = {"request": {"body": "Hi"}, "reply": {"choices": [{"text": "Hello"}]}}
    chats = normalize_turns(
        make_records_df(spark, [json.dumps(record)]), layouts=[nested_layout]
    )
    assert chats.first().turns == BASIC_TURNS
    with pytest.raises(ValueError, match="both fit"):
        normalize_turns(
            chats,
            layouts=[
                *LAYOUTS,
                make_prompt_response_layout("again", ("prompt",), "completion"),
            ],
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|\n", "<|end|>")]
)
def test_template_round_trips_adversarial_text(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        "\\",
        "#",
        "<",
        "/turn>",
        "|",
        ":",
        " ",
        "\n",
        "$1",
        "🙂",
        "é",
        "assistant",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(i % 6)
        ]
        for i in range(300)
    ] + [[("assistant", "long ### " * 50_000)]] * 2
    texts = [json.dumps([{"role": r, "text": t} for r, t in chat]) for chat in chats]
    turns = F.from_json("record", "array<struct<role: string, text: string>>")
    rendered = template.render(
        make_records_df(spark, texts).select("id", turns.alias("turns"))
    )
    result = rendered.select(
        "id",
        "formatted",
        template.parse(rendered.formatted),
        extract_masked_texts(rendered.formatted, rendered.loss_spans),
    )
    for chat, (_, formatted, parsed, masked) in zip(
        chats, sorted(result.collect()), strict=True
    ):
        assert parsed == chat
        assert masked == [text for role, text in chat if role == "assistant"]
        assert (
            formatted.count(template.opening)
            == formatted.count(template.closing)
            == len(chat)
        )


def test_loss_spans_match_assistant_turns_in_long_conversation(spark):
    def make_turn(index):
        role = F.when(index % 2 == 0, "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.concat(F.lit("é"), index).alias("text"))

    turns = F.transform(F.sequence("id", F.lit(2**17 + 1)), make_turn)
    rendered = ChatTemplate().render(spark.range(1).select(turns.alias("turns")))
    [(masked,)] = rendered.select(
        extract_masked_texts(rendered.formatted, rendered.loss_spans)
    ).collect()
    assert masked == [f"é{index}" for index in range(1, 2**17 + 2, 2)]


def test_group_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "alone"),
    ]
    schema = make_schema(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING)
    assert dict(group_turns(create_literal_df(spark, rows, schema)).collect()) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "alone")],
    }


def test_handles_null_and_empty_input_without_python_udfs(spark):
    chats = ChatTemplate().render(normalize_turns(make_records_df(spark, [None])))
    assert chats.select("formatted", "loss_spans").collect() == [(None, None)]
    assert "Python" not in get_physical_plan(chats)
    assert (
        ChatTemplate().render(normalize_turns(make_records_df(spark, []))).collect()
        == []
    )
