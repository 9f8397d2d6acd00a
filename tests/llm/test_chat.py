"""Tests for chat normalization, formatting and auditing. All chat turns are synthetic."""

import json
import random
from dataclasses import astuple
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seatloom.llm.chat import (
    PART_COLUMNS,
    ChatTemplate,
    audit_chats,
    format_chats,
    group_turns,
    build_message_records,
)
from seatloom.llm.chat_layouts import LAYOUTS, SingleTurnField, normalize_turns
from seatloom.session import create_small_dataframe
from tests.llm.made_up import uses_python_udf, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"id": {"deep": [1]}, "prompt": "Q", "messages": MESSAGES}, "messages", EXCHANGE),
    ({"system": "S", "messages": MESSAGES}, "messages", [("system", "S"), *EXCHANGE]),
    (
        {"messages": [{"content": [{"text": "a"}, {"text": "b"}], "role": "user"}]},
        "messages",
        [("user", "ab")],
    ),
    (
        {"messages": [{"role": None, "content": None}, {"role": "gpt"}]},
        "messages",
        [("", ""), ("gpt", "")],
    ),
    ({"messages": []}, "messages", []),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "conversations",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    ({"completion": "A", "prompt": "Q"}, "prompt_completion", EXCHANGE),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [("user", "Q"), ("assistant", "42")],
    ),
    ({"messages": [{"speaker": "user", "says": "Q"}]}, None, None),
    ({"prompt": "Q", "completion": "A", "response": "B"}, None, None),
    ({"prompt": "Q"}, None, None),
    ([1, 2], None, None),
]


def records(spark, json_records):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, enumerate(json_records), "conv_id long, record string"
        )
    )


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def pairs(turns):
    return None if turns is None else [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layouts_by_schema_fingerprint(spark):
    input_df = records(
        spark,
        [*(json.dumps(record) for record, _, _ in RECORDS), None, "", '{"messages": ['],
    )
    actual = collect_tuples(
        normalize_turns(input_df).orderBy("conv_id").select("layout", "turns", "paths")
    )
    assert [(layout, pairs(turns)) for layout, turns, _ in actual] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    assert actual[0][2] == [
        ".messages",
        ".messages[]",
        ".messages[].content",
        ".messages[].role",
    ]
    formatted_df = format_chats(input_df)
    assert (
        not uses_python_udf(formatted_df)
        and formatted_df.filter("formatted IS NULL AND loss_spans IS NULL").count() == 7
    )


def test_accepts_custom_layout_and_rejects_duplicate_layouts(spark):
    input_df = records(spark, ['{"ask": "Q", "reply": "A"}'])
    custom_layout = (
        SingleTurnField("user", "ask"),
        SingleTurnField("assistant", "reply"),
    )
    assert (
        pairs(
            normalize_turns(input_df, layouts=LAYOUTS | {"own": custom_layout})
            .first()
            .turns
        )
        == EXCHANGE
    )
    with pytest.raises(ValueError):
        normalize_turns(
            input_df, layouts={"one": custom_layout, "other": custom_layout}
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>\n", "<|end|>\n")]
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *astuple(template),
        "<",
        "&",
        "lt;",
        "amp;",
        "\\",
        "$1",
        "\n",
        "🙂",
        "é",
        "/turn>",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(i % 6)
        ]
        for i in range(300)
    ]
    chats.append([("assistant", "long 🙂 " * 300_000)])
    json_records = [
        json.dumps(
            {"messages": [{"role": role, "content": content} for role, content in chat]}
        )
        for chat in chats
    ]
    formatted_df = format_chats(
        records(spark, json_records), template=template
    ).orderBy("conv_id")
    parsed_df = formatted_df.select(
        "formatted",
        template.parse("formatted"),
        template.masked_texts("formatted", "loss_spans"),
    )
    for chat, (rendered, turns, masked_texts) in zip(
        chats, collect_tuples(parsed_df), strict=True
    ):
        assert pairs(turns) == chat and masked_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert (
            rendered.count(template.start)
            == rendered.count(template.middle)
            == rendered.count(template.end)
            == len(chat)
        )


def test_rejects_unescapable_markers():
    for markers in [
        ("### ", "<a>", "<b>"),
        ("<a", "<a>", "<b>"),
        ("<a><b>", "<c>", "<d>"),
    ]:
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_long_conversations_are_split_and_reassembled_in_order(spark):
    rows = [(1, 3 * i - 20, ["user", "assistant"][i % 2], f"é{i}") for i in range(40)]
    rows += [
        (2, None, None, None),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (None, 0, "user", ""),
    ]
    rows += [(3, 0, "user", "in one"), (3, 1, "assistant", "part")]
    parts_df = build_message_records(
        create_turns_df(spark, rows[::-1]), turns_per_part=16
    )
    expected = []
    for conv_id in (1, 2, 3, None):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(transcript) + 17 * len(turns),
            )
        )
    assert_rows_equal(audit_chats(format_chats(parts_df, keep=PART_COLUMNS)), expected)


def test_conversations_over_row_size_limit_are_hashed_incrementally(spark, settings):
    turn_counts = {1: 200, None: 150, 2: 20, 3: 2}
    rows = [
        (row_conv_id, i, ["user", "assistant"][i % 2], f"é{i}")
        for row_conv_id, n_turns in turn_counts.items()
        for i in range(n_turns)
    ]
    formatted_df = format_chats(
        build_message_records(create_turns_df(spark, rows[::-1]), turns_per_part=16),
        keep=PART_COLUMNS,
    )
    expected = []
    for conv_id, n_turns in turn_counts.items():
        transcript = "".join(
            f"{role}\n{text}\n"
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        )
        assistant_text = "".join(f"é{i}" for i in range(1, n_turns, 2))
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                n_turns,
                digests[0],
                len(assistant_text),
                digests[1],
                len(transcript) + 17 * n_turns,
            )
        )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        audit_df = audit_chats(formatted_df, max_row_bytes=1000)
        assert uses_python_udf(audit_df)
        assert_rows_equal(audit_df, expected)


def test_part_size_is_bounded_when_all_turn_numbers_tie(spark):
    parts_df = group_turns(
        create_turns_df(spark, [(None, None, "user", str(i % 50)) for i in range(900)]),
        turns_per_part=16,
    )
    assert tuple(
        parts_df.agg(F.max(F.size("turns")), F.sum(F.size("turns"))).first()
    ) == (16, 900)


def test_preserves_very_long_turns_with_default_settings(spark):
    long_conversation_df = spark.range(300).selectExpr(
        "1L AS conv_id", "id AS turn", "600000 AS n_chars"
    )
    turns_df = long_conversation_df.union(
        spark.range(3).selectExpr("2L", "id", "IF(id = 1, 20000001, 1)")
    )
    turns_df = turns_df.selectExpr(
        "*",
        "IF(turn % 2 = 0, 'user', 'assistant') AS role",
        "repeat('x', n_chars) AS text",
    )
    expected = []
    for conv_id, lengths in {1: [600_000] * 300, 2: [1, 20_000_001, 1]}.items():
        transcript_hash = sha256()
        n_assistant_chars = sum(lengths[1::2])
        for i, length in enumerate(lengths):
            transcript_hash.update(
                f"{['user', 'assistant'][i % 2]}\n{'x' * length}\n".encode()
            )
        expected.append(
            (
                conv_id,
                len(lengths),
                transcript_hash.hexdigest(),
                n_assistant_chars,
                sha256(b"x" * n_assistant_chars).hexdigest(),
            )
        )
    assert_rows_equal(
        audit_chats(
            format_chats(build_message_records(turns_df), keep=PART_COLUMNS)
        ).drop("formatted_chars"),
        expected,
    )


def test_classifies_invalid_records_and_fails_audit_on_unformatted_part(spark):
    input_df = records(
        spark,
        [None, "{", "{}", json.dumps({"prompt": "x" * 20_000_001, "completion": ""})],
    )
    assert_rows_equal(
        format_chats(input_df).select("problem"),
        zip(["missing", "malformed", "unknown_layout", "too_large"]),
    )
    parts_df = records(spark, ["{"]).withColumns(
        {"part": F.lit(0), "is_whole": F.lit(True)}
    )
    with pytest.raises(
        Exception, match="Part 0 of conversation 0 is not formatted: malformed"
    ):
        audit_chats(format_chats(parts_df, keep=PART_COLUMNS))


def test_empty_input_returns_empty_audit(spark):
    assert audit_chats(
        format_chats(
            build_message_records(create_turns_df(spark, [])), keep=PART_COLUMNS
        )
    ).isEmpty()
