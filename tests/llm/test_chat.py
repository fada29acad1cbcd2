"""Tests for chat formatting and role-order validation. All chat turns are synthetic."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_documents import with_conflicting_columns
from txnrisk.llm.audits import compute_chat_digests
from txnrisk.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleStateMachine,
    TurnStyle,
)
from txnrisk.runtime import create_small_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHATML = ChatTemplate(
    styles={
        "user": TurnStyle("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": TurnStyle("<|im_start|>assistant\n", "<|im_end|>\n", loss=True),
    },
    other_role=TurnStyle("<|role|>", "<|says|>"),
    other_style=TurnStyle("<|im_start|>", "<|im_end|>\n"),
    controls=["<|im_start|>", "<|im_end|>", "<|role|>", "<|says|>"],
)


def run_reference_state_machine(machine, turns):
    state = machine.start
    turn_numbers = [turn for turn, _ in turns]
    for turn, role in sorted(
        turns, key=lambda entry: (entry[0] is None, entry[0] or 0)
    ):
        state = machine.transitions[state].get(role)
        if state is None or turn is None or turn_numbers.count(turn) > 1:
            return len(turns), "out_of_order", turn
    return len(turns), "valid" if state in machine.accepting else "unfinished", None


def test_segments_include_control_tokens_and_loss_mask(spark):
    turns = create_small_dataframe(
        spark,
        [(1, 2, "assistant", "A & </s>"), (1, 0, "system", None), (1, 1, "user", "Q")],
        TURN_SCHEMA,
    )
    eos_loss_template = replace(
        INSTRUCT_TEMPLATE,
        styles={
            **INSTRUCT_TEMPLATE.styles,
            "assistant": TurnStyle("<s>", "</s>", True, True),
        },
    )
    (chat,) = eos_loss_template.format(
        with_conflicting_columns(turns, "segments", "status", "salt", "key")
    ).collect()
    assert (chat.status, chat.formatted) == (
        "valid",
        "[SYS][/SYS][INST]Q[/INST]<s>A &0; &2;</s>",
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "A &0; &2;",
        "</s>",
    ]


def test_multilevel_state_machine_matches_sequential_reference(spark):
    rng = np.random.default_rng(0)
    machine = RoleStateMachine()
    conversations = {}
    for conv_id in [None, *range(300)]:
        n_turns = int(rng.integers(1, 9))
        turn_numbers = sorted(
            int(rng.integers(-(2**62), 2**62)) >> int(rng.integers(0, 60))
            for _ in range(n_turns)
        )
        roles = ["system"] * int(rng.integers(2)) + ["user", "assistant"] * 4
        conversations[conv_id] = [
            (
                turn if rng.random() < 0.98 else None,
                role if rng.random() < 0.9 else rng.choice([None, "tool"]),
            )
            for turn, role in zip(turn_numbers, roles)
        ]
    rows = [
        (conv_id, *turn, "")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    actual = {
        row[0]: row[1:]
        for row in machine.run(
            create_small_dataframe(spark, rows[::-1], TURN_SCHEMA)
        ).collect()
    }
    assert actual == {
        conv_id: run_reference_state_machine(machine, turns)
        for conv_id, turns in conversations.items()
    }
    assert {status for _, status, _ in actual.values()} == {
        "valid",
        "unfinished",
        "out_of_order",
    }
    chats = INSTRUCT_TEMPLATE.format(
        create_small_dataframe(spark, rows[::-1], TURN_SCHEMA), turns_per_part=None
    ).collect()
    assert {
        chat.conv_id: (len(chat.segments) // 3, chat.status, chat.first_bad_turn)
        for chat in chats
    } == actual


@pytest.mark.parametrize(
    ("turn_type", "bits", "levels"),
    [("tinyint", 8, 1), ("int", 32, 2), ("bigint", 64, 4)],
)
def test_aggregation_depth_depends_on_turn_column_type(
    spark, capsys, turn_type, bits, levels
):
    turn_numbers = -(2 ** (bits - 1)), -1, 0, 2 ** (bits - 1) - 1
    rows = [
        (1, *turn, "")
        for turn in zip(turn_numbers, ["user", "assistant", "user", "user"])
    ]
    status_df = RoleStateMachine().run(
        create_small_dataframe(
            spark, rows, TURN_SCHEMA.replace("turn bigint", f"turn {turn_type}")
        )
    )
    status_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1 + levels
    assert status_df.collect() == [(1, 4, "out_of_order", turn_numbers[-1])]


def test_unsplit_conversations_are_validated_and_formatted_in_one_shuffle(
    spark, capsys
):
    roles = ["user", "assistant", "assistant", "user", "assistant"]
    turns = create_small_dataframe(
        spark, [(1, turn, role, "x") for turn, role in enumerate(roles)], TURN_SCHEMA
    )
    unsplit_df = INSTRUCT_TEMPLATE.format(turns, turns_per_part=None)
    unsplit_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
    assert unsplit_df.collect() == INSTRUCT_TEMPLATE.format(turns).collect()


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, CHATML])
def test_adversarial_texts_roles_ties_and_nulls_round_trip(spark, template):
    rng = np.random.default_rng(1)
    parts = [
        part
        for control in template.controls
        for part in (control, control[:2], control[2:])
    ]
    parts += ["&", "&0;", "&2;", ";", "\n", "ü"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    None,
                    "judge",
                    "".join(template.controls),
                ]
            ),
            "".join(rng.choice(parts, rng.integers(0, 8))) or None,
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (0, 7, "assistant", "long </s>" * 50_000)]
    chats = template.format(
        create_small_dataframe(spark, rows, TURN_SCHEMA),
        turns_per_part=None,
        mask_out_of_order=False,
    )
    actual = chats.select(
        "conv_id",
        template.parse(F.col("formatted")),
        template.loss_text(F.col("segments")),
    ).collect()
    assert len(actual) == len({row[0] for row in rows})
    for conv_id, turns, loss_text in actual:
        expected = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        assert turns == [(role, text) for _, _, role, text in expected]
        assert loss_text == "".join(
            text for _, _, role, text in expected if role == "assistant"
        )


def test_loss_is_masked_from_first_invalid_turn_onward(spark):
    roles = ["user", "assistant", "assistant", "user", "assistant"]
    turns = INSTRUCT_TEMPLATE.segments(
        create_small_dataframe(
            spark,
            [(1, turn, role, "x") for turn, role in enumerate(roles)],
            TURN_SCHEMA,
        )
    )
    assert {row.turn for row in turns.collect() if row.segments[1].loss} == {1}


def test_large_conversation_is_validated_in_full_and_formatted_in_parts(spark):
    turns = spark.range(70_000).selectExpr(
        "0 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id = 69001, 'user', 'assistant') AS role",
        "'x' AS text",
    )
    parts = (
        INSTRUCT_TEMPLATE.format(turns)
        .select("first_bad_turn", F.size("segments"), F.spark_partition_id())
        .collect()
    )
    first_bad_turns, sizes, partition_ids = zip(*parts)
    assert (set(first_bad_turns), sum(sizes), max(sizes)) == (
        {69_001},
        210_000,
        3 * 1024,
    ) and len(set(partition_ids)) > 1


def test_format_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    turns = create_small_dataframe(spark, [(1, 0, "user", "hi")], TURN_SCHEMA)
    INSTRUCT_TEMPLATE.format(turns).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    assert INSTRUCT_TEMPLATE.format(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"controls": [*INSTRUCT_TEMPLATE.controls, "INST"]},
        {"controls": [*INSTRUCT_TEMPLATE.controls, "]x"]},
        {"controls": [*INSTRUCT_TEMPLATE.controls, "&amp"]},
        {"other_style": TurnStyle("Text:", "[/TEXT]")},
        {"other_role": TurnStyle("[INST]", "[/ROLE]")},
        {"other_role": TurnStyle("[ROLE]", "</s>")},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_chat_digests_match_input_turns(spark, with_rows):
    edge_cases = [
        (900, 1, "assistant", None),
        (900, 0, "user", "&1; <s>"),
        (900, 2, "assistant", "\U0001f600 [/INST]</s>"),
    ]
    table = with_rows("conversations", [*edge_cases, (901, 0, None, "")])
    turns = [tuple(row.values()) for row in table.to_pylist()]

    def build_expected_row(conv_id):
        messages = [
            (role or "", text or "")
            for _, _, role, text in sorted(turn for turn in turns if turn[0] == conv_id)
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(messages), transcript_digest, len(loss_text), loss_digest

    actual = compute_chat_digests(spark.createDataFrame(table)).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        map(build_expected_row, {turn[0] for turn in turns})
    )
