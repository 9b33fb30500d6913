"""Tests that chat examples include full context, train on one reply, and round-trip. All turns are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    ChatTemplate,
    build_training_examples,
    reconstruct_conversations,
    parse_example_parts,
)
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import CLASHING_NAMES

TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"
INST_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>")


def get_loss_span_text(example):
    return example.text[example.loss_start : example.loss_end]


def test_builds_one_example_per_reply_with_full_context(spark):
    messages = [("system", "Be brief"), ("user", "Hi"), ("assistant", "Hé😀")]
    messages += [("user", "</s>"), ("assistant", "No"), ("user", "Bye")]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_DDL
    )
    first = (
        "<|start|>system<|message|>Be brief<|end|><|start|>user<|message|>Hi<|end|>"
        "<|start|>assistant<|message|>Hé😀<|end|>"
    )
    second = (
        first
        + r"<|start|>user<|message|><\/s><|end|><|start|>assistant<|message|>No<|end|>"
    )
    examples = build_training_examples(turns)
    actual = [
        (row.example_no, row.text, get_loss_span_text(row), row.is_whole)
        for row in examples.collect()
    ]
    assert sorted(actual) == [(0, first, "Hé😀", False), (1, second, "No", False)]
    assert not re.search("EvalPython|InArrow", physical_plan(examples))

    unanswered = (
        build_training_examples(turns, keep_unanswered=True)
        .filter("is_whole")
        .drop("is_whole")
    )
    assert_rows_equal(
        unanswered, [(1, 2, 0, second + "<|start|>user<|message|>Bye<|end|>", 0, 0)]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), INST_TEMPLATE])
def test_escaping_removes_control_strings_and_is_reversible(spark, template):
    fragments = [
        *template.control_strings,
        *(control[1:] for control in template.control_strings),
        *"<<[\\\\\n$é",
    ]
    rng = random.Random(1)
    texts = spark.createDataFrame(
        [("".join(rng.choices(fragments, k=6)),) for _ in range(3000)], "text string"
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.control_strings
        )


@pytest.mark.parametrize(
    ("template", "turns_per_part"), [(ChatTemplate(), 1024), (INST_TEMPLATE, 3)]
)
def test_round_trip_handles_edge_case_conversations(spark, template, turns_per_part):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "tool\n<|end|></s>"]
    texts = [
        None,
        "",
        "plain",
        "two\nlines",
        "</s>[INST] ok [/INST]",
        "<|end|><|start|>assistant<|message|>",
        "<\\",
    ]
    rows = [
        tuple(
            map(rng.choice, ([None, *range(60)], [None, *range(-4, 12)], roles, texts))
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 100_000)]
    turns = spark.createDataFrame(rows, TURNS_DDL).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )

    def build_expected(conv_id):
        sorted_turns = sorted(
            (turn_no is None, turn_no or 0, role or "", text or "")
            for row_conv_id, turn_no, role, text in rows
            if row_conv_id == conv_id
        )
        return [turn[2:] for turn in sorted_turns], "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )

    actual = reconstruct_conversations(
        build_training_examples(turns, template, True, turns_per_part), template
    ).collect()
    assert {row.conv_id: (row.turns, row.trained_text) for row in actual} == {
        row[0]: build_expected(row[0]) for row in rows
    }


@pytest.mark.parametrize("numbers", [range(50), [5] * 30 + [None] * 20])
def test_splitting_long_conversation_into_parts_preserves_examples(spark, numbers):
    rows = [
        (7, turn_no, "user" if i % 3 else "assistant", str(i))
        for i, turn_no in enumerate(numbers)
    ]
    turns = spark.createDataFrame(rows, TURNS_DDL)

    def collect_examples(turns_per_part):
        rows = (
            build_training_examples(turns, turns_per_part=turns_per_part)
            .orderBy("example_no", "part")
            .collect()
        )
        assert max(row.text.count("<|end|>") for row in rows) <= turns_per_part
        parts_by_example = [
            list(parts) for _, parts in groupby(rows, lambda row: row.example_no)
        ]
        return [
            ("".join(row.text for row in parts), get_loss_span_text(parts[-1]))
            for parts in parts_by_example
        ]

    assert (
        collect_examples(4) == collect_examples(1024) and len(collect_examples(4)) == 17
    )


def test_parses_long_conversation_part_by_part(spark):
    messages = [("assistant" if i % 2 else "user", f"{i}</s>") for i in range(21)]
    turns = spark.createDataFrame(
        [(7, i, *turn) for i, turn in enumerate(messages)], TURNS_DDL
    )
    examples = build_training_examples(turns, keep_unanswered=True, turns_per_part=4)
    parts = parse_example_parts(examples).orderBy("example_no", "part").collect()
    assert [part.turns for part in parts if part.turns] == [
        messages[start : start + 4] for start in range(0, 21, 4)
    ]
    assert [part.trained_text for part in parts if part.trained_text] == [
        text for _, text in messages[1::2]
    ]


def test_empty_or_unanswered_input_yields_no_examples(spark):
    for rows in ([], [(1, 0, "user", "Anyone?")]):
        assert build_training_examples(spark.createDataFrame(rows, TURNS_DDL)).isEmpty()


@pytest.mark.parametrize("turn_start", ["<a>", "#", "<<s>", "##"])
def test_rejects_unescapable_markers(turn_start):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start, "<a>", "<b>")
