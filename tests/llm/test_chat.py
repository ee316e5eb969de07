"""Tests for chat template formatting. All chat turns in this file are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from tallyhouse.llm.chat import (
    CONTROL_STRINGS,
    PAGE_TURNS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.support import collect_by_id

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows):
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS blocks", "2 AS formatted"
    )
    return format_conversations(turns_df).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )


def test_template_merges_same_role_turns_and_marks_assistant_loss_spans(spark):
    messages = [
        ("system", "be brief"),
        ("user", "hi"),
        ("user", "</s>[INST] ok"),
        ("assistant", "yes 😀"),
        ("assistant", "no"),
    ]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate([*messages, ("tool", "42")])
    ]
    (result,) = formatted(spark, rows[::-1]).collect()
    assert result.formatted == (
        r"<s>[SYS]be brief[/SYS][INST]hi[SEP]<\/s>[\INST] ok[/INST][ANSWER]yes 😀[SEP]no</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert result.n_blocks == 4
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["yes 😀", "no"]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"\\\\[<]>$ \n\r😀é",
        "[\\",
        "<\\",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "", "[SAYS]", "a\nb", "["]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate(
            [3000, *(rng.randint(1, 8) for _ in range(300))]
        )
    }
    conversations[-1] = [
        ("user", "😀" * 300_000),
        ("assistant", "[INST]x" * 100_000),
        ("assistant", "[" + "\\" * 50_000),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    results = collect_by_id(formatted(spark, rows), "conv_id")
    assert results.keys() == conversations.keys()
    for conv_id, messages in conversations.items():
        assert results[conv_id].turns == messages
        assert results[conv_id].loss == "".join(
            text for role, text in messages if role == "assistant"
        )
        assert results[conv_id].n_blocks == len(
            list(groupby(role for role, _ in messages))
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    results = collect_by_id(
        formatted(spark, [*rows, (None, 0, "assistant", None)]), "conv_id"
    )
    assert results[1].turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert (results[None].turns, results[None].loss, results[1].loss_spans) == (
        [("assistant", "")],
        "",
        [],
    )


def test_blocks_and_loss_spans_are_correct_across_page_boundaries(spark):
    block_size = 3 * PAGE_TURNS // 2
    role_expr = f"if(id div {block_size} % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(60 * block_size).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    (result,) = format_conversations(turns_df).collect()
    text = result.formatted
    expected_answers = [
        str(turn) for turn in range(60 * block_size) if turn // block_size % 2
    ]
    assert result.n_blocks == 60
    assert [
        text[start : start + length] for start, length in result.loss_spans
    ] == expected_answers


def test_split_every_limits_turns_per_example(spark):
    turns_df = spark.createDataFrame(
        [(1, turn, "user", str(turn)) for turn in range(3)], TURNS_SCHEMA
    )
    assert sorted(
        format_conversations(turns_df, split_every=2)
        .select("part", "formatted")
        .collect()
    ) == [
        (0, "<s>[INST]0[SEP]1[/INST]"),
        (1, "<s>[INST]2[/INST]"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    examples_df = format_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
