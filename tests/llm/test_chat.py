"""Exact-output and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgepulse.llm.chat import ChatTemplate, format_parts, concat_parts
from tests.llm.corpus import generate_text, uses_python_udf, with_conflicting_columns
from tests.support import rows

TEMPLATE = ChatTemplate()
SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def make_conversations(spark, turns: list[tuple]):
    records = [dict(zip(SCHEMA, turn)) for turn in turns]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, pa.schema(SCHEMA))
    )


def round_trip_conversations(spark, turns: list[tuple], **options) -> dict:
    """Format each conversation, then parse its turns and masked text from the output."""
    formatted_df = concat_parts(
        format_parts(make_conversations(spark, turns), **options)
    )
    text = F.col("text")
    parsed_cols = TEMPLATE.read_turns(text), TEMPLATE.masked_text(
        text, F.col("loss_spans")
    )
    parsed_rows = formatted_df.select("conv_id", *parsed_cols).collect()
    return {
        conv_id: ([*map(tuple, parsed_turns)], masked)
        for conv_id, parsed_turns, masked in parsed_rows
    }


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_sorts_turns_and_merges_consecutive_turns_with_same_role(spark, turns_per_part):
    turns = [
        (1, 2, "assistant", "é😀"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "a</s>"),
    ]
    formatted_df = concat_parts(
        format_parts(make_conversations(spark, turns), turns_per_part=turns_per_part)
    )
    ((_, text, spans),) = formatted_df.collect()
    assert text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|>"
        "<|im_start|>assistant<|im_sep|>a<\\/s><|im_more|>é😀<|im_end|>"
    )
    assert [text[start : start + length] for start, length in spans] == [
        "a<\\/s>",
        "é😀",
    ]
    assert not uses_python_udf(formatted_df)


def test_adversarial_texts_and_roles_round_trip(spark):
    control_tokens = [
        TEMPLATE.start,
        TEMPLATE.body,
        TEMPLATE.more,
        TEMPLATE.end,
        *TEMPLATE.reserved,
    ]
    fragments = [
        *control_tokens,
        "<",
        "[",
        "\\",
        "|im_end|>",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "a",
    ]
    rng = random.Random(1)
    turns = [
        (
            n // 10,
            n % 10,
            rng.choice(["user", "assistant", *control_tokens[:2]]),
            "".join(sample),
        )
        for n, sample in enumerate(
            rng.choices(fragments, k=rng.randrange(7)) for _ in range(600)
        )
    ]
    expected = {}
    for conv_id, _, role, text in turns:
        previous_turns, masked = expected.get(conv_id, ([], ""))
        expected[conv_id] = [*previous_turns, (role, text)], masked + text * (
            role == "assistant"
        )
    assert round_trip_conversations(spark, turns, turns_per_part=4) == expected

    escaped = (
        make_conversations(spark, turns)
        .select(TEMPLATE.escape(F.col("text")))
        .collect()
    )
    assert not any(token in text for (text,) in escaped for token in control_tokens)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 20_000)
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 0, None, "no role"),
        (1, -3, "assistant", long_text),
        *[(1, 5, "assistant", "again")] * 2,
        (None, 0, "user", "no conversation"),
    ]
    expected_turns = [
        ("assistant", long_text),
        ("", "no role"),
        ("user", ""),
        *[("assistant", "again")] * 2,
    ]
    assert round_trip_conversations(spark, turns) == {
        1: ([*expected_turns, ("assistant", "last")], f"{long_text}againagainlast"),
        None: ([("user", "no conversation")], ""),
    }
    assert round_trip_conversations(spark, []) == {}


@pytest.mark.parametrize("numbered", [True, False])
def test_splits_large_conversation_into_independently_parsable_parts(spark, numbered):
    turns = [(1, n if numbered else None, "user", f"{n:04}") for n in range(3000)]
    parts = format_parts(make_conversations(spark, turns), turns_per_part=100)
    parsed_turns = TEMPLATE.read_turns(F.col("text"), F.col("open_role"))
    assert parts.agg(F.max(F.size(parsed_turns))).first()[0] <= 200
    assert rows(parts.select(F.inline(parsed_turns))) == [turn[2:] for turn in turns]


def test_is_whole_flags_single_part_conversations(spark):
    turns = [(n_turns, n, None, "hi") for n_turns in (2, 5) for n in range(n_turns)]
    parts = format_parts(make_conversations(spark, turns), turns_per_part=2)
    assert rows(parts.select("conv_id", "is_whole")) == [(2, True), *[(5, False)] * 3]


@pytest.mark.parametrize("end", ["<|im_start|>x", "<<end>>", "\\end", "#"])
def test_rejects_ambiguous_control_tokens(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
