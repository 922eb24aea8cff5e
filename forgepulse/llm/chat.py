"""Format conversations as training text with a loss mask, using only native Spark expressions.

Turns are grouped into parts of bounded size, sorted, and rendered as text. Consecutive turns with
the same role are merged into one message. Concatenating a conversation's parts gives its full
text, so no task has to hold a very long conversation in memory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.expressions import let

TURNS_PER_PART = 256

_SPANS_SCHEMA = "array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `start`, the role, `body`, the texts separated by `more`, and `end`.

    `reserved` lists additional strings that a tokenizer would treat as control tokens. A control
    token must not contain a backslash, and the first character of any control token may appear
    only at position 0.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        special_chars = {token[:1] for token in self._controls} | {"\\"}
        for token in self._controls:
            is_prefix = sum(other.startswith(token) for other in self._controls) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or special_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(f"{token!r} can't be escaped unambiguously")

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each control token's first character, even if already escaped."""
        return F.regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")

    def read_turns(self, text: Column, open_role: Column | None = None) -> Column:
        """Parse formatted `text` into (`role`, `text`) turns, splitting merged messages.

        Pass `open_role` for a part that continues a message from the previous part.
        """

        def parse_message(message: Column, index: Column) -> Column:
            header = F.substring_index(message, self.body, 1)
            role = F.when(index > 0, self.unescape(header)).otherwise(open_role)
            body = F.substring_index(
                F.substring_index(message, self.body, -1), self.end, 1
            )
            # Drop the empty string before the first `more` of a continued message.
            texts = F.filter(
                F.split(body, re.escape(self.more)), lambda _, i: index + i > 0
            )
            return let(
                role,
                lambda r: F.transform(
                    texts, lambda t: _turn_struct(r, self.unescape(t))
                ),
            )

        return F.flatten(
            F.transform(F.split(text, re.escape(self.start)), parse_message)
        )

    def masked_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without separators."""

        def extract_span(span: Column) -> Column:
            return self.unescape(F.substring(text, span.start + 1, span.length))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.more, self.end, *self.reserved

    def _opener(self, backslashes: str) -> str:
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self._controls
        )
        return f"({'|'.join(patterns)})"


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows in parts of `turns_per_part` turn numbers.

    Returns `conv_id`, `part`, `text`, `loss_spans`, `open_role` (the previous part's last role)
    and `is_whole` (whether this is the conversation's only part). Each span covers the text of one
    turn whose role is in `loss_roles`, with a zero-based `start` and a `length` in code points.

    A null text or role is treated as an empty string. Rows with a null `turn` sort last. Rows with
    the same `turn`, including duplicates, are all kept and ordered by role and text hash. Rows with
    a null `conv_id` form one conversation. Empty input produces no rows.
    """
    parts = _assign_parts(turns, turns_per_part).groupBy("conversation", "part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "tie", "text")))
    collected = parts.agg(sorted_turns.alias("turns"))

    # Compute boundary metadata separately to keep the text out of the window operation.
    window = Window.partitionBy("conversation").orderBy("part")
    boundaries = parts.agg(F.max(F.struct("turn", "role")).alias("last")).select(
        "conversation",
        "part",
        F.lag("last.role").over(window).alias("open_role"),
        F.lead("part").over(window).isNull().alias("is_last"),
    )
    formatted = F.inline(F.array(_render_part(template, list(loss_roles))))
    joined = collected.join(boundaries, ["conversation", "part"])
    is_whole = (F.col("open_role").isNull() & F.col("is_last")).alias("is_whole")
    return joined.select(
        "conversation.conv_id", "part", formatted, "open_role", is_whole
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """Merge `format_parts` output into one (`conv_id`, `text`, `loss_spans`) row per conversation."""

    def append_part(acc: Column, part: Column) -> Column:
        def shift_spans(offset: Column) -> Column:
            return F.transform(
                part.loss_spans, lambda s: s.withField("start", s.start + offset)
            )

        spans = F.concat(acc.loss_spans, let(F.length(acc.text), shift_spans))
        return F.struct(
            F.concat(acc.text, part.text).alias("text"), spans.alias("loss_spans")
        )

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text", "loss_spans")))
    initial = F.expr(
        f"CAST(struct('', array()) AS struct<text: string, loss_spans: {_SPANS_SCHEMA}>)"
    )
    merged = parts.groupBy("conv_id").agg(
        F.aggregate(sorted_parts, initial, append_part).alias("whole")
    )
    return merged.select("conv_id", "whole.*")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `conversation` key and a `part` key that preserves turn order.

    A part is a block of turn numbers. Blocks skewed by duplicate turn numbers are split further
    by turn, role and tie-breaker hash.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.call_function("div", turn, F.lit(turns_per_part)).alias("block"),
        turn.alias("turn"),
        role,
        F.shiftrightunsigned(F.xxhash64(text), 32).alias("tie"),
        text,
    )
    keys = ["conversation", "block"]
    skewed_blocks = (
        normalized.groupBy(*keys).count().filter(F.col("count") > 2 * turns_per_part)
    )
    if skewed_blocks.isEmpty():
        with_counts = normalized.withColumn("count", F.lit(0))
    else:
        with_counts = normalized.join(skewed_blocks, keys, "left")
    tie_bucket = F.floor(
        F.col("tie") / 2**32 * F.col("count") / turns_per_part
    ).alias("ties")
    split_key = F.when(F.col("count") > 0, F.struct("turn", "role", tie_bucket))
    return with_counts.withColumn("part", F.struct("block", split_key.alias("cut")))


def _render_part(template: ChatTemplate, loss_roles: list[str]) -> Column:
    """Build a part's `text` and `loss_spans` from its `turns`, `open_role` and `is_last`."""

    def append_turn(acc: Column, turn: Column) -> Column:
        end_token = F.when(acc.role.isNull(), "").otherwise(template.end)
        header = F.concat(
            F.lit(template.start), template.escape(turn.role), F.lit(template.body)
        )
        prefix = F.when(acc.role == turn.role, template.more).otherwise(
            F.concat(end_token, header)
        )

        def update_state(fragments: Column) -> Column:
            start = acc.chars + F.length(fragments[0])
            length = F.length(fragments[1]).cast("long")
            span = F.array(F.struct(start.alias("start"), length.alias("length")))
            loss_spans = F.filter(span, lambda _: turn.role.isin(loss_roles))
            return F.struct(
                turn.role.alias("role"),
                (start + length).alias("chars"),
                F.concat(acc.pieces, fragments).alias("pieces"),
                F.concat(acc.spans, loss_spans).alias("spans"),
            )

        return let(F.array(prefix, template.escape(turn.text)), update_state)

    def finish(acc: Column) -> Column:
        end_token = F.when(F.col("is_last"), template.end).otherwise("")
        text = F.concat(F.array_join(acc.pieces, ""), end_token)
        return F.struct(text.alias("text"), acc.spans.alias("loss_spans"))

    state_schema = f"struct<role: string, chars: long, pieces: array<string>, spans: {_SPANS_SCHEMA}>"
    initial = F.expr(f"CAST(struct(open_role, 0, array(), array()) AS {state_schema})")
    return F.aggregate("turns", initial, append_turn, finish)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
