"""Format conversations as training text with a loss mask, and parse that text back, using only Spark expressions.

Consecutive turns with the same role share a block, delimited by a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    instr,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from linkshed.llm.columns import evaluate_once, text_or_empty
from linkshed.toolkit.ordered import OrderedGroups, nulls_last_fields, number_rows

START = "<|im_start|>"
BREAK = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1024


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` text with ``loss_spans``.

    The spans give the ``start`` and exclusive ``end``, in code points, of each text from ``trained_roles``. Each
    output row is a ``whole`` conversation or, if it exceeds ``turns_per_part`` turns, one zero-indexed ``part`` of it.
    This avoids holding a very large conversation in one task. Every part is a well-formed transcript.

    Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is treated as empty.
    Duplicate rows become duplicate turns, and rows with a null id form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    groups = OrderedGroups.of(
        normalized, ["conv_id"], ["turn", "role", "text"], turns_per_part
    )
    parts = _collect_turns(groups.ordinary, "conv_id").selectExpr(
        "*", "0L AS part", "true AS whole"
    )
    if groups.oversized is not None:
        numbered = number_rows(
            groups.oversized, groups.order, "number", groups.keys, tied=True
        )
        chunked = numbered.withColumn(
            "part", expr(f"(number - 1) div {turns_per_part}")
        )
        parts = parts.unionByName(
            _collect_turns(chunked, "conv_id", "part").withColumn("whole", lit(False))
        )

    segments = flatten(
        transform(
            _merge_same_role_turns(col("turns")),
            lambda block: _format_block_segments(block, trained_roles),
        )
    )
    return parts.select(
        "conv_id",
        "part",
        "whole",
        inline(array(evaluate_once(segments, _concat_with_loss_spans))),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        role = url_decode(substr(substring_index(block, "\n", 1), lit(len(START) + 1)))
        texts = split(substr(block, instr(block, "\n") + 1), re.escape(BREAK))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(
        transform(array_remove(split(formatted, re.escape(END)), ""), parse_block)
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans, without separators."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(formatted, span.start + 1, span.end - span.start))

    return array_join(transform(loss_spans, extract_span), "")


def escape(text: Column) -> Column:
    """Escape all control tokens by inserting a backslash after each ``<`` followed by a pipe or a backslash."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's sorted ``turns``. Repartition first, as map-side aggregation would not shrink the shuffle."""
    sorted_turns = sort_array(
        collect_list(struct(*nulls_last_fields(["turn"]), "role", "text"))
    )
    return df.repartition(*keys).groupBy(*keys).agg(sorted_turns.alias("turns"))


def _merge_same_role_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        merged_block = last_block.withField(
            "texts", array_append(last_block.texts, turn.text)
        )
        with_merged_block = array_append(
            F.slice(blocks, 1, size(blocks) - 1), merged_block
        )
        with_new_block = array_append(
            blocks, struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        )
        return when(last_block.role == turn.role, with_merged_block).otherwise(
            with_new_block
        )

    return aggregate(
        turns, array().cast("array<struct<role string, texts array<string>>>"), add_turn
    )


def _format_block_segments(block: Column, trained_roles: Sequence[str]) -> Column:
    """Format a block as alternating markup and text segments, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def format_turn(text: Column, index: Column) -> Column:
        prefix = when(
            index == 0, concat(lit(START), url_encode(block.role), lit("\n"))
        ).otherwise(BREAK)
        return array(
            make_segment(prefix),
            make_segment(escape(text), block.role.isin(*trained_roles)),
        )

    return array_append(
        flatten(transform(block.texts, format_turn)), make_segment(lit(END))
    )


def _concat_with_loss_spans(pieces: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.end + length(segment.text)
        span = struct(acc.end.alias("start"), end.alias("end"))
        spans = when(segment.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<end int, spans array<struct<start int, end int>>>"
    )
    spans = aggregate(pieces, initial, add_segment).spans
    return struct(
        array_join(pieces.text, "").alias("formatted"), spans.alias("loss_spans")
    )
