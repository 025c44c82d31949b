"""Tests for conversation formatting. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pytest

from linkshed.llm.chat import BREAK, END, START, format_conversations
from linkshed.llm.chat_digests import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, sha256, read_sample_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "Hé🙂"),
        (1, 2, "assistant", "Hi"),
        (1, 1, "user", "?"),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (
        row.formatted
        == f"{START}user\nHé🙂{BREAK}?{END}{START}assistant\nHi{BREAK}<\\|im_end|>{END}"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hi",
        "<\\|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        START,
        BREAK,
        END,
        "<",
        "|",
        "\\",
        ">",
        "<\\|",
        "\n",
        "im_end",
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
    ]
    roles = ["assistant", "assistant", "user", "system", None, f"a b+\n{END}%"]
    rows = [
        (
            rng.choice([None, 1, 1, 2]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += [*rows[:20], (3, 0, "user", "no answer"), (4, None, None, None)]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), turns_per_part=turns_per_part
    )
    assert {row[:5] for row in conversation_digests(formatted_df).collect()} == set(
        expected_digests(rows)
    )
    assert all(
        row.formatted.count(START) + row.formatted.count(BREAK) <= turns_per_part
        for row in formatted_df.collect()
    )


def test_ignores_extra_columns_and_handles_empty_input(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a", "x", "y")], f"{SCHEMA}, part string, whole string"
    )
    assert format_conversations(turns_df).select("part", "whole").collect() == [
        (0, True)
    ]
    assert conversation_digests(format_conversations(turns_df.limit(0))).isEmpty()


def test_sample_round_trips_without_arrow_udfs(spark, sample_dir):
    digests_df = conversation_digests(
        format_conversations(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    rows = [row.values() for row in read_sample_rows(sample_dir, "conversations")]
    assert {row[:5] for row in digests_df.collect()} == set(expected_digests(rows))
    assert "Arrow" not in digests_df._jdf.queryExecution().executedPlan().toString()
