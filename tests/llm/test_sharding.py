import random
import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col

from linkshed.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    read_sample_rows,
)


def brute_force_minimax_shard_size(sizes, num_shards):
    """Return the minimum possible size of the largest shard by trying all split points."""

    @cache
    def minimax(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), minimax(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return minimax(0, num_shards)


def assign(spark, rows, num_shards):
    df = spark.createDataFrame(rows, "doc_id bigint, size bigint, group string")
    return sharding.assign_shards(
        df, num_shards, col("size"), col("group"), col("doc_id")
    )


def collect_in_shard_order(sharded_df):
    """Collect rows sorted by shard and slot, asserting that both are numbered consecutively from 0."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    return rows


def shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row["size"]
    return list(totals.values())


@pytest.mark.parametrize("seed, shards", [(1, 2), (2, 7), (3, 24)])
def test_minimizes_largest_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "FAN_OUT_BITS", 3)
    rng = random.Random(seed)
    sizes = [rng.randint(1, 30) ** 2 for _ in range(200)]
    rows = collect_in_shard_order(
        assign(
            spark,
            [(doc_id, size, str(doc_id)) for doc_id, size in enumerate(sizes)],
            shards,
        )
    )
    assert [row.doc_id for row in rows] == list(range(200))
    assert (
        max(shard_totals(rows)) == brute_force_minimax_shard_size(sizes, shards)
        and len(shard_totals(rows)) == shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    rows = collect_in_shard_order(
        assign(spark, [(i, 1, "hot" if i % 3 == 0 else str(i)) for i in range(93)], 7)
    )
    assert {row.shard for row in rows if row.group == "hot"} == {0}
    assert sorted(shard_totals(rows)) == [10, 10, 10, 10, 11, 11, 31]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    input_rows = [
        (None, 5, "z"),
        (2, None, None),
        (1, 0, "b"),
        (1, 4, "a"),
        (1, 4, "a"),
        (9, 1, None),
    ]
    rows = collect_in_shard_order(assign(spark, input_rows, 6))
    assert [(row.group, row.shard) for row in rows] == [
        ("a", 0),
        ("a", 0),
        ("b", 1),
        (None, 2),
        (None, 2),
        ("z", 3),
    ]


def test_writes_shards_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    sharded_df = sharding.assign_shards(
        docs_df, 2, sharding.record_size("text"), col("text"), col("doc_id")
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        row.text for file in files for row in spark.read.parquet(str(file)).collect()
    ] == EDGE_CASE_TEXTS


def test_query_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    texts = [d["text"] for d in read_sample_rows(sample_dir, "documents")]
    rows = collect_sorted(sharded_df)
    assert [row[1:4] for row in rows] == [
        (len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes") for t in texts
    ]
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    sizes = [(len(text.encode()) + 8) * count for text, count in Counter(texts).items()]
    assert max(
        shard_totals(collect_in_shard_order(sharded_df))
    ) == brute_force_minimax_shard_size(sizes, queries.SHARDS)
