"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

The shard capacity is found by binary search with a greedy feasibility check, which only needs the group boundaries
near the end of each shard. The groups table therefore stays in Spark, and the search runs on a coarse index of block
totals. Only blocks that contain a shard boundary are expanded into smaller ones.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
)

from linkshed.llm.columns import binary_search_floor, text_or_empty
from linkshed.toolkit.ordered import number_rows
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import stash

RECORD_HEADER_BYTES = 8
# A block expands into at most 2**10 children, so the index has on the order of 1,000 entries per shard and level.
FAN_OUT_BITS = 10


def record_size(text: str) -> Column:
    """Return the UTF-8 byte length of a text column (0 for null) plus the record header size."""
    return octet_length(text_or_empty(text)).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    df: DataFrame, shards: int, size: Column, group_key: Column, order: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both consecutive from 0. Groups are never split.

    Groups are sorted by their minimum ``order``, with nulls last and ties broken by ``group_key``. Null keys form
    one group, and a size that is null or below 1 counts as 1. Duplicate rows each get a slot. A group that exceeds
    the capacity needed by the other shards gets its own shard. With fewer groups than shards, the trailing shards
    are empty. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sharding_cols = [
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        group_key.alias("group"),
        order.alias("rank"),
    ]
    rows_with_ids = stash(
        df.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("tag"),
            *sharding_cols
        )
    )

    # Row numbering uses range partitioning, so even a heavily skewed group is distributed across the cluster.
    ranked = with_group_aggregates(
        rows_with_ids.drop("row"), ["group"], group_rank=F.min("rank")
    )
    numbered = number_rows(ranked, ["group_rank", "group", "rank", "tag"], "number")
    row_indices = stash(
        numbered.selectExpr("tag", "group", "size", "number - 1 AS place")
    )
    groups = stash(
        row_indices.groupBy("group").agg(
            F.min("place").alias("place"), F.sum("size").alias("size")
        )
    )

    row_count, total_size = row_indices.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    starts = lit(BlockIndex(groups, row_count, total_size).shard_starts(shards))
    assigned = rows_with_ids.join(
        row_indices.select(
            "tag", "place", binary_search_floor(starts, col("place")).alias("shard")
        ),
        "tag",
    )
    slot = col("place") - starts[col("shard")]
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet partitioned by ``shard``, with file names sorting in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


class GroupBlock(NamedTuple):
    """A block of groups whose first row indices differ only in the lowest ``bits``. A single group if ``bits`` is 0."""

    place: int
    size: int
    bits: int


class BlockIndex:
    """A lazily refined block index over the ordered groups. Positions are cumulative sizes."""

    def __init__(self, groups: DataFrame, row_count: int, total_size: int) -> None:
        self._groups = groups
        self._rows = row_count
        self._total = total_size
        self._guessed: set[GroupBlock] = set()
        self._lay_out(
            [
                GroupBlock(
                    0,
                    total_size,
                    (row_count.bit_length() // FAN_OUT_BITS + 1) * FAN_OUT_BITS,
                )
            ]
        )

    def shard_starts(self, shards: int) -> list[int]:
        """Return the index of each shard's first row.

        The search assumes that an unexpanded block can be split anywhere. The result is final once the capacity is
        feasible, capacity - 1 is not, and the split points are chosen, all without relying on that assumption.
        Otherwise, the blocks that needed the assumption are expanded and the search is repeated.
        """
        while True:
            capacity = bisect_left(
                range(self._total),
                True,
                key=lambda candidate: self._fits(candidate, shards),
            )
            self._guessed.clear()
            for candidate in (max(capacity - 1, 0), capacity):
                self._fits(candidate, shards)
            split_points = self._cuts(capacity, shards)
            if not self._guessed:
                row_offsets = [*(block.place for block in self._blocks), self._rows]
                return [
                    row_offsets[bisect_left(self._borders, split_point)]
                    for split_point in split_points
                ]
            self._open(self._guessed)

    def _fits(self, capacity: int, shards: int) -> bool:
        position = 0
        for _ in range(shards):
            position = self._fill_forwards(position, capacity)
        return position == self._total

    def _cuts(self, capacity: int, shards: int) -> list[int]:
        """Return shard start positions, spreading spare capacity across shards instead of leaving it to the last."""
        earliest_starts = [self._total]
        for _ in range(shards - 1):
            earliest_starts.append(self._fill_backwards(earliest_starts[-1], capacity))
        split_points = [0]
        for remaining_shards in range(shards, 1, -1):
            start = split_points[-1]
            ideal_end = start + (self._total - start) // remaining_shards
            lower = self._floor(ideal_end)
            upper = self._ceiling(ideal_end)
            nearest = lower if ideal_end - lower <= upper - ideal_end else upper
            target_end = max(
                nearest, earliest_starts[remaining_shards - 1], self._ceiling(start + 1)
            )
            split_points.append(min(target_end, self._fill_forwards(start, capacity)))
        return split_points

    def _fill_forwards(self, start: int, capacity: int) -> int:
        """Return the end position of a greedily packed shard, which always takes at least one group."""
        return max(self._floor(start + capacity), self._ceiling(start + 1))

    def _fill_backwards(self, end: int, capacity: int) -> int:
        return min(self._ceiling(end - capacity), self._floor(end - 1))

    def _floor(self, position: int) -> int:
        return self._borders_around(position)[0]

    def _ceiling(self, position: int) -> int:
        return self._borders_around(position)[1]

    def _borders_around(self, position: int) -> tuple[int, int]:
        position = min(max(position, 0), self._total)
        index = bisect_right(self._borders, position) - 1
        if self._borders[index] < position:
            if not self._blocks[index].bits:
                return self._borders[index], self._borders[index + 1]
            self._guessed.add(self._blocks[index])
        return position, position

    def _open(self, parent_blocks: set[GroupBlock]) -> None:
        keys_by_bits = defaultdict(list)
        for block in parent_blocks:
            keys_by_bits[block.bits].append(block.place >> block.bits)
        child_bits = [
            when(shiftright("place", bits).isin(keys), bits - FAN_OUT_BITS)
            for bits, keys in keys_by_bits.items()
        ]
        child_blocks = (
            self._groups.withColumn("bits", coalesce(*child_bits))
            .filter("bits IS NOT NULL")
            .groupBy("bits", expr("shiftright(place, bits)"))
            .agg(
                F.min("place").alias("first"),
                F.sum("size").alias("size"),
                count("*").alias("groups"),
            )
            .selectExpr("first", "size", "if(groups > 1, bits, 0)")
        )
        self._lay_out(
            [
                *(set(self._blocks) - parent_blocks),
                *(GroupBlock(*row) for row in child_blocks.collect()),
            ]
        )

    def _lay_out(self, blocks: list[GroupBlock]) -> None:
        self._blocks = sorted(blocks)
        self._borders = list(
            accumulate((block.size for block in self._blocks), initial=0)
        )
