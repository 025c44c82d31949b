"""Test that splitting oversized groups into chunks gives the same results as processing them whole."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from linkshed.toolkit.ordered import (
    OrderedGroups,
    greatest,
    least,
    nearest_non_null,
    number_rows,
    total,
)
from linkshed.toolkit.pairs import ordered_pairs
from tests.support.compare import assert_same_rows


@pytest.fixture
def groups():
    """Return ordered values by key. Long runs of nulls force aggregates to carry state across several chunks."""
    rng = random.Random(3)
    sizes = {"hot": 60, None: 25, "small": 4, "single": 1}
    return {
        key: [rng.randrange(100) if rng.random() < 0.1 else None for _ in range(n)]
        for key, n in sizes.items()
    }


@pytest.fixture
def ordered(spark, groups, tiny_groups):
    rows = [
        (key, 10 * position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    return OrderedGroups.of(
        spark.createDataFrame(rows[::-1], "key string, place int, value int"),
        ["key"],
        ["place"],
    )


def test_only_oversized_groups_are_split(ordered):
    assert {row.key for row in ordered.oversized.collect()} == {"hot", None}
    assert {row.key for row in ordered.ordinary.collect()} == {"small", "single"}


def test_chunked_aggregates_match_whole_group_aggregates(ordered, groups):
    def aggregate_non_null(func, values):
        non_null = [value for value in values if value is not None]
        return func(non_null) if non_null else None

    aggregated = (
        ordered.numbered("number")
        .before(so_far=total("value"), previous=nearest_non_null("value"))
        .after(lowest_ahead=least("value"), following=nearest_non_null("value"))
        .overall(highest=greatest("value"))
    )
    expected = [
        (
            key,
            i + 1,
            aggregate_non_null(sum, values[:i]),
            aggregate_non_null(lambda preceding: preceding[-1], values[:i]),
        )
        + (
            aggregate_non_null(min, values[i + 1 :]),
            aggregate_non_null(lambda following: following[0], values[i + 1 :]),
            aggregate_non_null(max, values),
        )
        for key, values in groups.items()
        for i in range(len(values))
    ]
    assert_same_rows(aggregated.rows().drop("place", "value"), expected)


def test_tiled_pairing_emits_each_pair_once(ordered, groups):
    pairs_df = ordered_pairs(ordered, ["place"]).select(
        "key", "origin.place", "destination.place"
    )
    positions = {key: range(0, 10 * len(values), 10) for key, values in groups.items()}
    assert_same_rows(
        pairs_df,
        [(key, *pair) for key in groups for pair in combinations(positions[key], 2)],
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, tiny_groups):
    duplicates_df = spark.range(100).selectExpr("'same' AS key", "1 AS place")
    numbered_df = (
        OrderedGroups.of(duplicates_df, ["key"], ["place"]).numbered("number").rows()
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 101))


def test_duplicate_rows_are_aggregated_across_multiple_partitions(spark, tiny_groups):
    duplicates_df = spark.range(100).selectExpr("'same' AS key", "1 AS place")
    aggregated_df = (
        OrderedGroups.of(duplicates_df, ["key"], ["place"])
        .before(earlier=total("place"))
        .rows()
    )
    rows = aggregated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.earlier or 0 for row in rows) == list(range(100))
    assert len({row.task for row in rows}) > 1


def test_global_row_numbering_uses_multiple_partitions(spark, tiny_groups):
    numbered_df = number_rows(
        spark.range(500).selectExpr("499 - id AS value"), ["value"], "number"
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.value, row.number) for row in rows) == [
        (value, value + 1) for value in range(500)
    ]
    assert len({row.task for row in rows}) > 1
