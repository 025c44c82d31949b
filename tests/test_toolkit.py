"""Tests for the toolkit utilities: medians, salted joins and intermediate table storage."""

import random
import statistics
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from linkshed.toolkit.joins import ROWS_PER_SALT, skew_safe_lookup_join, salted_join
from linkshed.toolkit.statistics import median_by_rank, middle_values
from linkshed.toolkit.workspace import (
    SHARED_FOLDER_SETTING,
    discarding_stashes,
    run_concurrently,
    get_shared_folder,
    stash,
)
from tests.support.compare import assert_same_rows


def test_both_median_implementations_average_the_two_middle_values(spark, tiny_groups):
    rng = random.Random(4)
    rows = [
        (size, float(rng.randrange(9))) for size in range(1, 12) for _ in range(size)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]

    df = spark.createDataFrame(rows, ["key", "value"])
    assert_same_rows(
        df.withColumn("value", middle_values(["key"], "value"))
        .groupBy("key")
        .avg("value"),
        expected,
    )
    assert_same_rows(median_by_rank(df, ["key"], "value"), expected)


def test_lookup_join_splits_hot_key_across_partitions_and_drops_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "nullif(least(id, 50), 7) AS key"
    )

    joined_rows = (
        skew_safe_lookup_join(df, df.groupBy("key").count(), ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {row.id: row["count"] for row in joined_rows} == {
        n: 1 if n < 50 else 19_950 for n in range(20_000) if n != 7
    }
    assert len({row.task for row in joined_rows if row.key == 50}) > 1


def test_salted_join_splits_hot_key_across_partitions(spark, tiny_groups):
    hot_key_row_count = 10 * ROWS_PER_SALT
    left_df = spark.range(hot_key_row_count + 2).select(
        "id", greatest(col("id") - hot_key_row_count + 1, lit(0)).alias("key")
    )
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (1, "b"), (9, "c"), (None, "d")], "key long, tag string"
    )
    joined_df = salted_join(left_df, right_df, ["key"], "id")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 1
    )


def test_stash_writes_to_folder_from_session_config(spark, tmp_path, monkeypatch):
    get_shared_folder(spark)
    monkeypatch.setattr(spark.conf, "get", {SHARED_FOLDER_SETTING: str(tmp_path)}.get)
    assert all(str(tmp_path) in path for path in stash(spark.range(3)).inputFiles())


def test_shared_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_discarding_stashes_deletes_only_tables_created_in_context(spark):
    retained_df = stash(spark.range(3))
    with discarding_stashes():
        (discarded_df,) = run_concurrently(spark, lambda: stash(retained_df))
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (retained_df, discarded_df)
    ] == [True, False]


def test_stash_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert folder == spark.conf.get(SHARED_FOLDER_SETTING, folder)
    assert all(
        folder.removeprefix("file:") in path
        for path in stash(spark.range(3)).inputFiles()
    )
