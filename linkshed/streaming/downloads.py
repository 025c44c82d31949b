"""Streaming jobs over ``feed_archives`` rows, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkshed.operators.timetable.feeds import download_health, feed_status
from linkshed.plans.common import resolve_output_folder
from linkshed.sources.feed_archives import (
    OK,
    feed_table,
    manifest,
    unpack_archives,
    with_status,
)
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.tables import Tables
from linkshed.streaming.runner import (
    upsert_streaming_aggregate,
    run_foreach_batch,
    stream_table,
)
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.statistics import pivot_measure
from linkshed.toolkit.workspace import run_concurrently, stash

ROW_COUNT_COLUMNS = {"trips": "trip_rows", "stop_times": "call_rows"}
FEED_STATE_SCHEMA = (
    "feed_id string, downloads bigint, rejected bigint, "
    "current struct<fetched_at: timestamp_ntz, archive_id: bigint, trip_rows: bigint, call_rows: bigint>"
)


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily download, failure and byte counts, including arbitrarily late records."""
    downloads_df = with_status(
        stream_table(Tables(spark, data_dir), "feed_archives", files_per_batch)
    )
    folder = resolve_output_folder(spark, output_dir, "stream_download_health")
    return upsert_streaming_aggregate(
        download_health(downloads_df), ["fetch_date"], folder, every_seconds
    )


def stream_current_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert each feed's latest valid timetable into the keyed tables ``trips`` and ``stop_times``.

    A download is extracted only if it is newer than the stored one, whose rows it then replaces. Invalid
    downloads are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_current_feeds")
    state_table = KeyedTable(spark, f"{folder}/result", ["feed_id"], FEED_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        downloads_df = stash(with_status(batch_df))
        batch_status_df = feed_status(downloads_df)
        previous_state_df = state_table.read(batch_id - 1).join(
            batch_status_df, "feed_id", "left_semi"
        )
        stored_versions_df = previous_state_df.selectExpr(
            "feed_id", "struct(current.fetched_at, current.archive_id) AS stored"
        )
        newer_versions_df = batch_status_df.join(
            stored_versions_df, "feed_id", "left"
        ).filter("coalesce(current > stored, current IS NOT NULL)")
        unpacked_df = unpack_archives(
            downloads_df.join(
                newer_versions_df.select("current.archive_id"), "archive_id"
            ),
            list(ROW_COUNT_COLUMNS),
        )
        updated_feeds_df = pivot_measure(
            manifest(unpacked_df),
            ["feed_id"],
            "table_name",
            ROW_COUNT_COLUMNS,
            F.max("row_count"),
        )

        def replace_feed_rows(table_name: str) -> None:
            df = feed_table(unpacked_df, table_name)
            KeyedTable(spark, f"{folder}/{table_name}", ["feed_id"], df.schema).upsert(
                batch_id, df, cleared=updated_feeds_df
            )

        run_concurrently(
            spark,
            *[
                partial(replace_feed_rows, table_name)
                for table_name in ROW_COUNT_COLUMNS
            ],
            lambda: replace_table(
                downloads_df.filter(col("status") != OK),
                f"{folder}/quarantine/batch={batch_id}",
            ),
            lambda: state_table.upsert(
                batch_id,
                _merge_feed_state(previous_state_df, batch_status_df, updated_feeds_df),
            ),
        )

    run_foreach_batch(
        stream_table(Tables(spark, data_dir), "feed_archives", files_per_batch),
        process_batch,
        folder,
        every_seconds,
    )
    current_exprs = (
        "current.archive_id AS current_archive_id",
        "current.trip_rows",
        "current.call_rows",
    )
    return state_table.read().selectExpr(
        "feed_id", "downloads", "rejected", *current_exprs
    )


def _merge_feed_state(
    previous_state_df: DataFrame,
    batch_status_df: DataFrame,
    updated_feeds_df: DataFrame,
) -> DataFrame:
    """Add a batch's counts to the previous state and set the current download of each updated feed."""
    current_col = expr(
        "if(trip_rows IS NULL, NULL, struct(current.*, trip_rows, call_rows)) AS current"
    )
    return (
        batch_status_df.join(updated_feeds_df, "feed_id", "left")
        .select("feed_id", "downloads", "rejected", current_col)
        .unionByName(previous_state_df)
        .groupBy("feed_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("downloads", "rejected")],
            F.max("current").alias("current"),
        )
    )
