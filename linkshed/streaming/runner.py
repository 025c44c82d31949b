"""Helpers for reading tables as streams and writing streaming results to keyed tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from linkshed.sources.buckets import BUCKET, BUCKETS, BucketSpec, read_bucket_count
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.schemas import apply_schema
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import (
    glob_paths,
    literal_pattern,
    read_folders,
    replace_table,
)
from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.workspace import discarding_stashes, stash

BATCH_BYTES_PER_CORE = 256 * 1024**2
# A partition of compressed input holds more rows than one task should sort.
SORTS_PER_PARTITION = 8


def stream_table(
    tables: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a file stream and apply its schema. A backlog is processed in bounded micro-batches."""
    static_df = tables.raw(name)
    path = tables.path(name)
    reader = static_df.sparkSession.readStream.schema(static_df.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = static_df.sparkSession.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # Spark rejects a single file as a streaming source but accepts a glob, so wrap the basename in braces.
    folder, _, basename = literal_pattern(path).rpartition("/")
    return apply_schema(reader.parquet(f"{folder}/{{{basename}}}"), name)


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID, checkpointing under ``folder``.

    Spark fixes the number of state partitions to ``spark.sql.shuffle.partitions`` on the query's first run.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.foreachBatch(discarding_stashes()(process_batch)).trigger(
        **trigger
    ).start().awaitTermination()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table ``result``, and return that table."""
    result_table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/result", keys, aggregated_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in result_table.versions():
            # A replayed batch is already written, but it must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        result_table.upsert(batch_id, batch_df)

    run_foreach_batch(aggregated_df, upsert_batch, folder, every_seconds)
    return result_table.read()


def recompute_streaming_aggregate(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    num_buckets: int,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return the keyed table ``result``, which aggregates all rows received so far by ``keys``.

    Use this for aggregations that need the full row history. Rows are stored as Parquet instead of in Spark's state
    store, and each micro-batch recomputes only the affected keys. ``num_buckets`` is fixed on the first run.
    """
    spark = stream_df.sparkSession
    bucket_spec = BucketSpec(
        tuple(keys), read_bucket_count(spark, folder) or num_buckets
    )
    history_path = f"{folder}/{BUCKETS}={bucket_spec.count}/rows"
    result_table = KeyedTable(
        spark,
        f"{folder}/result",
        keys,
        aggregate_fn(read_folders(spark, [], stream_df.schema)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = replace_table(
            _repartition_by_bucket(batch_df, bucket_spec),
            f"{history_path}/{batch_id}",
            BUCKET,
        ).drop(BUCKET)
        bucket_paths = (
            glob_paths(spark, history_path, f"*/{bucket_spec.holding(affected_df)}")
            if batch_id
            else []
        )
        if previous_paths := [
            path for path in bucket_paths if int(path.split("/")[-2]) < batch_id
        ]:
            history_df = read_folders(spark, previous_paths, batch_df.schema)
            affected_keys_df = affected_df.select(*keys).distinct()
            affected_df = affected_df.unionByName(
                stash(join_null_safe(history_df, affected_keys_df, keys, "left_semi"))
            )
        result_table.upsert(batch_id, aggregate_fn(affected_df))

    run_foreach_batch(stream_df, process_batch, folder, every_seconds)
    return result_table.read()


def _repartition_by_bucket(batch_df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Add the ``bucket`` column and repartition by it, scaling the partitions per bucket with the batch size."""
    partitions_per_bucket = max(
        math.ceil(
            batch_df.rdd.getNumPartitions() * SORTS_PER_PARTITION / bucket_spec.count
        ),
        1,
    )
    return (
        batch_df.withColumns(
            {
                BUCKET: bucket_spec.number(),
                "_share": spark_partition_id() % partitions_per_bucket,
            }
        )
        .repartitionById(
            bucket_spec.count * partitions_per_bucket,
            col(BUCKET) * partitions_per_bucket + col("_share"),
        )
        .drop("_share")
        .sortWithinPartitions(BUCKET, *bucket_spec.keys)
    )
