"""Streaming jobs over ``stop_times`` rows, which may arrive out of order. All other tables must remain static."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkshed.defaults import AS_OF, STORAGE_BUCKETS
from linkshed.functions.days import pack_days, unpack_days
from linkshed.operators.connections import rollup
from linkshed.operators.connections.journeys import ADDITIVE_TOTALS
from linkshed.operators.connections.rollup import CODE_COLUMNS
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable.calls import (
    TIMED_CALL_ORDER,
    trip_spans,
    join_stop_times_to_trips,
)
from linkshed.operators.timetable.performance import departure_hour, hourly_departures
from linkshed.plans.common import resolve_output_folder, get_week_trips
from linkshed.sources.buckets import BUCKET, BUCKETS, BucketSpec, read_bucket_count
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.schemas import SUMMARY_SCHEMA
from linkshed.sources.tables import Tables
from linkshed.streaming.runner import (
    recompute_streaming_aggregate,
    run_foreach_batch,
    stream_table,
)
from linkshed.toolkit.files import glob_paths, read_folders, replace_table
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.workspace import run_concurrently, stash


def stream_stop_departures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    buckets: int = STORAGE_BUCKETS,
) -> DataFrame:
    """Incrementally update the week's departures per stop and hour. Duplicate stop times are counted once."""
    tables = Tables(spark, data_dir)
    timetable_df = join_stop_times_to_trips(
        stream_table(tables, "stop_times", files_per_batch),
        get_week_trips(tables, as_of),
    )
    folder = resolve_output_folder(spark, output_dir, "stream_stop_departures")
    keys = ["stop_id", "departure_hour"]
    stop_times_df = timetable_df.select(
        "stop_id",
        departure_hour(),
        "trip_id",
        "departure_time_secs",
        "pickup_type",
        pack_days().alias("day_pattern"),
    )

    def count_departures(df: DataFrame) -> DataFrame:
        return hourly_departures(df.withColumns(unpack_days("day_pattern")))

    return recompute_streaming_aggregate(
        stop_times_df.dropna(subset=keys),
        count_departures,
        keys,
        folder,
        buckets,
        every_seconds,
    )


def stream_trip_spans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    buckets: int = STORAGE_BUCKETS,
) -> DataFrame:
    """Incrementally update each trip's first stop, last stop and duration. Trips with late data are recomputed."""
    stop_times_df = stream_table(
        Tables(spark, data_dir), "stop_times", files_per_batch
    ).select("trip_id", *TIMED_CALL_ORDER)
    folder = resolve_output_folder(spark, output_dir, "stream_trip_spans")
    return recompute_streaming_aggregate(
        stop_times_df, trip_spans, ["trip_id"], folder, buckets, every_seconds
    )


def stream_transit_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    buckets: int = STORAGE_BUCKETS,
    boundaries: str | None = None,
) -> DataFrame:
    """Incrementally update the connection summary over all stop times received so far.

    Each micro-batch recomputes only the affected trips. Their previous contribution is subtracted from the stored
    additive ``totals`` and their new contribution is added, and only the locality pairs they serve are re-aggregated.
    Stop times and totals are bucketed, and each micro-batch reads only the affected buckets. The value of ``buckets``
    is fixed on the first run.
    """
    tables = Tables(spark, data_dir, localities=boundaries)
    folder = resolve_output_folder(spark, output_dir, "stream_transit_summary")
    trips_df = get_week_trips(tables, as_of)
    zoning = Zoning.of(tables["stops"], tables["localities"])
    result_table = KeyedTable(
        spark, f"{folder}/result", rollup.SUMMARY_KEY, SUMMARY_SCHEMA.ddl
    )

    buckets = read_bucket_count(spark, folder) or buckets
    state_path = f"{folder}/{BUCKETS}={buckets}"
    trip_bucket_spec = BucketSpec(("trip_id",), buckets)
    pair_bucket_spec = BucketSpec(CODE_COLUMNS, buckets)

    def compute_contribution(df: DataFrame) -> DataFrame:
        return rollup.filter_inter_locality(rollup.pattern_totals(df, trips_df, zoning))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = replace_table(
            trip_bucket_spec.arrange(batch_df), f"{state_path}/calls/{batch_id}", BUCKET
        ).drop(BUCKET)
        bucket_paths = glob_paths(
            spark, f"{state_path}/calls", f"*/{trip_bucket_spec.holding(new_df)}"
        )
        history_df = read_folders(
            spark,
            [path for path in bucket_paths if int(path.split("/")[-2]) < batch_id],
            batch_df.schema,
        )
        affected_history_df = stash(
            skew_safe_lookup_join(
                history_df, new_df.select("trip_id").distinct(), ["trip_id"]
            )
        )

        delta_df = compute_contribution(new_df.unionByName(affected_history_df))
        if not affected_history_df.isEmpty():
            delta_df = delta_df.union(
                compute_contribution(affected_history_df).withColumns(
                    {name: -col(name) for name in ADDITIVE_TOTALS}
                )
            )
        delta_df = stash(delta_df)

        totals_table = KeyedTable(
            spark,
            f"{state_path}/totals",
            CODE_COLUMNS,
            delta_df.schema,
            pair_bucket_spec,
        )
        updated_totals_df = stash(
            rollup.add_up(
                delta_df.unionByName(totals_table.read(batch_id - 1, keys=delta_df))
            )
        )
        # Stop times are append-only, so connections never need to be deleted.
        summary_df = rollup.summarize(updated_totals_df, tables["routes"])
        run_concurrently(
            spark,
            lambda: totals_table.upsert(batch_id, updated_totals_df),
            lambda: result_table.upsert(batch_id, summary_df),
        )

    stop_times_df = stream_table(tables, "stop_times", files_per_batch).select(
        "trip_id", *TIMED_CALL_ORDER
    )
    run_foreach_batch(stop_times_df, process_batch, folder, every_seconds)
    return result_table.read()
