"""Jobs that write datasets derived from the timetable."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from linkshed.defaults import AS_OF, STORAGE_BUCKETS, TYPICAL_DAY, WALK_METRES
from linkshed.operators.spatial.proximity import walk_transfers
from linkshed.operators.spatial.zoning import stops_in_localities
from linkshed.operators.timetable import frequencies, routing, service
from linkshed.operators.timetable.calls import stop_pairs
from linkshed.plans.common import resolve_output_folder, get_week_trips
from linkshed.sources.route_files import arrange_by_route, write_route_files
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.workspace import discarding_stashes, run_concurrently, stash


def route_pair_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    buckets: int = STORAGE_BUCKETS,
) -> DataFrame:
    """Write ``stop_pairs`` for the week starting ``as_of``, bucketed by route, and return per-route statistics."""
    tables = Tables(spark, data_dir)
    pairs = stop_pairs(
        tables["stop_times"],
        get_week_trips(tables, as_of),
        arrange=partial(arrange_by_route, buckets),
    )
    written_pairs = write_route_files(
        pairs,
        f"{resolve_output_folder(spark, output_dir, 'route_pair_files')}/stop_pairs",
        buckets,
    )
    return written_pairs.groupBy("route_short_name").agg(
        count("*").alias("pair_count"),
        count_distinct("trip_id").alias("trip_count"),
        count_if(isnull("travel_time")).alias("untimed_pairs"),
        F.sum("travel_time").alias("total_minutes"),
    )


@discarding_stashes()
def frequency_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand frequency-based trips into individual runs and return the stop times of those runs.

    Writes ``trips`` and ``stop_times`` with template trips replaced by their runs, for use with the main job's
    options of the same names. Rows of ``frequencies`` that produce no runs are written to ``unused_frequencies``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "frequency_trips")
    expanded = frequencies.expand_frequencies(
        tables["frequencies"], tables["trips"], tables["stop_times"]
    )
    trips, stop_times, _ = run_concurrently(
        spark,
        partial(replace_table, expanded.trips, f"{folder}/trips"),
        partial(replace_table, expanded.stop_times, f"{folder}/stop_times"),
        partial(replace_table, expanded.unused, f"{folder}/unused_frequencies"),
    )
    return frequencies.get_frequency_run_calls(trips, stop_times)


@discarding_stashes()
def journey_time_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    day: str = TYPICAL_DAY,
    start_secs: int = 8 * 3600,
    budget_secs: int = 3600,
    walk_metres: float = WALK_METRES,
    walk_secs: int = 300,
    boundaries: str | None = None,
) -> DataFrame:
    """Write ``journey_times``, the shortest times between localities, including waiting, transfers and walking."""
    tables = Tables(spark, data_dir, localities=boundaries)
    stop_localities = stops_in_localities(tables["stops"], tables["localities"])
    place_stops = stash(
        stop_localities.selectExpr("loc_code AS place", "stop_id").dropna().distinct()
    )
    bidirectional_expr = (
        "stack(2, stop_a, stop_b, stop_b, stop_a) AS (stop_id, to_stop_id)"
    )
    walks = walk_transfers(tables["stops"], walk_metres).selectExpr(
        bidirectional_expr, f"{walk_secs:d} AS walk_secs"
    )
    trips = service.filter_trips_by_day(get_week_trips(tables, as_of), day)
    journey_times = routing.journey_times(
        tables["stop_times"], trips, place_stops, walks, start_secs, budget_secs
    )
    matrix = journey_times.withColumnsRenamed(
        {"origin": "from_loc_code", "place": "to_loc_code"}
    )
    return replace_table(
        matrix,
        f"{resolve_output_folder(spark, output_dir, 'journey_time_matrix')}/journey_times",
    )
