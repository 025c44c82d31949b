"""Stop-level service frequency and speed metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    xxhash64,
)

from linkshed.functions.days import DAY_TYPES, WEEKDAYS, WEEKEND_DAYS, day_count
from linkshed.functions.sphere import distance_m
from linkshed.operators.spatial.geometry import located_stops
from linkshed.operators.timetable.calls import (
    TIMED_CALL_ORDER,
    is_boarding_allowed,
    join_trip_columns,
    group_calls_by_trip,
)
from linkshed.operators.timetable.service import filter_named_route_trips
from linkshed.toolkit.joins import prefix_columns
from linkshed.toolkit.ordered import nearest_non_null
from linkshed.toolkit.pairs import MAX_PAIRED_ROWS, ordered_pairs
from linkshed.toolkit.sizing import repartition_by_size, row_count

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# HyperLogLog sketches use 2 ** 12 registers, for a standard error of about 1.6 percent.
SKETCH_PRECISION = 12


def get_distinct_departures(
    timetable: DataFrame, *extra_columns: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the distinct timed departures (stop, trip and second) that allow boarding. Supports streaming input.

    ``sized_by`` is used to size the partitions. It should be cheaper to count than ``timetable`` and at least as
    large, such as the calls before any join.
    """
    key_columns = ["stop_id", "trip_id", "departure_time_secs"]
    is_boardable = (
        isnotnull("stop_id")
        & isnotnull("departure_time_secs")
        & is_boarding_allowed(col("pickup_type"))
    )
    calls = timetable.filter(is_boardable).select(*key_columns, *extra_columns)
    num_rows = row_count(timetable if sized_by is None else sized_by)
    return repartition_by_size(
        calls, num_rows, "stop_id", "departure_time_secs"
    ).dropDuplicates()


def departure_hour() -> Column:
    """Return the hour of the service day in which a call departs. The value may exceed 23."""
    return expr("int(departure_time_secs div 3600) AS departure_hour")


def hourly_departures(timetable: DataFrame) -> DataFrame:
    """Count the week's weekday and weekend departures per stop and service-day hour. Supports streaming input."""
    with_day_counts = timetable.withColumns(
        {"weekdays": day_count(WEEKDAYS), "weekend_days": day_count(WEEKEND_DAYS)}
    )
    return (
        get_distinct_departures(with_day_counts, "weekdays", "weekend_days")
        .groupBy("stop_id", departure_hour())
        .agg(
            F.sum("weekdays").alias("weekday_departures"),
            F.sum("weekend_days").alias("weekend_departures"),
        )
    )


def stop_headways(timetable: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Compute each stop's service span, headways and expected wait for a random arrival, from one day's timetable.

    Departures are pre-aggregated, which limits even the busiest stop's sort to one row per second.
    See :func:`get_distinct_departures` for ``sized_by``.
    """
    headway_expr = "secs - lag(secs) OVER (PARTITION BY stop_id ORDER BY secs)"
    departures_per_second = (
        get_distinct_departures(timetable, sized_by=sized_by)
        .groupBy("stop_id", col("departure_time_secs").alias("secs"))
        .agg(count("*").alias("together"))
    )
    return (
        repartition_by_size(
            departures_per_second,
            row_count(timetable if sized_by is None else sized_by),
            "stop_id",
        )
        .withColumn("step", expr(headway_expr))
        # The first departure in each second gets the gap since the previous departure; the rest get a gap of 0.
        .selectExpr(
            "stop_id", "secs", "stack(2, step, 1L, 0, together - 1) AS (gap, times)"
        )
        .filter("times > 0")
        .groupBy("stop_id")
        .agg(
            expr("sum(times) AS departures"),
            expr("min(secs) AS first_secs"),
            expr("max(secs) AS last_secs"),
            expr("percentile(gap, 0.5, times) AS median_gap_secs"),
            expr("max(gap) AS max_gap_secs"),
            expr(
                "try_divide(sum(bigint(gap) * gap), 2 * sum(gap)) AS expected_wait_secs"
            ),
        )
    )


def segment_speeds(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute run count, distance, median running time and mean speed between consecutive stops, per route type."""
    calls = join_trip_columns(
        stop_times.select("trip_id", *TIMED_CALL_ORDER), trips, "route_type"
    )
    segments = (
        group_calls_by_trip(calls, stop_times)
        .before(previous=nearest_non_null("struct(stop_id, departure_time_secs)"))
        .rows()
        .withColumn("secs", expr("arrival_time_secs - previous.departure_time_secs"))
        .filter("secs >= 0 AND previous.stop_id != stop_id")
        # A segment has few distinct running times, so pre-aggregating reduces the shuffle and the median's input.
        .groupBy(
            expr("previous.stop_id AS from_stop_id"),
            expr("stop_id AS to_stop_id"),
            "route_type",
            "secs",
        )
        .agg(count("*").alias("runs"))
        .repartition("from_stop_id", "to_stop_id")
        .groupBy("from_stop_id", "to_stop_id", "route_type")
        .agg(
            expr("sum(runs) AS run_count"),
            expr("percentile(secs, 0.5, runs) AS median_secs"),
            expr("sum(secs * runs) AS total_secs"),
        )
    )
    for prefix in ("from_", "to_"):
        segments = segments.join(
            prefix_columns(located_stops(stops), prefix), f"{prefix}stop_id"
        )
    return segments.withColumn(
        "distance_m", distance_m("from_lon", "from_lat", "to_lon", "to_lat")
    ).selectExpr(
        "route_type",
        "from_stop_id",
        "to_stop_id",
        "run_count",
        "distance_m",
        "median_secs",
        "try_divide(3.6D * run_count * distance_m, total_secs) AS speed_kmh",
    )


def travel_time_quantiles(
    pairs: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute stop-to-stop travel time quantiles per route type and combination of day types.

    Times have one-second resolution, so a histogram is lossless and bounded in size. It is built in the tasks
    that expand the pairs, and only its bins are shuffled.
    """
    keys = ("route_type", *DAY_TYPES)
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("travel_time")) / F.sum(
        "count"
    ).over(window)
    quantile_aggs = [
        expr(f"min(if(no_slower >= {q}, travel_time, NULL)) AS {name}")
        for name, q in quantiles.items()
    ]
    return (
        pairs.groupBy(*keys, "travel_time")
        .count()
        .filter("travel_time IS NOT NULL")
        .withColumn("no_slower", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("pair_count"), *quantile_aggs)
    )


def estimate_stop_reach(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count direct journeys from each stop to other stops, and estimate its distinct destinations with HyperLogLog.

    Trips with the same stop pattern are expanded once and weighted by trip count.
    """
    calls = stop_times.select(
        "trip_id", "stop_sequence", "arrival_time_secs", "stop_id"
    ).filter("stop_id IS NOT NULL")
    trip_groups = group_calls_by_trip(calls, stop_times, MAX_PAIRED_ROWS)

    def deduplicate_patterns(packed_trips: DataFrame) -> DataFrame:
        patterns = packed_trips.groupBy(col("members.stop_id").alias("stop_id")).agg(
            count("*").alias("copies")
        )
        return patterns.select(arrays_zip("stop_id").alias("members"), "copies")

    approx_destination_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("destination.stop_id"), SKETCH_PRECISION)
    )
    return (
        ordered_pairs(
            trip_groups,
            ["stop_id"],
            filter_named_route_trips(trips).select("trip_id"),
            deduplicate_patterns,
        )
        .filter("origin.stop_id != destination.stop_id")
        .groupBy(col("origin.stop_id").alias("from_stop_id"))
        .agg(
            expr("sum(coalesce(copies, 1)) AS pair_count"),
            approx_destination_count.alias("reachable_stops"),
        )
    )
