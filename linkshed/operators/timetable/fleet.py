"""Vehicle requirements and block conflicts derived from the timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, isnotnull, sort_array, when

from linkshed.functions.parsing import adjust_midnight_rollover
from linkshed.operators.timetable.calls import (
    filter_calls_by_trips,
    sortable_call_struct,
)
from linkshed.operators.timetable.service import filter_named_route_trips
from linkshed.toolkit.ordered import OrderedGroups, greatest
from linkshed.toolkit.workspace import stash


def get_trip_time_spans(
    stop_times: DataFrame, trips: DataFrame, *trip_columns: str
) -> DataFrame:
    """Return ``trips`` of positive duration with their ``trip_columns``, first departure and last arrival in seconds.

    First and last follow call order. An arrival that rolls over at midnight is adjusted to continue past 24 hours.
    """
    calls, trips = filter_calls_by_trips(stop_times, trips, *trip_columns)
    start = F.min(
        when(isnotnull("departure_time_secs"), sortable_call_struct())
    ).departure_time_secs
    end = F.max(
        when(isnotnull("arrival_time_secs"), sortable_call_struct())
    ).arrival_time_secs
    spans = calls.groupBy("trip_id").agg(
        start.alias("start_secs"),
        adjust_midnight_rollover(end, start).alias("end_secs"),
    )
    return trips.join(spans.filter("start_secs < end_secs"), "trip_id")


def peak_vehicles(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent vehicles, first peak time and total vehicle hours per route name.

    Expects one day of :func:`get_trip_time_spans` output. Starts and ends are pre-aggregated to a net change per
    second, which limits even the busiest route's sort to one row per second and lets an arriving vehicle serve a
    trip that departs in the same second.
    """
    return (
        filter_named_route_trips(trips)
        .selectExpr(
            "route_short_name",
            "stack(2, start_secs, 1, end_secs, -1) AS (secs, change)",
        )
        .groupBy("route_short_name", "secs")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "running",
            expr("sum(change) OVER (PARTITION BY route_short_name ORDER BY secs)"),
        )
        .groupBy("route_short_name")
        .agg(
            expr("max(running) AS peak_vehicles"),
            expr("max_by(secs, struct(running, -secs)) AS first_peak_secs"),
            expr("-sum(change * secs) / 3600 AS vehicle_hours"),
        )
    )


def block_conflicts(
    stop_times: DataFrame, trips: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Find trips that start before an earlier trip in the same block ends, on any of their ``service_dates``.

    Each trip is reported once, against the earlier trip that ends last, with the first date on which they overlap.
    Dates on which a block runs the same set of services are checked only once.
    """
    join_keys = ["block_id", "service_id"]
    spans = stash(
        get_trip_time_spans(
            stop_times, trips.filter("block_id IS NOT NULL"), *join_keys
        )
    )
    representative_dates = (
        spans.select(*join_keys)
        .distinct()
        .join(service_dates, "service_id")
        .groupBy("block_id", "service_date")
        .agg(sort_array(collect_list("service_id")).alias("services"))
        .groupBy("block_id", "services")
        .agg(F.min("service_date").alias("first_date"))
        .selectExpr("block_id", "first_date", "explode(services) AS service_id")
    )
    return (
        OrderedGroups.of(
            stash(spans.join(representative_dates, join_keys)),
            ["block_id", "first_date"],
            ["start_secs", "trip_id"],
        )
        .before(busy=greatest("struct(end_secs, trip_id)"))
        .rows()
        .filter("start_secs < busy.end_secs")
        .groupBy(*join_keys, "trip_id", "start_secs", "end_secs")
        .agg(expr("max(struct(busy, -unix_date(first_date), first_date)) AS worst"))
        .selectExpr(
            *join_keys,
            "trip_id",
            "worst.busy.trip_id AS earlier_trip_id",
            "least(end_secs, worst.busy.end_secs) - start_secs AS overlap_secs",
            "worst.first_date",
        )
    )
