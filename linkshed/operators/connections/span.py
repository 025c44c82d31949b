"""Daily span of direct service from each locality to the hub."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lag,
    lit,
)

from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable.calls import (
    CALL_COLUMNS,
    is_boarding_allowed,
    join_trip_columns,
    group_calls_by_trip,
)
from linkshed.toolkit.ordered import greatest
from linkshed.toolkit.workspace import stash


def hub_service_span(
    stop_times: DataFrame, trips: DataFrame, zoning: Zoning, hub: str
) -> DataFrame:
    """Compute each locality's hub-bound trip count, first and last departure and max headway for one day's ``trips``.

    A trip is counted once per origin locality, at its earliest boardable departure there. Trips are pre-aggregated by
    departure second before computing headways, so the window sort has at most one row per second for any locality.
    """
    headway = col("secs") - lag("secs").over(Window.partitionBy("zone").orderBy("secs"))
    spans = (
        _departures_towards(hub, stop_times, trips, zoning)
        .groupBy("trip_id", "zone")
        .agg(F.min("departure_time_secs").alias("secs"))
        .groupBy("zone", "secs")
        .agg(count("*").alias("together"))
        .withColumn("gap", headway)
        .groupBy("zone")
        .agg(
            F.sum("together").alias("trip_count"),
            F.min("secs").alias("first_secs"),
            F.max("secs").alias("last_secs"),
            F.max("gap").alias("max_gap_secs"),
        )
    )
    return zoning.labels.filter(col("locality") != hub).join(spans, "zone").drop("zone")


def _departures_towards(
    hub: str, stop_times: DataFrame, trips: DataFrame, zoning: Zoning
) -> DataFrame:
    """Return timed pickup calls that precede a drop-off in the hub, with one row per zone of the call's stop."""
    hub_zones = zoning.labels.filter(col("locality") == hub).select(
        "zone", lit(True).alias("in_hub")
    )
    stop_zones = (
        zoning.stops.select("stop_id", explode("zones.zone").alias("zone"))
        .join(hub_zones, "zone", "left")
        .groupBy("stop_id")
        .agg(collect_list("zone").alias("zones"), bool_or("in_hub").alias("in_hub"))
    )
    calls = join_trip_columns(
        stop_times.select(*CALL_COLUMNS).join(stash(stop_zones), "stop_id"), trips
    )
    calls = calls.withColumn(
        "sets_down_in_hub", col("in_hub") & is_boarding_allowed(col("drop_off_type"))
    )
    return (
        group_calls_by_trip(calls, stop_times)
        .after(hub_ahead=greatest("sets_down_in_hub"))
        .rows()
        .filter(
            col("hub_ahead")
            & isnotnull("departure_time_secs")
            & is_boarding_allowed(col("pickup_type"))
        )
        .select("trip_id", "departure_time_secs", explode("zones").alias("zone"))
    )
