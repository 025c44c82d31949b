"""Additional views of direct connections: by journey, hour, date and route."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, expr, lit

from linkshed.functions.days import DAYS
from linkshed.operators.connections.journeys import (
    HOURLY_RULES,
    TIMES_OPTIONAL_RULES,
    journey_totals,
)
from linkshed.operators.connections.rollup import (
    CODE_COLUMNS,
    COPIES_IN_MEMORY,
    MEAN_MINUTES_SQL,
    filter_inter_locality,
)
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable import service
from linkshed.operators.timetable.calls import stop_pairs
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.sizing import materialize_and_repartition
from linkshed.toolkit.workspace import checkpoint, stash


def pair_localities(
    stop_times: DataFrame, trips: DataFrame, stop_localities: DataFrame
) -> DataFrame:
    """Return one row per stop pair and combination of matched localities, with nulls for unmatched stops."""
    localities_by_stop = stop_localities.groupBy("stop_id").agg(
        expr("collect_list(struct(loc_code, locality)) AS places")
    )
    pairs = stop_pairs(stop_times, trips, stop_details=stash(localities_by_stop))
    for prefix in ("from", "to"):
        pairs = pairs.selectExpr(
            "*",
            f"inline_outer({prefix}_places) AS ({prefix}_loc_code, {prefix}_locality)",
        )
    return pairs.drop("from_places", "to_places")


def od_by_hour(stop_times: DataFrame, trips: DataFrame, zoning: Zoning) -> DataFrame:
    """Compute the trip count and mean and minimum travel time per locality code pair and departure hour."""
    return filter_inter_locality(
        journey_totals(
            stop_times,
            service.filter_named_route_trips(trips),
            zoning,
            [],
            HOURLY_RULES,
        )
    ).selectExpr(
        *CODE_COLUMNS,
        "period AS departure_hour",
        "trips AS trip_count",
        f"{MEAN_MINUTES_SQL} AS mean_minutes",
        "fastest_minutes",
    )


def daily_od_trips(
    stop_times: DataFrame,
    trips: DataFrame,
    service_dates: DataFrame,
    zoning: Zoning,
    week_start: date,
) -> DataFrame:
    """Count timed and untimed trips between locality codes per service date in the week from Monday ``week_start``.

    Each service's dates are encoded as a day-of-week bitmask, so a trip is processed once instead of once per date.
    """
    day_patterns = (
        service_dates.filter(
            col("service_date").between(week_start, week_start + timedelta(days=6))
        )
        .groupBy("service_id")
        .agg(expr("bit_or(shiftleft(1, weekday(service_date))) AS day_pattern"))
    )
    trips = skew_safe_lookup_join(trips, day_patterns, ["service_id"])
    totals = filter_inter_locality(
        journey_totals(
            stop_times,
            trips,
            zoning,
            ["route_type", "day_pattern"],
            TIMES_OPTIONAL_RULES,
        )
    )
    return (
        materialize_and_repartition(
            totals.select("route_type", *CODE_COLUMNS, "day_pattern", "trips"),
            len(DAYS),
            *CODE_COLUMNS,
        )
        .selectExpr("*", "explode(sequence(0, 6)) AS day")
        .filter("getbit(day_pattern, day) = 1")
        .groupBy(
            date_add(lit(week_start), "day").alias("service_date"),
            "route_type",
            *CODE_COLUMNS,
        )
        .agg(F.sum("trips").alias("trip_count"))
    )


def route_criticality(
    stop_times: DataFrame, trips: DataFrame, zoning: Zoning, hub: str
) -> DataFrame:
    """Count each route name's weekday connections, exclusive connections, and origins that only it links to the hub."""
    totals = journey_totals(
        stop_times,
        service.filter_named_route_trips(trips).filter("weekday = 1"),
        zoning,
        ["route_short_name"],
    )
    connections = filter_inter_locality(totals).select(
        "route_short_name", *CODE_COLUMNS, (col("to_locality") == hub).alias("to_hub")
    )
    distinct_connections = checkpoint(
        materialize_and_repartition(
            connections, COPIES_IN_MEMORY, "route_short_name", *CODE_COLUMNS
        )
        .groupBy("route_short_name", *CODE_COLUMNS)
        .agg(bool_or("to_hub").alias("to_hub"))
    )

    def find_exclusive_routes(df: DataFrame, *group_keys: str) -> DataFrame:
        route_name_bounds = df.groupBy(*group_keys).agg(
            F.min("route_short_name").alias("low"),
            F.max("route_short_name").alias("high"),
        )
        return route_name_bounds.filter("low = high").select("low")

    return (
        distinct_connections.selectExpr(
            "route_short_name",
            "1 AS connections",
            "0 AS sole_connections",
            "0 AS sole_hub_origins",
        )
        .union(
            find_exclusive_routes(distinct_connections, *CODE_COLUMNS).selectExpr(
                "low", "0", "1", "0"
            )
        )
        .union(
            find_exclusive_routes(
                distinct_connections.filter("to_hub"), "from_loc_code"
            ).selectExpr("low", "0", "0", "1")
        )
        .groupBy("route_short_name")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("connections", "sole_connections", "sole_hub_origins")
            ]
        )
    )
