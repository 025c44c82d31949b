"""Service calendar operators: a week's active services, trips and routes, and their operating dates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
)

from linkshed.functions.days import (
    DAYS,
    DAY_TYPES,
    day_type_flags,
    full_coverage_flags,
    pack_days,
    service_week,
)
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.sizing import KeyLoad
from linkshed.toolkit.workspace import stash

SERVICE_ADDED, SERVICE_REMOVED = 1, 2


def active_services(calendar: DataFrame, as_of: date) -> DataFrame:
    """Return services whose date range overlaps the coming week. Even a one-day overlap keeps all seven day flags."""
    monday, sunday = map(lit, service_week(as_of))
    return (
        calendar.filter((col("start_date") <= sunday) & (col("end_date") >= monday))
        .select(
            "service_id", monday.alias("week_start"), sunday.alias("week_end"), *DAYS
        )
        .withColumns(day_type_flags())
    )


def active_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Return the trips of the given services, with their day flags."""
    return trips.join(services, "service_id").select(
        "trip_id",
        "route_id",
        "service_id",
        "direction_id",
        "shape_id",
        *DAYS,
        *DAY_TYPES,
    )


def route_trips(
    trips: DataFrame, routes: DataFrame, key_load: KeyLoad | None = None
) -> DataFrame:
    """Inner join trips to their route name and type. The trips' ``key_load`` on ``route_id`` bounds the task size."""
    route_lookup = routes.select("route_id", "route_short_name", "route_type")
    return (
        key_load.join(trips, route_lookup)
        if key_load
        else trips.join(route_lookup, "route_id")
    )


def filter_named_route_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose route has a short name, which is how passengers identify a route."""
    return trips.filter("route_short_name IS NOT NULL")


def filter_trips_by_day(trips: DataFrame, day: str) -> DataFrame:
    """Keep trips flagged for the given day of the week."""
    if day not in DAYS:
        raise ValueError(f"Day must be one of {', '.join(DAYS)}, not {day!r}")
    return trips.filter(col(day) == 1)


def route_service_days(trips: DataFrame) -> DataFrame:
    """Flag the days on which at least one trip runs, per route name."""
    return (
        filter_named_route_trips(trips)
        .groupBy("route_short_name")
        .agg(*[F.max(day).alias(day) for day in DAYS])
    )


def route_full_coverage(trips: DataFrame) -> DataFrame:
    """Return routes that run on all five weekdays or on both weekend days, with a flag for each case."""
    return (
        route_service_days(trips)
        .withColumns(full_coverage_flags())
        .filter("weekday = 1 OR weekend = 1")
        .select("route_short_name", *DAY_TYPES)
    )


def trip_route_status(trips: DataFrame) -> DataFrame:
    """Return each trip's day types with its route's full-coverage flags, null if the route has no full coverage."""
    coverage = route_full_coverage(trips).toDF(
        "route_short_name", "route_weekday", "route_weekend"
    )
    return skew_safe_lookup_join(trips, coverage, ["route_short_name"], "left").select(
        "trip_id",
        "route_id",
        "route_short_name",
        "route_type",
        *DAY_TYPES,
        "route_weekday",
        "route_weekend",
    )


def service_dates(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Return each service's operating dates by expanding its weekly pattern and applying calendar exceptions.

    ``added`` flags dates that come only from an exception. If ``period`` is given, date ranges are
    clipped before they are exploded, so an open-ended service costs no more than any other.
    """
    start_date = col("start_date")
    end_date = col("end_date")
    calendar = calendar.filter(start_date <= end_date)
    exceptions = calendar_dates.filter("exception_date IS NOT NULL")
    if period:
        start_date = greatest(start_date, lit(period[0]))
        end_date = least(end_date, lit(period[1]))
        calendar = calendar.filter(start_date <= end_date)
        exceptions = exceptions.filter(col("exception_date").between(*period))

    regular_dates = (
        calendar.select(
            "service_id",
            pack_days().alias("day_pattern"),
            start_date.alias("first_date"),
            explode(sequence(lit(0), datediff(end_date, start_date))).alias("days_in"),
        )
        .withColumn("service_date", date_add("first_date", "days_in"))
        .filter("getbit(day_pattern, weekday(service_date)) = 1")
        .selectExpr("service_id", "service_date", "true AS regular", "false AS removed")
    )
    exception_type = col("exception_type")
    exception_dates = exceptions.filter(
        exception_type.isin(SERVICE_ADDED, SERVICE_REMOVED)
    ).select(
        "service_id", "exception_date", lit(False), exception_type == SERVICE_REMOVED
    )
    return (
        regular_dates.union(exception_dates)
        .groupBy("service_id", "service_date")
        .agg((~bool_or("regular")).alias("added"), bool_or("removed").alias("removed"))
        .filter("NOT removed")
        .drop("removed")
    )


def service_by_date(dates: DataFrame, trips: DataFrame) -> DataFrame:
    """Count services and trips per date in the :func:`service_dates` range, with the median trips per day of week.

    Trips are pre-aggregated per service to avoid fan-out in the join to dates. Later steps process one row per date.
    """
    # Spark underestimates the exploded dates at the calendar's size, so hint a merge join to prevent a broadcast.
    daily_counts = stash(
        dates.join(trips.groupBy("service_id").count().hint("merge"), "service_id")
        .groupBy("service_date")
        .agg(count("*").alias("service_count"), F.sum("count").alias("trip_count"))
    )
    date_spine = daily_counts.agg(
        explode(sequence(F.min("service_date"), F.max("service_date"))).alias(
            "service_date"
        )
    )
    return (
        date_spine.join(daily_counts, "service_date", "left")
        .fillna(0)
        .withColumn(
            "typical_trips",
            median("trip_count").over(Window.partitionBy(weekday("service_date"))),
        )
        .withColumn("share_of_typical", try_divide("trip_count", "typical_trips"))
    )
