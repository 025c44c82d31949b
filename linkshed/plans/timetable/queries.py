"""Timetable-only queries. The service week is the first week that starts on or after ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import AS_OF, HUB_STOP, TYPICAL_DAY
from linkshed.operators.timetable import (
    calls,
    fleet,
    overlap,
    performance,
    routing,
    service,
)
from linkshed.plans.common import get_scheduled_trips, get_week_trips
from linkshed.sources.tables import Tables


def stop_times_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop times with time strings parsed to seconds of the service day. Invalid times become null."""
    return Tables(spark, data_dir)["stop_times"].select(*calls.CALL_COLUMNS)


def active_services(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the service week and the services whose validity period overlaps it."""
    return service.active_services(Tables(spark, data_dir)["calendar"], as_of)


def active_trips(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the trips scheduled in the service week, with their day flags."""
    return get_scheduled_trips(Tables(spark, data_dir), as_of)


def route_trips(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the service week's trips with their route name and type."""
    return get_week_trips(Tables(spark, data_dir), as_of)


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs, with calendar exceptions applied."""
    tables = Tables(spark, data_dir)
    return service.service_dates(tables["calendar"], tables["calendar_dates"])


def service_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's trip count with the usual count, to help choose a typical week for the summary."""
    return service.service_by_date(
        service_dates(spark, data_dir), Tables(spark, data_dir)["trips"]
    )


def route_service_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the days of the service week on which each named route runs."""
    return service.route_service_days(route_trips(spark, data_dir, as_of))


def route_full_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the routes that run on every weekday or on both weekend days."""
    return service.route_full_coverage(route_trips(spark, data_dir, as_of))


def trip_route_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each trip's day types along with its route's full-week coverage."""
    return service.trip_route_status(route_trips(spark, data_dir, as_of))


def weekly_timetable(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stop times of all trips in the service week, with their route and day flags."""
    tables = Tables(spark, data_dir)
    return calls.weekly_timetable(tables["stop_times"], get_week_trips(tables, as_of))


def order_trip_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each trip's stop times from 1, regardless of gaps or duplicates in the sequence numbers."""
    return calls.order_trip_calls(Tables(spark, data_dir)["stop_times"])


def stop_pairs(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return every origin-destination stop pair on the service week's trips, with its travel time."""
    tables = Tables(spark, data_dir)
    return calls.stop_pairs(tables["stop_times"], get_week_trips(tables, as_of))


def fill_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop times, with missing times interpolated from neighbouring stops."""
    return calls.fill_missing_times(Tables(spark, data_dir)["stop_times"])


def trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's distinct stopping patterns with their trip counts."""
    tables = Tables(spark, data_dir)
    return calls.trip_patterns(tables["stop_times"], tables["trips"])


def stop_headways(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, day: str = TYPICAL_DAY
) -> DataFrame:
    """Compute each stop's service span, headways and expected wait on the given day."""
    tables = Tables(spark, data_dir)
    trips = service.filter_trips_by_day(get_week_trips(tables, as_of), day).select(
        "trip_id"
    )
    return performance.stop_headways(
        calls.join_stop_times_to_trips(tables["stop_times"], trips),
        tables["stop_times"],
    )


def segment_speeds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute scheduled running time and speed between consecutive stops, by route type."""
    tables = Tables(spark, data_dir)
    return performance.segment_speeds(
        tables["stop_times"], get_week_trips(tables, as_of), tables["stops"]
    )


def peak_vehicles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, day: str = TYPICAL_DAY
) -> DataFrame:
    """Compute each route's peak number of concurrent trips on the given day, a lower bound on its fleet size."""
    tables = Tables(spark, data_dir)
    trips = service.filter_trips_by_day(get_week_trips(tables, as_of), day)
    return fleet.peak_vehicles(
        fleet.get_trip_time_spans(tables["stop_times"], trips, "route_short_name")
    )


def overlapping_routes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Find pairs of routes that serve similar sets of stops and may be redundant."""
    tables = Tables(spark, data_dir)
    trips = get_week_trips(tables, as_of).select("trip_id", "route_short_name")
    return overlap.overlapping_routes(
        calls.join_stop_times_to_trips(tables["stop_times"], trips), min_similarity
    )


def approx_travel_time_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and upper quantiles of stop-to-stop travel time, by route type and day type."""
    return performance.travel_time_quantiles(stop_pairs(spark, data_dir, as_of))


def approx_stop_reach(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the number of distinct stops reachable from each stop without a transfer."""
    tables = Tables(spark, data_dir)
    return performance.estimate_stop_reach(
        tables["stop_times"], get_week_trips(tables, as_of)
    )


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    day: str = TYPICAL_DAY,
    start_stop: str = HUB_STOP,
    start_secs: int = 8 * 3600,
) -> DataFrame:
    """Compute the earliest arrival at every stop from ``start_stop``, allowing any number of transfers."""
    tables = Tables(spark, data_dir)
    trips = service.filter_trips_by_day(get_week_trips(tables, as_of), day)
    return routing.earliest_arrival(tables["stop_times"], trips, start_stop, start_secs)


def one_transfer_to_hub(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    day: str = TYPICAL_DAY,
    hub_stop: str = HUB_STOP,
    min_wait_secs: int = 120,
    max_wait_secs: int = 1200,
) -> DataFrame:
    """Find each stop's fastest journey to ``hub_stop`` on the given day, either direct or with one timed transfer."""
    tables = Tables(spark, data_dir)
    trips = service.filter_trips_by_day(get_week_trips(tables, as_of), day)
    return routing.one_transfer_to_hub(
        tables["stop_times"], trips, hub_stop, min_wait_secs, max_wait_secs
    )
