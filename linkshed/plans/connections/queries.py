"""Queries on the direct connections between localities in the week that starts on or after ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import AS_OF, HUB, TYPICAL_DAY
from linkshed.functions.days import service_week
from linkshed.operators.connections import rollup, span, views
from linkshed.operators.connections.journeys import (
    BOARDABLE_RULES,
    TIMED_RULES,
    JourneyRules,
)
from linkshed.operators.spatial.zoning import Zoning, stops_in_localities
from linkshed.operators.timetable import service
from linkshed.plans.common import get_week_trips
from linkshed.sources.tables import Tables
from linkshed.toolkit.sizing import materialize_and_repartition


def week_totals(
    tables: Tables, as_of: date, rules: JourneyRules = TIMED_RULES
) -> DataFrame:
    """Return the week's additive journey totals, the base aggregate for every stage of the summary."""
    zoning = Zoning.of(tables["stops"], tables["localities"])
    return rollup.pattern_totals(
        tables["stop_times"], get_week_trips(tables, as_of), zoning, rules
    )


def week_summary(
    tables: Tables, as_of: date, rules: JourneyRules = TIMED_RULES
) -> DataFrame:
    """Return the week's connection summary."""
    return rollup.summarize(week_totals(tables, as_of, rules), tables["routes"])


def pair_localities(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Return stop-to-stop journeys with origin and destination localities, for tracing a summary row to its trips."""
    tables = Tables(spark, data_dir, localities=boundaries)
    stop_localities = stops_in_localities(tables["stops"], tables["localities"])
    return views.pair_localities(
        tables["stop_times"], get_week_trips(tables, as_of), stop_localities
    )


def od_by_day_pattern(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Return trip counts and mean travel time between localities, per route and service day pattern."""
    return rollup.od_by_day_pattern(
        week_totals(Tables(spark, data_dir, localities=boundaries), as_of)
    )


def od_by_route(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Return typical daily trip counts and travel time between localities, per route."""
    patterns = od_by_day_pattern(spark, data_dir, as_of, boundaries)
    return rollup.od_by_route(
        materialize_and_repartition(
            patterns,
            rollup.COPIES_IN_MEMORY,
            *rollup.CODE_COLUMNS,
            *rollup.ROUTE_COLUMNS
        )
    )


def od_by_mode(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Return the unrounded summary, including journeys within a single locality."""
    return rollup.od_by_mode(od_by_route(spark, data_dir, as_of, boundaries))


def boardable_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Return the connection summary restricted to journeys that allow both pickup and drop-off."""
    return week_summary(
        Tables(spark, data_dir, localities=boundaries), as_of, BOARDABLE_RULES
    )


def od_by_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    day: str = TYPICAL_DAY,
    boundaries: str | None = None,
) -> DataFrame:
    """Return hourly frequency and travel time between localities for one day."""
    tables = Tables(spark, data_dir, localities=boundaries)
    zoning = Zoning.of(tables["stops"], tables["localities"], by=["loc_code"])
    return views.od_by_hour(
        tables["stop_times"],
        service.filter_trips_by_day(get_week_trips(tables, as_of), day),
        zoning,
    )


def daily_od_trips(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Count trips between localities on each date of the week, applying calendar exceptions such as holidays."""
    tables = Tables(spark, data_dir, localities=boundaries)
    week = service_week(as_of)
    dates = service.service_dates(tables["calendar"], tables["calendar_dates"], week)
    trips = service.route_trips(tables["trips"], tables["routes"])
    zoning = Zoning.of(tables["stops"], tables["localities"], by=["loc_code"])
    return views.daily_od_trips(tables["stop_times"], trips, dates, zoning, week[0])


def route_criticality(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    hub: str = HUB,
    boundaries: str | None = None,
) -> DataFrame:
    """Report, per route, the direct weekday connections that would be lost if it were withdrawn."""
    tables = Tables(spark, data_dir, localities=boundaries)
    zoning = Zoning.of(tables["stops"], tables["localities"])
    return views.route_criticality(
        tables["stop_times"], get_week_trips(tables, as_of), zoning, hub
    )


def hub_service_span(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    day: str = TYPICAL_DAY,
    hub: str = HUB,
    boundaries: str | None = None,
) -> DataFrame:
    """Return each locality's first and last direct trip to the hub on one day, and the longest gap between trips."""
    tables = Tables(spark, data_dir, localities=boundaries)
    zoning = Zoning.of(tables["stops"], tables["localities"])
    return span.hub_service_span(
        tables["stop_times"],
        service.filter_trips_by_day(get_week_trips(tables, as_of), day),
        zoning,
        hub,
    )
