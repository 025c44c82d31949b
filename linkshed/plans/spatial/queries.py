"""Spatial queries over stop locations, route lines and boundaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import AS_OF, WALK_METRES
from linkshed.operators.access import network
from linkshed.operators.spatial import (
    coverage,
    geometry,
    lines,
    nearest,
    proximity,
    simplify,
    zoning,
)
from linkshed.operators.timetable.calls import join_stop_times_to_trips
from linkshed.plans.common import get_scheduled_trips, get_week_trips
from linkshed.sources.tables import Tables


def normalize_boundaries(
    spark: SparkSession, data_dir: str, boundaries: str | None = None
) -> DataFrame:
    """Select each boundary's ID, code, name and geometry, filling in missing names."""
    return geometry.normalize_boundaries(
        Tables(spark, data_dir, localities=boundaries).raw("localities")
    )


def locality_centroids(
    spark: SparkSession, data_dir: str, boundaries: str | None = None
) -> DataFrame:
    """Compute the area and centroid of each boundary."""
    return geometry.locality_centroids(
        Tables(spark, data_dir, localities=boundaries)["localities"]
    )


def simplified_boundaries(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.0001,
    boundaries: str | None = None,
) -> DataFrame:
    """Simplify boundaries for web maps, staying within ``tolerance`` degrees of every original vertex."""
    return simplify.simplify_boundaries(
        Tables(spark, data_dir, localities=boundaries)["localities"], tolerance
    )


def nearest_locality(
    spark: SparkSession,
    data_dir: str,
    max_degrees: float = 0.01,
    boundaries: str | None = None,
) -> DataFrame:
    """Suggest the nearest locality for stops the summary drops: on a border, in a hole or outside all polygons."""
    tables = Tables(spark, data_dir, localities=boundaries)
    return nearest.nearest_locality(tables["stops"], tables["localities"], max_degrees)


def neighbour_links(
    spark: SparkSession, data_dir: str, boundaries: str | None = None
) -> DataFrame:
    """Report whether each pair of adjacent localities has a direct weekday connection."""
    tables = Tables(spark, data_dir, localities=boundaries)
    return network.neighbour_links(
        geometry.adjoining_codes(tables["localities"]), tables["published_links"]
    )


def walk_transfers(
    spark: SparkSession, data_dir: str, metres: float = WALK_METRES
) -> DataFrame:
    """Return all pairs of stops within walking distance of each other."""
    return proximity.walk_transfers(Tables(spark, data_dir)["stops"], metres)


def stop_clusters(
    spark: SparkSession, data_dir: str, metres: float = 150.0
) -> DataFrame:
    """Cluster stations, their platforms and nearby stops into interchanges."""
    return proximity.stop_clusters(Tables(spark, data_dir)["stops"], metres)


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble shape points into ordered route lines and compute their lengths."""
    return lines.shape_lines(Tables(spark, data_dir)["shapes"])


def service_km_by_locality(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Compute scheduled vehicle kilometres within each boundary for the week starting ``as_of``."""
    tables = Tables(spark, data_dir, localities=boundaries)
    segments = lines.weekly_segments(
        tables["shapes"], get_scheduled_trips(tables, as_of)
    )
    return lines.service_km_by_locality(segments, tables["localities"])


def locality_service_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Count stops, routes and weekly stop visits per locality, including localities with no service."""
    tables = Tables(spark, data_dir, localities=boundaries)
    zoning_by_code = zoning.Zoning.of(
        tables["stops"], tables["localities"], by=["loc_code"]
    )
    return coverage.locality_service_coverage(
        join_stop_times_to_trips(tables["stop_times"], get_week_trips(tables, as_of)),
        zoning_by_code,
    )


def walk_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    metres: float = WALK_METRES,
    boundaries: str | None = None,
) -> DataFrame:
    """Estimate the share of each locality's area within walking distance of a served stop."""
    tables = Tables(spark, data_dir, localities=boundaries)
    trips = get_week_trips(tables, as_of).select("trip_id")
    served_stop_ids = (
        join_stop_times_to_trips(tables["stop_times"], trips)
        .select("stop_id")
        .distinct()
    )
    stop_locations = geometry.located_stops(tables["stops"]).join(
        served_stop_ids, "stop_id"
    )
    return coverage.walk_coverage(stop_locations, tables["localities"], metres)
