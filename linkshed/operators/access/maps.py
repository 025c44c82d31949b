"""Geometry for the hub maps: locality boundaries, the hub boundary and map centres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from linkshed.functions.labels import COMPARED_MODES
from linkshed.operators.spatial.geometry import area_moments, explode_polygons
from linkshed.toolkit.statistics import median_by_rank, pivot_measure
from linkshed.toolkit.workspace import checkpoint

GAP_MAP = "mode_gap"
MAP_NAMES = (GAP_MAP, "reachable_bus", "reachable_rail")


def filter_boundaries(df: DataFrame, localities: DataFrame) -> DataFrame:
    """Return the features matching a ``locality_code`` in ``df``. For a single hub this is a small subset."""
    return localities.join(
        df.select(col("locality_code").alias("loc_code")), "loc_code", "left_semi"
    )


def attach_geometry(df: DataFrame, localities: DataFrame) -> DataFrame:
    """Left join the ``feature_id`` and ``geom`` of every feature on ``locality_code``. Unmatched rows get nulls.

    Call this last to avoid shuffling polygons in upstream transformations.
    """
    return df.join(
        localities.selectExpr("loc_code AS locality_code", "feature_id", "geom"),
        "locality_code",
        "left",
    )


def hub_geometry(localities: DataFrame, hub: str) -> DataFrame:
    """Return the first feature in file order that matches the hub's name, with its centroid."""
    matches = localities.filter(col("locality") == hub)
    boundary = matches.filter(
        col("feature_id") == matches.agg(F.min("feature_id")).scalar()
    )
    return boundary.join(
        area_moments(explode_polygons(boundary), ["feature_id"]), "feature_id", "left"
    ).select(
        "feature_id", "loc_code", "locality", "centroid_lon", "centroid_lat", "geom"
    )


def map_centres(
    gaps: DataFrame,
    reachability: DataFrame,
    localities: DataFrame,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Compute the mean centroid of the origins in ``gaps`` and the median centroid of reachable origins per mode."""
    mode_map_name = when(col("mode") == compared[0], MAP_NAMES[1]).otherwise(
        MAP_NAMES[2]
    )
    map_origins = gaps.select(lit(GAP_MAP).alias("map_name"), "locality_code").union(
        reachability.filter("reachable").select(mode_map_name, "locality_code")
    )
    polygons = explode_polygons(filter_boundaries(map_origins, localities), "loc_code")
    centroids = map_origins.join(
        area_moments(polygons, ["feature_id", "loc_code"]),
        col("locality_code") == col("loc_code"),
    )
    coordinates = checkpoint(
        centroids.unpivot(
            "map_name", ["centroid_lon", "centroid_lat"], "axis", "degrees"
        )
    )
    is_gap_map = col("map_name") == GAP_MAP
    medians = median_by_rank(
        coordinates.filter(~is_gap_map), ["map_name", "axis"], "degrees"
    )
    axes = {"centroid_lon": "centre_lon", "centroid_lat": "centre_lat"}
    centres = pivot_measure(
        coordinates.filter(is_gap_map).union(medians),
        ["map_name"],
        "axis",
        axes,
        avg("degrees"),
    )
    counts = coordinates.groupBy("map_name").agg(
        expr("count_if(axis = 'centroid_lon') AS point_count")
    )
    map_names = localities.sparkSession.tvf.explode(lit(list(MAP_NAMES))).toDF(
        "map_name"
    )
    return (
        map_names.join(counts, "map_name", "left")
        .join(centres, "map_name", "left")
        .fillna({"point_count": 0})
    )
