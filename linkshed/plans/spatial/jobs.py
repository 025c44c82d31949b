"""Jobs that write derived spatial datasets."""

from pyspark.sql import DataFrame, SparkSession

from linkshed.operators.spatial import zoning
from linkshed.operators.spatial.geometry import normalize_boundaries
from linkshed.operators.spatial.overlay import compute_overlap_ratios
from linkshed.plans.common import resolve_output_folder
from linkshed.sources import shapefiles
from linkshed.sources.geojson import write_features
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.workspace import discarding_stashes, spread, stash


def stops_in_localities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
) -> DataFrame:
    """Spatially join stops to the boundaries that contain them and write the result to ``stop_localities``."""
    tables = Tables(spark, data_dir, localities=boundaries)
    stop_localities = zoning.stops_in_localities(tables["stops"], tables["localities"])
    return replace_table(
        stop_localities,
        f"{resolve_output_folder(spark, output_dir, 'stops_in_localities')}/stop_localities",
    )


def boundary_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
) -> DataFrame:
    """Export normalized boundaries to the ``boundaries`` table, e.g. for a one-off shapefile conversion."""
    normalized = normalize_boundaries(
        Tables(spark, data_dir, localities=boundaries).raw("localities")
    )
    return replace_table(
        normalized,
        f"{resolve_output_folder(spark, output_dir, 'boundary_sink')}/boundaries",
    )


def geojson_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
) -> DataFrame:
    """Export all boundaries with their codes and names to ``base_map`` as newline-delimited GeoJSON."""
    normalized = normalize_boundaries(
        Tables(spark, data_dir, localities=boundaries)["localities"]
    )
    path = f"{resolve_output_folder(spark, output_dir, 'geojson_features')}/base_map"
    return write_features(normalized, ["feature_id", "loc_code", "locality"], path)


@discarding_stashes()
def boundary_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
    zones: str | None = None,
) -> DataFrame:
    """Write ``crosswalk``, the weights for areal interpolation between localities and a second set of zones.

    ``zones`` is the path to the zones' zipped shapefiles and defaults to ``boundary_archives`` in ``data_dir``.
    Each share is the intersection area divided by the locality or zone area, and is not rescaled for gaps or overlaps.
    """
    tables = Tables(spark, data_dir, localities=boundaries, boundary_archives=zones)
    localities = tables["localities"]
    decoded = shapefiles.with_feature_ids(
        shapefiles.decode_archives(spread(tables["boundary_archives"]))
    )
    zone_boundaries = stash(shapefiles.boundaries(decoded))
    zone_key_cols = ("archive_id", "record_number")
    weights = (
        compute_overlap_ratios(spread(localities), zone_boundaries)
        .toDF("feature_id", "zone_id", "locality_share", "zone_share")
        .join(localities.select("feature_id", "loc_code"), "feature_id")
        .join(
            zone_boundaries.selectExpr(
                "feature_id AS zone_id", *zone_key_cols, "loc_code AS zone_code"
            ),
            "zone_id",
        )
        .select(
            "feature_id",
            *zone_key_cols,
            "loc_code",
            "zone_code",
            "locality_share",
            "zone_share",
        )
    )
    return replace_table(
        weights,
        f"{resolve_output_folder(spark, output_dir, 'boundary_crosswalk')}/crosswalk",
    )
