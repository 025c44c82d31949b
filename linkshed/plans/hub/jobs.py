"""Jobs that publish the hub analyses as tables and map layers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from linkshed.defaults import HUB, TIME_BUDGET_MINUTES
from linkshed.functions.labels import COMPARED_MODES, MODES
from linkshed.operators.access import hub as analyses
from linkshed.operators.access.maps import (
    attach_geometry,
    filter_boundaries,
    hub_geometry,
)
from linkshed.plans.common import resolve_output_folder
from linkshed.sources.geojson import geojson_feature, write_features
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import literal_pattern, replace_table
from linkshed.toolkit.workspace import discarding_stashes, run_concurrently, stash

MAP_ANALYSES = (
    "direct_connections",
    "faster_mode",
    "reachable_split",
    "weekend_service_drop",
    "accessibility_quadrants",
)


@discarding_stashes()
def hub_access_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hub: str = HUB,
    minutes: int = TIME_BUDGET_MINUTES,
    summary: str | None = None,
    boundaries: str | None = None,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Write all access analysis tables and map layers for one hub, and return their row and feature counts.

    ``summary`` (Parquet or CSV) and ``boundaries`` are paths that override the inputs in ``data_dir``.
    Writes Parquet to ``tables/analysis=<name>``, and newline-delimited GeoJSON to ``layers/analysis=<name>`` and
    ``hub_outline``, overwriting any previous output.
    """
    tables = Tables(spark, data_dir, published_links=summary, localities=boundaries)
    localities = tables["localities"]
    folder = resolve_output_folder(spark, output_dir, "hub_access_report")
    links = stash(analyses.inbound_links(tables["published_links"], hub, mode_names))
    quadrants, map_boundaries = run_concurrently(
        spark,
        lambda: stash(analyses.accessibility_quadrants(links).drop("hub")),
        lambda: stash(filter_boundaries(links, localities)),
    )
    analysis_builders = {
        "direct_connections": analyses.direct_connections,
        "connections_by_mode": analyses.connections_by_mode,
        "locality_mode_combo": analyses.mode_combo,
        "mode_combo_counts": analyses.mode_combo_counts,
        "combo_weekend_change": analyses.combo_weekend_change,
        "mode_weekend_change": analyses.mode_weekend_change,
        "travel_time_ecdf": analyses.travel_time_ecdf,
        "travel_time_histogram": analyses.travel_time_histogram,
        "weekend_service_drop": analyses.weekend_service_drop,
        "shared_mode_gap": partial(analyses.shared_mode_gap, compared=compared),
        "shared_mode_cumulative": partial(
            analyses.shared_mode_cumulative, compared=compared
        ),
        "faster_mode": partial(analyses.faster_mode, compared=compared),
        "reachability_curve": lambda links: analyses.reachability_curve(links).drop(
            "hub"
        ),
        "reachability_share": partial(analyses.reachability_share, minutes=minutes),
        "reachable_split": partial(
            analyses.reachable_split, minutes=minutes, modes=compared
        ),
        "accessibility_quadrants": lambda _: quadrants,
        "quadrant_share": lambda _: analyses.quadrant_share(quadrants),
        "quadrant_by_mode_combo": partial(analyses.quadrant_by_mode_combo, quadrants),
    }

    def write_analysis(name: str) -> None:
        result = replace_table(
            analysis_builders[name](links), f"{folder}/tables/analysis={name}"
        )
        if name in MAP_ANALYSES:
            write_features(
                attach_geometry(result, map_boundaries),
                result.columns,
                f"{folder}/layers/analysis={name}",
            )

    def write_hub_outline() -> None:
        outline = hub_geometry(localities, hub)
        write_features(outline, outline.drop("geom").columns, f"{folder}/hub_outline")

    run_concurrently(
        spark,
        write_hub_outline,
        *[partial(write_analysis, name) for name in analysis_builders],
    )
    return _get_output_counts(spark, folder, list(analysis_builders))


def _get_output_counts(
    spark: SparkSession, folder: str, analysis_names: list[str]
) -> DataFrame:
    table_rows = spark.read.schema("analysis string").parquet(
        literal_pattern(f"{folder}/tables")
    )
    features = spark.read.text(literal_pattern(f"{folder}/layers"))
    counts = spark.tvf.explode(lit(analysis_names)).toDF("analysis")
    for df, count_column in ((table_rows, "row_count"), (features, "feature_count")):
        counts = counts.join(
            df.groupBy("analysis").agg(count("*").alias(count_column)),
            "analysis",
            "left",
        )
    return counts.fillna(0).withColumn(
        "feature_count", when(col("analysis").isin(*MAP_ANALYSES), col("feature_count"))
    )


def connections_geojson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hub: str = HUB,
    boundaries: str | None = None,
) -> DataFrame:
    """Export the hub's direct connections with boundaries to ``direct_connections`` as newline-delimited GeoJSON."""
    tables = Tables(spark, data_dir, localities=boundaries)
    connections = analyses.direct_connections(
        analyses.inbound_links(tables["published_links"], hub)
    )
    connections_with_geometry = attach_geometry(connections, tables["localities"])
    folder = resolve_output_folder(spark, output_dir, "connections_geojson")
    write_features(
        connections_with_geometry, connections.columns, f"{folder}/direct_connections"
    )
    feature = geojson_feature(connections.columns).alias("feature")
    return connections_with_geometry.select(
        "locality_code", "locality", "feature_id", "number_of_routes", feature
    )
