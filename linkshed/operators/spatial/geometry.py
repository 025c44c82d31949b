"""Decompose boundary features into polygons and edges, treating longitude and latitude as planar coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from linkshed.functions.labels import UNNAMED_LOCALITY
from linkshed.functions.sphere import is_valid_position

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")
# Padding around a segment, in degrees, so that floating-point error cannot exclude a cell it just touches.
CELL_TOLERANCE = 1e-9


def normalize_boundaries(localities: DataFrame) -> DataFrame:
    """Select id, code, name and geometry under lower-case column names, filling null names with a placeholder."""
    lowercased = localities.toDF(*[name.lower() for name in localities.columns])
    locality_name = coalesce("locality", lit(UNNAMED_LOCALITY))
    return lowercased.select(
        "feature_id", "loc_code", locality_name.alias("locality"), "geom"
    )


def describe_geometry(features: DataFrame) -> DataFrame:
    """Replace ``geom`` with its polygon, hole and vertex counts and its bounding box."""
    vertices = "flatten(flatten(geom))"
    return features.selectExpr(
        "* EXCEPT (geom)",
        "coalesce(array_size(geom), 0) AS polygon_count",
        "coalesce(array_size(flatten(geom)) - array_size(geom), 0) AS hole_count",
        f"coalesce(array_size({vertices}), 0) AS vertex_count",
        *[
            f"array_{bound}(transform({vertices}, vertex -> vertex[{index}])) AS {bound}_{axis}"
            for bound in ("min", "max")
            for index, axis in enumerate(("lon", "lat"))
        ],
    )


def stop_points(stops: DataFrame) -> DataFrame:
    """Return each stop as a point: ``stop_id``, ``lon`` and ``lat``."""
    return stops.selectExpr("stop_id", "stop_lon AS lon", "stop_lat AS lat")


def located_stops(stops: DataFrame) -> DataFrame:
    """Return the :func:`stop_points` that have valid coordinates."""
    return stop_points(stops).filter(is_valid_position("lon", "lat"))


def explode_polygons(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per polygon: ``feature_id``, ``part``, ``rings`` and its bounding box."""
    return features.selectExpr(
        "feature_id", *keep_cols, "posexplode(geom) AS (part, rings)"
    ).selectExpr(
        "*",
        "array_min(rings[0])[0] AS west",
        "array_max(rings[0])[0] AS east",
        "array_min(transform(rings[0], vertex -> vertex[1])) AS south",
        "array_max(transform(rings[0], vertex -> vertex[1])) AS north",
    )


def polygon_edges(polygons: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge of :func:`explode_polygons`, from ``x1, y1`` to ``x2, y2``.

    ``ring_number`` 0 is the exterior ring.
    """
    vertex_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return (
        polygons.selectExpr(*keep_cols, "posexplode(rings) AS (ring_number, ring)")
        .selectExpr(
            *keep_cols, "ring_number", f"inline({vertex_pairs}) AS (tail, head)"
        )
        .selectExpr(
            *keep_cols,
            "ring_number",
            "tail[0] AS x1",
            "tail[1] AS y1",
            "head[0] AS x2",
            "head[1] AS y2",
        )
    )


def canonicalize_segments(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Drop zero-length segments and put the smaller endpoint first, so that both directions compare equal."""
    is_ascending = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    column_pairs = zip(SEGMENT_COLUMNS, ("x2", "y2", "x1", "y1"))
    return segments.filter("x1 != x2 OR y1 != y2").selectExpr(
        *keep_cols,
        *[
            f"if({is_ascending}, {column}, {swapped}) AS {column}"
            for column, swapped in column_pairs
        ],
    )


def explode_to_grid_cells(segments: DataFrame, cell_degrees: float) -> DataFrame:
    """Explode each segment into one row per grid cell (``cell_x``, ``cell_y``) that it passes through.

    The row count grows with the segment's length, not with the area of its bounding box.
    """
    cell_size = f"{cell_degrees!r}D"

    def latitude_at(lon: str, if_vertical: str) -> str:
        clipped = f"least(greatest({lon}, least(x1, x2)), greatest(x1, x2))"
        return (
            f"if(x1 = x2, {if_vertical}, y1 + ({clipped} - x1) / (x2 - x1) * (y2 - y1))"
        )

    min_cell_y = f"floor((least(enters, leaves) - {CELL_TOLERANCE}) / {cell_size})"
    max_cell_y = f"floor((greatest(enters, leaves) + {CELL_TOLERANCE}) / {cell_size})"
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence(floor(x1 / {cell_size}), floor(x2 / {cell_size}))) AS cell_x",
        )
        .selectExpr(
            "*",
            f"{latitude_at(f'cell_x * {cell_size} - {CELL_TOLERANCE}', 'y1')} AS enters",
            f"{latitude_at(f'(cell_x + 1) * {cell_size} + {CELL_TOLERANCE}', 'y2')} AS leaves",
        )
        .selectExpr(
            "* EXCEPT (enters, leaves)",
            f"explode(sequence({min_cell_y}, {max_cell_y})) AS cell_y",
        )
    )


def area_moments(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``area_sq_deg`` and the centroid for each group of :func:`explode_polygons` rows with positive area.

    The shoelace sums are relative to each polygon's bounding box corner; using (0, 0) would lose most of the precision.
    """
    cross_product = "((x1 - west) * (y2 - south) - (x2 - west) * (y1 - south))"
    polygon_keys = list(dict.fromkeys([*keys, "feature_id", "part", "west", "south"]))
    rings = (
        polygon_edges(polygons, *polygon_keys)
        .groupBy(*polygon_keys, "ring_number")
        .agg(
            expr(f"sum({cross_product}) / 2 AS area"),
            expr(f"sum({cross_product} * ((x1 - west) + (x2 - west))) / 6 AS moment_x"),
            expr(
                f"sum({cross_product} * ((y1 - south) + (y2 - south))) / 6 AS moment_y"
            ),
        )
        # Exterior rings add and holes subtract, regardless of winding order.
        .withColumn("sense", expr("sign(area) * if(ring_number = 0, 1, -1)"))
    )
    return (
        rings.groupBy(*keys)
        .agg(
            expr("sum(sense * area) AS area_sq_deg"),
            expr(
                "try_divide(sum(sense * (moment_x + west * area)), sum(sense * area)) AS centroid_lon"
            ),
            expr(
                "try_divide(sum(sense * (moment_y + south * area)), sum(sense * area)) AS centroid_lat"
            ),
        )
        .filter("area_sq_deg > 0")
    )


def locality_centroids(localities: DataFrame) -> DataFrame:
    """Return each feature's planar area and centroid, or nulls if it has no area."""
    moments = area_moments(explode_polygons(localities), ["feature_id"]).drop(
        "east_west_length"
    )
    return (
        normalize_boundaries(localities)
        .drop("geom")
        .join(moments, "feature_id", "left")
    )


def adjoining_codes(localities: DataFrame) -> DataFrame:
    """Return code pairs, in both orders, whose features share an identical edge. A shared vertex is not enough."""
    polygons = explode_polygons(localities.filter("loc_code IS NOT NULL"), "loc_code")
    edges = canonicalize_segments(
        polygon_edges(polygons, "loc_code"), "loc_code"
    ).distinct()
    return (
        edges.withColumnRenamed("loc_code", "from_loc_code")
        .join(
            edges.withColumnRenamed("loc_code", "to_loc_code").hint("merge"),
            list(SEGMENT_COLUMNS),
        )
        .filter("from_loc_code != to_loc_code")
        .select("from_loc_code", "to_loc_code")
        .distinct()
    )
