"""Compute intersection areas between two feature layers, using equi-joins on bounding boxes and then on edges.

Along any meridian, a polygon's interior lies above each eastward edge and below each westward edge. The length of
two polygons' intersection there is minus half the sum, over all pairs of one edge from each, of the distance between
the two edges times the product of their directions. Integrating from west to east gives the exact intersection area,
including for concave shapes, holes and shared boundaries, without polygon clipping.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, greatest, signum

from linkshed.operators.spatial.geometry import (
    area_moments,
    polygon_edges,
    explode_polygons,
)
from linkshed.toolkit.joins import prefix_columns
from linkshed.toolkit.workspace import stash

SIDE_PREFIXES = ("a_", "b_")
PAIR_KEYS = ["a_feature_id", "a_part", "b_feature_id", "b_part"]
VERTICES_PER_STRIP = 16
# Smaller ratios are rounding error, for example between features that only touch.
MIN_OVERLAP_RATIO = 1e-7


def compute_overlap_ratios(a_features: DataFrame, b_features: DataFrame) -> DataFrame:
    """Return overlapping pairs (``a_feature_id``, ``b_feature_id``) with overlap ratios ``a_share`` and ``b_share``."""
    polygons = dict(
        zip(SIDE_PREFIXES, (explode_polygons(a_features), explode_polygons(b_features)))
    )
    pairs = stash(_find_bbox_overlaps(*polygons.values()))
    a_edges, b_edges = (
        _edges_by_strip(polygons[side], pairs, side) for side in SIDE_PREFIXES
    )

    def signed_distance_at(x: str) -> str:
        return f"(a_y1 - b_y1) + a_slope * ({x} - a_x1) - b_slope * ({x} - b_x1)"

    # Crossing edges enclose two triangles; non-crossing edges enclose a trapezoid.
    mean_distance = "if(near * far < 0, (near * near + far * far) / abs(near - far), abs(near + far)) / 2"
    overlaps = (
        a_edges.join(b_edges.hint("merge"), [*PAIR_KEYS, "strip"])
        .selectExpr(
            "*", "greatest(a_from, b_from) AS west", "least(a_to, b_to) AS east"
        )
        .filter("west < east")
        .selectExpr(
            "*",
            f"{signed_distance_at('west')} AS near",
            f"{signed_distance_at('east')} AS far",
        )
        .groupBy("a_feature_id", "b_feature_id")
        .agg(
            expr(
                f"-sum(a_direction * b_direction * (east - west) * {mean_distance}) / 2 AS shared"
            )
        )
    )
    for side in SIDE_PREFIXES:
        areas = area_moments(polygons[side], ["feature_id"]).selectExpr(
            f"feature_id AS {side}feature_id", "area_sq_deg"
        )
        ratio_sql = f"least(shared / area_sq_deg, 1) AS {side}share"
        overlaps = overlaps.join(areas, f"{side}feature_id").selectExpr(
            "* EXCEPT (area_sq_deg)", ratio_sql
        )
    overlaps = overlaps.filter(greatest("a_share", "b_share") > MIN_OVERLAP_RATIO)
    return overlaps.select("a_feature_id", "b_feature_id", "a_share", "b_share")


def _find_bbox_overlaps(*layers: DataFrame) -> DataFrame:
    """Find polygon pairs whose bounding boxes overlap, with the overlap's ``west``, ``width`` and number of ``strips``.

    Each polygon is joined, on a grid with cells of about its own size, to the other layer's polygons that are no larger.
    """
    size_cols = {
        "level": expr("ceil(log(2, greatest(east - west, north - south)))"),
        "vertices": expr("aggregate(rings, 0, (n, ring) -> n + size(ring))"),
    }
    bboxes = [
        stash(
            df.filter("west < east AND south < north")
            .withColumns(size_cols)
            .drop("rings")
        )
        for df in layers
    ]
    grid_levels = bboxes[0].union(bboxes[1]).agg(collect_set("level")).scalar()

    def index_by_cell(df: DataFrame, side: str, other_side: str) -> DataFrame:
        def explode_cells(low: str, high: str) -> str:
            return f"explode(sequence(floor({side}{low} / pow(2, grid)), floor({side}{high} / pow(2, grid))))"

        return (
            prefix_columns(df, side)
            .withColumn("grids", grid_levels)
            .selectExpr(
                "* EXCEPT (grids)",
                f"explode(filter(grids, grid -> grid >= {side}level)) AS grid",
            )
            .selectExpr(
                "*",
                f"explode(if(grid = {side}level, array('{side}', '{other_side}'), array('{other_side}'))) AS host",
            )
            .selectExpr("*", f"{explode_cells('west', 'east')} AS cell_x")
            .selectExpr("*", f"{explode_cells('south', 'north')} AS cell_y")
        )

    return (
        index_by_cell(bboxes[0], *SIDE_PREFIXES)
        .join(
            index_by_cell(bboxes[1], *reversed(SIDE_PREFIXES)).hint("merge"),
            ["host", "grid", "cell_x", "cell_y"],
        )
        .filter(
            "a_west < b_east AND b_west < a_east AND a_south < b_north AND b_south < a_north"
        )
        .selectExpr(
            *PAIR_KEYS,
            "greatest(a_west, b_west) AS west",
            "least(a_east, b_east) - greatest(a_west, b_west) AS width",
            f"ceil(least(a_vertices, b_vertices) / {VERTICES_PER_STRIP}) AS strips",
        )
        .distinct()
    )


def _edges_by_strip(polygons: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Clip one side's edges to each pair's strips; ``from`` and ``to`` are offsets from the pair's ``west``."""
    ring_window = Window.partitionBy("feature_id", "part", "ring_number")
    winding_sign = signum(
        F.sum(expr("(x1 - x2) * ((y1 - south) + (y2 - south))")).over(ring_window)
    )
    direction = winding_sign * expr("if(ring_number = 0, 1, -1) * sign(x2 - x1)")
    first_strip = "greatest(floor(least(x1, x2) / width * strips), 0)"
    last_strip = "least(floor(greatest(x1, x2) / width * strips), strips - 1)"
    return (
        polygon_edges(polygons, "feature_id", "part", "south")
        .withColumn("direction", direction)
        .withColumnsRenamed({"feature_id": f"{side}feature_id", "part": f"{side}part"})
        .join(pairs.hint("merge"), [f"{side}feature_id", f"{side}part"])
        .withColumns({"x1": expr("x1 - west"), "x2": expr("x2 - west")})
        .filter("x1 != x2 AND greatest(x1, x2) > 0 AND least(x1, x2) < width")
        .selectExpr(
            "*",
            f"explode(sequence(least({first_strip}, {last_strip}), {last_strip})) AS strip",
        )
        .selectExpr(
            *PAIR_KEYS,
            "strip",
            *[f"{name} AS {side}{name}" for name in ("x1", "y1", "direction")],
            f"(y2 - y1) / (x2 - x1) AS {side}slope",
            f"greatest(least(x1, x2), width * strip / strips) AS {side}from",
            f"least(greatest(x1, x2), width * (strip + 1) / strips) AS {side}to",
        )
    )
