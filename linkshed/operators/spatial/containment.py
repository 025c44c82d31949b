"""Point-in-polygon test implemented as an equi-join between points and boundary edges.

Uses ray casting: a point is inside a feature if an eastward ray from it crosses an odd number of the feature's edges.
Each edge is indexed by the grid cells from which such a ray could hit it, points are joined to the edges in their
cell, and crossings are counted with a regular aggregation. Whole polygons are never shuffled or tested.

Polygons vary widely in size and vertex count, so the grid resolution is chosen per polygon. Cells are about as wide
as the polygon, which limits edge replication. They are thin horizontal strips, since only edges at a point's
latitude matter, and their height decreases as the vertex count grows. This limits the number of edges per cell and
distributes even a single very large polygon across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    greatest,
    least,
    struct,
)

from linkshed.operators.spatial.geometry import (
    SEGMENT_COLUMNS,
    polygon_edges,
    explode_polygons,
)

# Cells are 4 ** level degrees wide, which is about 430 metres at the finest level.
FINEST_LEVEL = -4
# Cell aspect ratio (width / height) for polygons with few vertices.
BASE_FLATNESS = 16
# Cell height is divided by DETAIL_STEP at this vertex count, and again each time the count grows by that factor.
DETAILED_VERTICES = 1024
DETAIL_STEP = 32


def points_in_features(
    points: DataFrame,
    features: DataFrame,
    key_columns: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``key_columns`` and ``feature_id`` for each point strictly inside a feature.

    ``points`` must have ``lon`` and ``lat`` columns and be unique on ``key_columns``. Points on an edge or vertex,
    or in a hole, are excluded. Ring winding order does not matter. Computed points never fall exactly on a
    diagonal edge, so points within about ``tolerance`` degrees of an edge can be treated as on the boundary.
    """
    lon, lat, x1, y1, x2, y2 = map(col, ("lon", "lat", *SEGMENT_COLUMNS))
    is_candidate_edge = lat.between(least(y1, y2), greatest(y1, y2)) & lon.between(
        col("west"), greatest(x1, x2)
    )
    # Positive if the point is to the left of the edge, and 0 if it is collinear with it.
    cross_product = (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1)
    ray_crosses_edge = ((y1 > lat) != (y2 > lat)) & ((cross_product > 0) == (y2 > y1))
    is_on_edge = (
        F.abs(cross_product) <= tolerance * (F.abs(x2 - x1) + F.abs(y2 - y1))
    ) & (lon >= least(x1, x2))

    polygons = _with_grid(explode_polygons(features))
    # Force a sort-merge join: Spark underestimates the size of exploded tables and might broadcast either side.
    return (
        _points_by_cell(points, polygons)
        .join(
            _edges_by_cell(polygons).hint("merge"),
            ["level", "detail", "cell_column", "strip"],
        )
        .filter(is_candidate_edge)
        .groupBy(*key_columns, "feature_id")
        .agg(
            ((count_if(ray_crosses_edge) % 2 == 1) & ~bool_or(is_on_edge)).alias(
                "inside"
            )
        )
        .filter("inside")
        .drop("inside")
    )


def _with_grid(polygons: DataFrame) -> DataFrame:
    """Add the grid ``level`` and ``detail`` for each polygon, based on its extent and vertex count."""
    extent_sql = "greatest(east - west, north - south)"
    vertex_count_sql = "aggregate(rings, 0, (n, ring) -> n + size(ring))"
    return polygons.selectExpr(
        "*",
        f"greatest(floor(log(4, {extent_sql}) + 0.5), {FINEST_LEVEL}) AS level",
        f"greatest(floor(log({DETAIL_STEP}, {vertex_count_sql} / {DETAILED_VERTICES})) + 1, 0) AS detail",
    )


def _edges_by_cell(polygons: DataFrame) -> DataFrame:
    """Replicate each edge to the cells from its polygon's western bound to the edge, in every strip it spans."""
    return (
        polygon_edges(polygons, "feature_id", "level", "detail", "west")
        .selectExpr(
            "*",
            f"explode(sequence({_grid_strip_sql('y1')}, {_grid_strip_sql('y2')})) AS strip",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_column_sql('west')}, {_grid_column_sql('greatest(x1, x2)')})) AS cell_column",
        )
    )


def _points_by_cell(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Assign each point to its cell in every grid in use. There are at most a few dozen grids."""
    grids = polygons.agg(collect_set(struct("level", "detail"))).scalar()
    return (
        points.filter("lon IS NOT NULL AND lat IS NOT NULL")
        .withColumn("grids", grids)
        .selectExpr("* EXCEPT (grids)", "inline(grids)")
        .selectExpr(
            "*",
            f"{_grid_column_sql('lon')} AS cell_column",
            f"{_grid_strip_sql('lat')} AS strip",
        )
    )


def _grid_column_sql(lon: str) -> str:
    return f"floor({lon} / pow(4, level))"


def _grid_strip_sql(lat: str) -> str:
    return (
        f"floor({lat} / pow(4, level) * {BASE_FLATNESS} * pow({DETAIL_STEP}, detail))"
    )
