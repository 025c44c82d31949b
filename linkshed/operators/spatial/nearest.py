"""Find the nearest locality for stops outside all localities, treating longitude and latitude as planar coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from linkshed.operators.spatial.containment import points_in_features
from linkshed.operators.spatial.geometry import (
    SEGMENT_COLUMNS,
    explode_to_grid_cells,
    located_stops,
    polygon_edges,
    explode_polygons,
)
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint

POSITION_COLUMNS = ["lon", "lat"]
# Distance differences below this many degrees are treated as floating-point error.
DISTANCE_TOLERANCE = 1e-11


def nearest_locality(
    stops: DataFrame, localities: DataFrame, max_degrees: float
) -> DataFrame:
    """Match each located stop outside all coded features to the one with the nearest boundary within ``max_degrees``.

    Ties are broken by the lowest ``feature_id``. A stop with no feature in range gets a row of nulls. Positions are
    deduplicated before the lookup, because unmatched stops often share placeholder coordinates.
    """
    features = localities.filter("loc_code IS NOT NULL")
    points = located_stops(stops)
    positions = points.select(*POSITION_COLUMNS).distinct()
    unmatched = checkpoint(
        positions.join(
            points_in_features(positions, features, POSITION_COLUMNS),
            POSITION_COLUMNS,
            "left_anti",
        )
    )

    candidates = checkpoint(_find_nearby_features(unmatched, features, max_degrees))
    nearest = (
        with_group_aggregates(
            candidates, POSITION_COLUMNS, closest=F.min("distance_deg")
        )
        .filter(col("distance_deg") <= col("closest") + DISTANCE_TOLERANCE)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct("feature_id", "loc_code", "distance_deg")).alias("winner"))
    )
    return skew_safe_lookup_join(
        points, unmatched.join(nearest, POSITION_COLUMNS, "left"), POSITION_COLUMNS
    ).select("stop_id", "winner.*")


def _find_nearby_features(
    positions: DataFrame, features: DataFrame, max_degrees: float
) -> DataFrame:
    """Find features with a boundary within ``max_degrees`` of each position, searching its 3x3 cell neighbourhood."""
    for coord_col, cell_col in zip(POSITION_COLUMNS, ("cell_x", "cell_y")):
        cell_index = floor(col(coord_col) / max_degrees)
        positions = positions.withColumn(
            cell_col, explode(sequence(cell_index - 1, cell_index + 1))
        )
    edges = explode_to_grid_cells(
        polygon_edges(explode_polygons(features, "loc_code"), "feature_id", "loc_code"),
        max_degrees,
    )
    min_distance = F.min(_distance_to_edge())
    return (
        positions.join(edges.hint("merge"), ["cell_x", "cell_y"])
        .groupBy(*POSITION_COLUMNS, "feature_id", "loc_code")
        .agg(
            when(min_distance < DISTANCE_TOLERANCE, 0.0)
            .otherwise(min_distance)
            .alias("distance_deg")
        )
        .filter(col("distance_deg") <= max_degrees)
    )


def _distance_to_edge() -> Column:
    lon, lat, x1, y1, x2, y2 = map(col, (*POSITION_COLUMNS, *SEGMENT_COLUMNS))
    dx, dy = x2 - x1, y2 - y1
    projection = try_divide((lon - x1) * dx + (lat - y1) * dy, dx * dx + dy * dy)
    # A zero-length edge gives a null projection, which ``greatest`` maps to the start of the edge.
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    return sqrt((lon - x1 - fraction * dx) ** 2 + (lat - y1 - fraction * dy) ** 2)
