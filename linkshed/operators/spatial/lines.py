"""Build route lines from shape points and allocate their vehicle kilometres to localities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from linkshed.functions.days import day_count
from linkshed.functions.sphere import distance_m, distance_sql, is_valid_position
from linkshed.operators.spatial.geometry import (
    CELL_TOLERANCE,
    SEGMENT_COLUMNS,
    explode_to_grid_cells,
    canonicalize_segments,
)
from linkshed.toolkit.joins import skew_safe_lookup_join, union_all
from linkshed.toolkit.ordered import OrderedGroups, nearest_non_null
from linkshed.toolkit.sizing import KeyLoad
from linkshed.toolkit.workspace import stash

# About 14 km, so that even an express leg spans few cells. Wider rings use a coarser grid.
FINEST_CELL_DEGREES = 2.0**-3
GRID_STEP = 8
CELL_ID_SQL = "shiftleft(shiftleft(level, 20) + cell_x, 20) + cell_y AS cell"
# A few ULPs of a longitude: a vertex this close to a segment's line is treated as collinear.
BORDER_MARGIN_DEGREES = 1e-13
# A sum no larger than this fraction of its terms' absolute total is floating-point cancellation error.
RELATIVE_ROUNDING_TOLERANCE = 1e-12


def _shape_points(shapes: DataFrame) -> DataFrame:
    points = shapes.selectExpr(
        "shape_id",
        *[f"shape_pt_{name} AS {name}" for name in ("sequence", "lat", "lon")],
    )
    return points.filter(is_valid_position("lon", "lat"))


def shape_lines(shapes: DataFrame) -> DataFrame:
    """Collect each shape's valid, distinct points into an ordered ``line`` of [lon, lat] and compute its length."""
    step_m = distance_sql("line[i - 1][0]", "line[i - 1][1]", "point[0]", "point[1]")
    length_m = f"aggregate(transform(line, (point, i) -> if(i = 0, 0, {step_m})), 0D, (so_far, step) -> so_far + step)"
    return (
        _shape_points(shapes)
        .groupBy("shape_id")
        .agg(expr("sort_array(collect_set(struct(sequence, lat, lon))) AS points"))
        .selectExpr(
            "shape_id",
            "transform(points, point -> array(point.lon, point.lat)) AS line",
        )
        .selectExpr(
            "shape_id",
            "size(line) AS point_count",
            f"{length_m} / 1000 AS length_km",
            "line",
        )
    )


def weekly_segments(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the weekly ``vehicle_km`` that ``trips`` run on each distinct segment, summed over both directions."""
    weekly_runs = (
        trips.groupBy("shape_id")
        .agg(F.sum(day_count()).alias("runs"))
        .filter("runs > 0")
    )
    segments = (
        OrderedGroups.of(
            _shape_points(shapes),
            ["shape_id"],
            ["sequence", "lat", "lon"],
            sized_by=shapes,
        )
        .before(x1=nearest_non_null("lon"), y1=nearest_non_null("lat"))
        .rows()
        .withColumnsRenamed({"lon": "x2", "lat": "y2"})
    )
    vehicle_km = F.sum("runs") * distance_m(*SEGMENT_COLUMNS) / 1000
    segment_runs = skew_safe_lookup_join(
        canonicalize_segments(segments, "shape_id"), weekly_runs, ["shape_id"]
    )
    return segment_runs.groupBy(*SEGMENT_COLUMNS).agg(vehicle_km.alias("vehicle_km"))


def service_km_by_locality(segments: DataFrame, localities: DataFrame) -> DataFrame:
    """Sum the ``vehicle_km`` of ``segments`` that fall strictly inside each feature.

    The fraction of a segment inside a ring is the sum of its line's exit positions minus the sum of its entry
    positions. Each edge contributes an independent term, so crossings are partially aggregated per feature and never
    sorted or shuffled, however many boundaries a segment crosses. Segments are joined to rings on grid cell, and each
    cell counts only the part of the segment within it.
    """
    rings = stash(_build_ring_index(localities))
    levels = [row.level for row in rings.select("level").distinct().collect()]
    segments = stash(segments)
    segment_parts = union_all(
        _parts_by_cell(segments, level) for level in levels or [0]
    )
    feature_km = (
        KeyLoad.of(segment_parts, "cell")
        .join(segment_parts, _rings_by_cell(rings).hint("merge"))
        .filter("west <= greatest(x1, x2) AND east >= least(x1, x2)")
        .filter("south <= greatest(y1, y2) AND north >= least(y1, y2)")
        .transform(_edge_terms)
        .groupBy("feature_id")
        .agg(
            expr(
                f"if(sum(km) > {RELATIVE_ROUNDING_TOLERANCE!r}D * sum(abs(km)), sum(km), 0) AS vehicle_km"
            )
        )
    )
    return (
        localities.select("feature_id", "loc_code")
        .join(feature_km, "feature_id", "left")
        .fillna({"vehicle_km": 0.0})
    )


def _build_ring_index(localities: DataFrame) -> DataFrame:
    """Return each ring's bounding box, grid ``level``, ``sense``, and vertex ``chains`` with their bounding boxes.

    A ring of n vertices has about sqrt(n) chains, so a segment is tested against few edges, even for a coastline.
    """
    cross_product = (
        "(xs[i - 1] - xs[0]) * (ys[i] - ys[0]) - (xs[i] - xs[0]) * (ys[i - 1] - ys[0])"
    )
    shoelace_sum = f"aggregate(sequence(1, size(xs) - 1), 0D, (so_far, i) -> so_far + {cross_product})"
    chain_sql = (
        "struct(slice(xs, start, edges + 1) AS xs, slice(ys, start, edges + 1) AS ys)"
    )
    extent_in_cells = f"greatest(east - west, north - south) / {FINEST_CELL_DEGREES!r}D"

    def bbox_exprs(xs: str, ys: str) -> list[str]:
        bounds = {
            "west": f"min({xs})",
            "east": f"max({xs})",
            "south": f"min({ys})",
            "north": f"max({ys})",
        }
        return [f"array_{bound} AS {side}" for side, bound in bounds.items()]

    chain_fields = ", ".join(
        [*bbox_exprs("chain.xs", "chain.ys"), "chain.xs AS xs", "chain.ys AS ys"]
    )
    return (
        localities.selectExpr("feature_id", "explode(geom) AS rings")
        .selectExpr("feature_id", "posexplode(rings) AS (ring_number, ring)")
        .selectExpr(
            "* EXCEPT (ring)",
            "transform(ring, vertex -> vertex[0]) AS xs",
            "transform(ring, vertex -> vertex[1]) AS ys",
            "int(ceil(sqrt(size(ring)))) AS edges",
        )
        .selectExpr(
            "feature_id",
            *bbox_exprs("xs", "ys"),
            # Exterior rings add and holes subtract, regardless of winding order.
            f"sign({shoelace_sum}) * if(ring_number = 0, 1, -1) AS sense",
            f"transform(sequence(1, size(xs) - 1, edges), start -> {chain_sql}) AS chains",
        )
        .withColumn(
            "chains", expr(f"transform(chains, chain -> struct({chain_fields}))")
        )
        .withColumn(
            "level", expr(f"greatest(ceil(log({GRID_STEP}, {extent_in_cells})), 0)")
        )
    )


def _rings_by_cell(rings: DataFrame) -> DataFrame:
    """Explode each ring of non-zero area to the cells (at most four) its bounding box touches at its grid level."""
    cell_size = f"({FINEST_CELL_DEGREES!r}D * pow({GRID_STEP}, level))"
    return (
        rings.filter("sense != 0")
        .selectExpr(
            "*",
            f"explode(sequence(floor(west / {cell_size}), floor(east / {cell_size}))) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(south / {cell_size}), floor(north / {cell_size}))) AS cell_y",
        )
        .selectExpr("* EXCEPT (level, cell_x, cell_y)", CELL_ID_SQL)
    )


def _parts_by_cell(segments: DataFrame, level: int) -> DataFrame:
    """Split segments by grid cell at ``level``; ``enters`` and ``leaves`` are fractions of the segment's length."""
    cell_size = FINEST_CELL_DEGREES * GRID_STEP**level

    def clip_fraction(func_name: str, axis: str) -> str:
        fractions = [
            f"try_divide((cell_{axis} + {end}) * {cell_size!r}D - {axis}1, {axis}2 - {axis}1)"
            for end in (0, 1)
        ]
        return f"{func_name}({', '.join(fractions)})"

    return (
        explode_to_grid_cells(segments, cell_size)
        # Assign a segment that lies on a grid line to one side only.
        .filter(f"y1 != y2 OR cell_y = floor(y1 / {cell_size!r}D)")
        .withColumn("level", lit(level).cast("bigint"))
        .selectExpr(
            *SEGMENT_COLUMNS,
            "vehicle_km",
            CELL_ID_SQL,
            f"greatest({clip_fraction('least', 'x')}, {clip_fraction('least', 'y')}, 0) AS enters",
            f"least({clip_fraction('greatest', 'x')}, {clip_fraction('greatest', 'y')}, 1) AS leaves",
        )
        .filter("enters < leaves")
    )


def _edge_terms(pairs: DataFrame) -> DataFrame:
    """For (segment part, ring) pairs, return ``feature_id`` and the signed ``km`` of each edge the line intersects.

    An edge with one endpoint on the line counts as half a crossing. This treats a section along the boundary as half
    inside, so an edge with both endpoints on the line subtracts that half.
    """

    def cross(x: str, y: str) -> str:
        return f"((x2 - x1) * ({y} - y1) - (y2 - y1) * ({x} - x1))"

    def error_scale(x: str, y: str) -> str:
        return f"(abs(x2 - x1) + abs(y2 - y1) + abs({x} - x1) + abs({y} - y1))"

    def vertex_exprs(name: str, index: str) -> list[str]:
        x, y = f"xs[{index}]", f"ys[{index}]"
        dot_product = f"(x2 - x1) * ({x} - x1) + (y2 - y1) * ({y} - y1)"
        return [
            f"if(abs({cross(x, y)}) <= {BORDER_MARGIN_DEGREES!r}D * {error_scale(x, y)}, 0, {cross(x, y)}) AS {name}_side",
            f"try_divide({dot_product}, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS {name}_at",
        ]

    def clamped_offset(position: str) -> str:
        return f"(least(greatest({position}, enters), leaves) - enters)"

    centre = ("(west + east) * 0.5D", "(south + north) * 0.5D")
    half_extent = (
        "(abs(x2 - x1) * (north - south) + abs(y2 - y1) * (east - west)) * 0.5D"
    )
    tolerance = f"{CELL_TOLERANCE!r}D * ({error_scale(*centre)} + (east - west) + (north - south))"
    intersects_bbox = f"abs({cross(*centre)}) <= {half_extent} + {tolerance}"
    crossing_offset = clamped_offset(
        "tail_at + (head_at - tail_at) * try_divide(tail_side, tail_side - head_side)"
    )
    crossing_term = f"sense * (sign(head_side) - sign(tail_side)) * {crossing_offset}"
    collinear_term = f"-abs({clamped_offset('head_at')} - {clamped_offset('tail_at')})"
    return (
        pairs.filter(intersects_bbox)
        .selectExpr("* EXCEPT (west, east, south, north, chains)", "inline(chains)")
        .filter(intersects_bbox)
        .selectExpr("*", "posexplode(xs) AS (i, x)")
        .selectExpr(
            "*", *vertex_exprs("tail", "greatest(i - 1, 0)"), *vertex_exprs("head", "i")
        )
        .filter("i > 0 AND sign(tail_side) * sign(head_side) <= 0")
        .selectExpr(
            "feature_id",
            f"vehicle_km * if(tail_side = head_side, {collinear_term}, {crossing_term}) / 2 AS km",
        )
    )
