"""Service coverage per locality, measured by stop and call counts and by walkable area."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bit_count,
    bit_or,
    ceil,
    col,
    cos,
    degrees,
    dense_rank,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
)

from linkshed.functions.days import day_count
from linkshed.functions.sphere import EARTH_RADIUS_M, METRES_PER_DEGREE
from linkshed.operators.spatial.geometry import (
    SEGMENT_COLUMNS,
    area_moments,
    polygon_edges,
    explode_polygons,
)
from linkshed.operators.spatial.proximity import join_within_distance
from linkshed.operators.spatial.zoning import Zoning
from linkshed.toolkit.workspace import stash

# Scanlines for a trapezoid that covers a whole polygon. Smaller ones scale by the square root of their area share.
LINES_PER_POLYGON = 32
# Scanlines per walking radius, so that no stop's buffer falls between the scanlines of a large or slanted trapezoid.
LINES_PER_RADIUS = 4
# Approximate grid cell width, in walking radii. Only cells that intersect a stop's buffer are sampled.
RADII_PER_CELL = 16
# Sample points per scanline segment; each maps to one bit of a positive bigint.
SAMPLES = 62


def locality_service_coverage(timetable: DataFrame, zoning: Zoning) -> DataFrame:
    """Count stops, served stops, routes and weekly calls per zone, filling missing counts with zero."""
    route_calls = timetable.groupBy("stop_id", "route_short_name").agg(
        F.sum(day_count()).alias("calls")
    )
    stop_zones = zoning.stops.selectExpr("stop_id", "explode(zones.zone) AS zone")
    counts = (
        stop_zones.join(route_calls, "stop_id", "left")
        .groupBy("zone")
        .agg(
            expr("count(DISTINCT stop_id) AS stop_count"),
            expr(
                "count(DISTINCT stop_id) FILTER (WHERE calls IS NOT NULL) AS served_stops"
            ),
            expr("count(DISTINCT route_short_name) AS route_count"),
            expr("sum(calls) AS weekly_calls"),
        )
    )
    return zoning.labels.join(counts, "zone", "left").drop("zone").fillna(0)


def walk_coverage(
    points: DataFrame, localities: DataFrame, radius_m: float
) -> DataFrame:
    """Estimate the share of each feature's area within ``radius_m`` of any of ``points`` (``lon``, ``lat``).

    Features are decomposed into trapezoids at their vertex latitudes, so thin parts are not missed, and then sampled
    along east-west scanlines. A point's circular buffer covers a contiguous range of samples, encoded as a bitmask.
    Overlapping buffers are merged with a bitwise OR, which supports partial aggregation.
    """
    points = stash(points.select("lon", "lat").distinct())
    polygons = explode_polygons(localities)
    segments = _scanline_segments(
        _decompose_into_trapezoids(polygons), points, radius_m / METRES_PER_DEGREE
    )
    covered = (
        _covered_area(segments, points, radius_m)
        .groupBy("feature_id")
        .agg(F.sum("covered").alias("covered"))
    )
    return (
        localities.select("feature_id", "loc_code")
        .join(area_moments(polygons, ["feature_id"]), "feature_id")
        .join(covered, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "loc_code",
            "least(coalesce(covered, 0) / area_sq_deg, 1) AS covered_share",
        )
    )


def _covered_area(segments: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return ``feature_id`` and the ``covered`` area for each scanline segment that a point's buffer reaches."""
    line_lat = radians("a_lat")
    point_lat = radians("b_lat")
    # Solve the haversine formula for the longitude difference at which the buffer intersects the scanline.
    lon_term = (
        math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2
        - sin((line_lat - point_lat) / 2) ** 2
    )
    half_chord = degrees(
        2 * asin(sqrt(least(lon_term / (cos(line_lat) * cos(point_lat)), lit(1.0))))
    )
    lon_offset = pmod(col("b_lon") - col("a_lon") + 180, lit(360)) - 180

    def to_sample_index(degrees_east: Column) -> Column:
        return degrees_east / col("a_width") * SAMPLES + (SAMPLES - 1) / 2

    sample_range = {
        "low": greatest(ceil(to_sample_index(lon_offset - half_chord)), lit(0)),
        "high": least(
            floor(to_sample_index(lon_offset + half_chord)), lit(SAMPLES - 1)
        ),
    }
    bitmask = expr(
        "if(low > high, 0, shiftleft(2L, int(high)) - shiftleft(1L, int(low)))"
    )
    # Widen the join distance because a segment extends up to half the radius from its centre.
    return (
        join_within_distance(segments, points, 1.5 * radius_m)
        .filter(lon_term > 0)
        .withColumns(sample_range)
        .groupBy("a_feature_id", "a_lon", "a_lat", "a_area")
        .agg(bit_count(bit_or(bitmask)).alias("samples"))
        .selectExpr(
            "a_feature_id AS feature_id", f"a_area * samples / {SAMPLES} AS covered"
        )
    )


def _decompose_into_trapezoids(polygons: DataFrame) -> DataFrame:
    """Split polygons into trapezoids at their vertex latitudes, each with ``south``, two sides and area ``share``."""
    polygon_keys = ("feature_id", "part")
    endpoints = (
        polygon_edges(polygons, *polygon_keys)
        .filter("y1 != y2")
        .selectExpr("*", "explode(array(y1, y2)) AS lat")
    )
    ranked = stash(
        endpoints.withColumn(
            "band", dense_rank().over(Window.partitionBy(*polygon_keys).orderBy("lat"))
        )
    )
    bands = (
        ranked.selectExpr(
            *polygon_keys, "lat", "explode(array(band - 1, band)) AS band"
        )
        .groupBy(*polygon_keys, "band")
        .agg(F.min("lat").alias("south"), expr("max(lat) - min(lat) AS height"))
    )
    band_window = Window.partitionBy(*polygon_keys, "band").orderBy(
        expr("west.lon + west.shift / 2")
    )
    area = expr("height * (east.lon - west.lon + (east.shift - west.shift) / 2)")
    side_sql = "struct(x1 + (south - y1) / (y2 - y1) * (x2 - x1) AS lon, height / (y2 - y1) * (x2 - x1) AS shift)"
    return (
        ranked.groupBy(*polygon_keys, "ring_number", *SEGMENT_COLUMNS)
        .agg(explode(sequence(F.min("band"), F.max("band") - 1)).alias("band"))
        .join(bands.hint("merge"), [*polygon_keys, "band"])
        .selectExpr(*polygon_keys, "band", "south", "height", f"{side_sql} AS west")
        .withColumns(
            {
                "crossing": row_number().over(band_window),
                "east": lead("west").over(band_window),
            }
        )
        .filter((col("crossing") % 2 == 1) & (area > 0))
        .withColumn("share", area / F.sum(area).over(Window.partitionBy(*polygon_keys)))
    )


def _scanline_segments(
    trapezoids: DataFrame, points: DataFrame, radius_deg: float
) -> DataFrame:
    """Return scanline segments near ``points``, at most ``radius_deg`` of arc long: centre, ``width`` and ``area``."""
    num_cols = math.ceil(360 / (RADII_PER_CELL * radius_deg))
    cell_size = f"{360 / num_cols!r}D"

    def explode_cells(low: str, high: str) -> str:
        return f"explode(sequence(floor(({low}) / {cell_size}), floor(({high}) / {cell_size})))"

    def longitude_at(side: str, line: str) -> str:
        return f"{side}.lon + {side}.shift * ({line} + 0.5D) / lines"

    def lines_below(lat: str) -> str:
        return f"ceil(least(greatest(({lat} - south) / height, 0), 1) * lines - 0.5D)"

    lon_radius = f"least({radius_deg!r}D / cos(radians(least(abs(lat) + {radius_deg!r}D, 90))), 180)"
    nearby_cells = (
        points.selectExpr(
            "*",
            f"{explode_cells(f'lat - {radius_deg!r}D', f'lat + {radius_deg!r}D')} AS near_y",
        )
        .selectExpr(
            "near_y",
            f"{explode_cells(f'lon - {lon_radius}', f'lon + {lon_radius}')} AS near_x",
        )
        .distinct()
    )
    min_lines = f"{LINES_PER_RADIUS} * greatest(height, abs(west.shift), abs(east.shift)) / {radius_deg!r}D"
    min_lon = (
        f"least({longitude_at('west', 'first')}, {longitude_at('west', 'stop - 1')})"
    )
    max_lon = (
        f"greatest({longitude_at('east', 'first')}, {longitude_at('east', 'stop - 1')})"
    )
    num_segments = (
        f"greatest(ceil((leaves - enters) * cos(radians(lat)) / {radius_deg!r}D), 1)"
    )
    return (
        trapezoids.selectExpr(
            "*",
            f"ceil(greatest({LINES_PER_POLYGON} * sqrt(share), {min_lines})) AS lines",
        )
        .selectExpr("*", f"{explode_cells('south', 'south + height')} AS y")
        .selectExpr(
            "*",
            f"{lines_below(f'y * {cell_size}')} AS first",
            f"{lines_below(f'(y + 1) * {cell_size}')} AS stop",
        )
        .filter("first < stop")
        .selectExpr("*", f"{explode_cells(min_lon, max_lon)} AS x")
        .join(
            nearby_cells.hint("merge"),
            expr(f"y = near_y AND pmod(x, {num_cols}) = pmod(near_x, {num_cols})"),
            "left_semi",
        )
        .selectExpr("*", "explode(sequence(first, stop - 1)) AS line")
        .selectExpr(
            "feature_id",
            "height / lines AS spacing",
            "south + height * (line + 0.5D) / lines AS lat",
            f"greatest({longitude_at('west', 'line')}, x * {cell_size}) AS enters",
            f"least({longitude_at('east', 'line')}, (x + 1) * {cell_size}) AS leaves",
        )
        .filter("enters < leaves")
        .selectExpr(
            "*",
            f"(leaves - enters) / {num_segments} AS width",
            f"explode(sequence(1, {num_segments})) AS stretch",
        )
        .selectExpr(
            "feature_id",
            "enters + (stretch - 0.5D) * width AS lon",
            "lat",
            "width",
            "width * spacing AS area",
        )
    )
