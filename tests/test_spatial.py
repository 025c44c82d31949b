"""Test spatial operators against brute-force references on edge-case geometries and coordinates."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkshed.functions.days import DAYS
from linkshed.functions.sphere import METRES_PER_DEGREE
from linkshed.operators.spatial import coverage, lines
from linkshed.operators.spatial.zoning import Zoning
from linkshed.plans.spatial import jobs, queries
from linkshed.sources.tables import Tables
from linkshed.toolkit.sizing import TASK_ROWS_SETTING
from tests.support import brute_force, small_town
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_reference_rows,
)
from tests.support.tables import box, read_rows, ring, write_tables


def random_star_ring(rng, lon, lat, radius, num_vertices):
    """Generate a random star-shaped ring that is simple and usually concave."""
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * rng.uniform(0.4, 1) for _ in angles]
    return ring(
        *[
            (lon + r * math.cos(angle), lat + r * math.sin(angle))
            for angle, r in zip(angles, radii)
        ]
    )


def test_point_in_polygon_across_polygon_sizes(spark, tmp_path):
    rng = random.Random(5)
    radii = [0.0002, 0.003, 0.05, 0.9, 7, 80]
    geometries = [
        [[random_star_ring(rng, 0, 0, r, 40), random_star_ring(rng, 0, 0, r / 4, 7)]]
        for r in radii
    ]
    localities = [(n, f"0{n}", None, geom) for n, geom in enumerate(geometries)]
    stops = [
        (f"{r}/{n}", rng.uniform(-r, r), rng.uniform(-r, r))
        for r in radii
        for n in range(150)
    ]
    stops += [(f"corner {n}", *geom[0][0][3]) for n, _, _, geom in localities]
    expected = []
    for stop_id, lon, lat in stops:
        containing_ids = [
            n
            for n, geom in enumerate(geometries)
            if brute_force.strictly_inside(lon, lat, brute_force.polygon_edges(geom))
        ]
        expected += [(stop_id, n, f"0{n}", "not found") for n in containing_ids] or [
            (stop_id, None, None, None)
        ]

    jobs.stops_in_localities(
        spark,
        write_tables(tmp_path, stops=stops, localities=localities),
        str(tmp_path / "out"),
    )
    assert_same_rows(Tables(spark, tmp_path / "out")["stop_localities"], expected)


def test_point_in_polygon_with_many_vertices(spark, tmp_path):
    rng = random.Random(14)
    angles = np.linspace(0, 2 * math.pi, 40_000, endpoint=False)
    radii = 1 + 0.2 * np.sin(9 * angles) + 0.01 * np.sin(700 * angles)
    coastline = [
        [
            ring(*zip(radii * np.cos(angles), radii * np.sin(angles))),
            random_star_ring(rng, 0, 0, 0.5, 9),
        ]
    ]
    points = [
        (rng.uniform(-1.3, 1.3), rng.uniform(-1.3, 1.3)) for _ in range(500)
    ] + coastline[0][0][::4000]
    is_inside = brute_force.strictly_inside(
        *np.array(points).T, brute_force.polygon_edges(coastline)
    )

    stops = [(str(n), *point) for n, point in enumerate(points)]
    result = jobs.stops_in_localities(
        spark,
        write_tables(tmp_path, stops=stops, localities=[(1, "c", "Coast", coastline)]),
    )
    assert_same_rows(
        result.selectExpr("int(stop_id)", "loc_code IS NOT NULL"),
        enumerate(is_inside.tolist()),
    )


def test_walk_transfers_include_all_pairs_of_dense_stops(spark, tmp_path):
    stops = [(f"s{n:03d}", 10 + n % 7 * 0.001, 50.0) for n in range(400)]
    input_dir = write_tables(tmp_path, stops=stops)
    assert_matches_definition(
        queries.walk_transfers(spark, input_dir), "walk_transfers", input_dir
    )


def test_walk_transfers_cross_antimeridian_and_pole(spark, tmp_path):
    rng = random.Random(6)
    points = [
        (rng.choice([-1, 1]) * rng.uniform(179.995, 180), rng.uniform(-0.004, 0.004))
        for _ in range(40)
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.995, 90)) for _ in range(40)]
    stops = [(f"{n:03d}", *point) for n, point in enumerate(points)]
    expected = {
        (a[0], b[0])
        for a, b in combinations(stops, 2)
        if brute_force.haversine_metres(*a[1:], *b[1:]) <= 400
    }
    assert_same_rows(
        queries.walk_transfers(spark, write_tables(tmp_path, stops=stops)).drop(
            "distance_m"
        ),
        expected,
    )


def test_scattered_stops_are_clustered_transitively(spark, tmp_path):
    rng = random.Random(7)
    stops = [
        (f"s{n}", 10 + rng.uniform(0, 0.03), rng.uniform(0, 0.03)) for n in range(550)
    ]
    input_dir = write_tables(tmp_path, stops=stops)
    assert_matches_definition(
        queries.stop_clusters(spark, input_dir), "stop_clusters", input_dir
    )


def test_dense_stops_are_clustered_without_enumerating_pairs(spark, tmp_path):
    rng = random.Random(8)
    stops = [
        (f"{prefix}{n:05d}", lon + rng.uniform(0, 2e-4), 1 + rng.uniform(0, 2e-4))
        for prefix, lon in (("a", 10), ("b", 10.002))
        for n in range(40_000)
    ]
    clusters_df = (
        queries.stop_clusters(spark, write_tables(tmp_path, stops=stops))
        .drop("stop_id")
        .distinct()
    )
    assert_same_rows(clusters_df, [("a00000", 40_000), ("b00000", 40_000)])


@pytest.mark.parametrize("metres, clusters", [(149.9, 1), (150.1, 2)])
def test_diagonal_lines_of_stops_merge_only_within_distance_threshold(
    spark, tmp_path, metres, clusters
):
    offset = metres / math.sqrt(2) / METRES_PER_DEGREE
    points = [(10 + 3e-8 * n, 0.001 + 3e-8 * n) for n in range(10_000)]
    stops = [
        (f"{side}{n}", x + side * offset, y - side * offset)
        for side in (0, 1)
        for n, (x, y) in enumerate(points)
    ]
    result = queries.stop_clusters(spark, write_tables(tmp_path, stops=stops))
    assert result.select("cluster_id").distinct().count() == clusters


def test_duplicate_stop_is_still_assigned_to_its_zone(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, **small_town.TABLES | {"stops": [("a1", 0.25, 0.5)] * 2}
        ),
    )
    assert_same_rows(
        Zoning.of(tables["stops"], tables["localities"]).stops, [("a1", [(1, 1)])]
    )


def test_vehicle_kilometres_match_exact_clipping(either_session, messy_dir):
    runs_by_shape = Counter()
    for trip in get_reference_rows("active_trips", messy_dir):
        runs_by_shape[trip["shape_id"]] += sum(trip[day] for day in DAYS)
    segments = [
        (
            runs_by_shape[shape["shape_id"]]
            * float(brute_force.haversine_metres(*start, *end))
            / 1000,
            (*start, *end),
        )
        for shape in get_reference_rows("shape_lines", messy_dir)
        for start, end in zip(shape["line"], shape["line"][1:])
    ]
    expected = [
        (
            feature_id,
            code,
            sum(
                km * brute_force.fraction_inside(endpoints, geom)
                for km, endpoints in segments
            ),
        )
        for feature_id, code, _, geom, _ in map(
            dict.values, read_rows(messy_dir, "localities")
        )
    ]
    assert_same_rows(
        queries.service_km_by_locality(either_session, messy_dir), expected
    )


def clipped_kilometres(session, input_dir, geometries, segments):
    """Return the length of ``segments`` inside each geometry, treating every segment as one kilometre long."""
    tables = Tables(
        session,
        write_tables(
            input_dir,
            localities=[(n, "A", "A", geom) for n, geom in enumerate(geometries)],
        ),
    )
    rows = [(*map(float, endpoints), 1.0) for endpoints in segments]
    segments_df = session.createDataFrame(
        rows, "x1 double, y1 double, x2 double, y2 double, vehicle_km double"
    )
    return lines.service_km_by_locality(segments_df, tables["localities"]).drop(
        "loc_code"
    )


def test_clipping_is_exact_on_boundaries_grid_lines_and_vertices(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set(TASK_ROWS_SETTING, "300")
    geometries = [
        [[box(-0.25, -0.25, 0.25, 0.25), box(-0.125, 0, 0, 0.125)]],
        [[box(0, 0, 0.125, 0.125)[::-1]], [box(0.125, 0, 0.25, 0.0625)]],
        [[ring((0, -0.25), (0.25, 0), (0, 0.25), (0, 0), (-0.25, 0))]],
        [[random_star_ring(rng, 0.01, 0.02, 0.05, 30)]],
        [[random_star_ring(rng, 1, 1, 3, 9)]],
        [[ring((0, 0), (0.125, 0), (0.25, 0))]],
        None,
    ]
    points = [(x / 8, y / 8) for x in (-2, 0, 1, 2) for y in (-2, 0, 1)] + [
        (0.0625, 0.0625),
        (-7, 9),
        (30, 30),
    ]
    segments = [(*start, *end) for start, end in combinations(points, 2)]
    expected = [
        sum(brute_force.fraction_inside(endpoints, geom) for endpoints in segments)
        for geom in geometries
    ]
    assert_same_rows(
        clipped_kilometres(session, tmp_path, geometries, segments), enumerate(expected)
    )


def test_short_segment_on_long_diagonal_boundary_is_in_neither_polygon(spark, tmp_path):
    shared_edge = [(153.1, -27.7), (153.4, -27.1)]
    geometries = [
        [[ring(*shared_edge, vertex)]] for vertex in [(153.1, -27.1), (153.4, -27.7)]
    ]
    result = clipped_kilometres(
        spark, tmp_path, geometries, [(153.2, -27.5, 153.2001, -27.4998)]
    )
    assert sorted(result.collect()) == [(0, 0.0), (1, 0.0)]


def sampled_coverage(geom, points):
    edges = brute_force.polygon_edges(geom)
    vertices = np.array(edges)[:, :2]
    lon, lat = (
        np.random.default_rng(9)
        .uniform(vertices.min(axis=0), vertices.max(axis=0), (200_000, 2))
        .T
    )
    inside = np.flatnonzero(brute_force.strictly_inside(lon, lat, edges))[:20_000]
    return np.any(
        [
            brute_force.haversine_metres(lon[inside], lat[inside], *point) <= 400
            for point in points
        ],
        axis=0,
    ).mean()


def test_walk_coverage_matches_random_sampling(spark, messy_dir):
    served_stop_ids = {
        call["stop_id"] for call in get_reference_rows("weekly_timetable", messy_dir)
    }
    stops = get_reference_rows("located_stops", messy_dir)
    points = [
        (stop["lon"], stop["lat"])
        for stop in stops
        if stop["stop_id"] in served_stop_ids
    ]
    features = [row for row in read_rows(messy_dir, "localities") if row["geom"]]
    expected = {
        row["feature_id"]: sampled_coverage(row["geom"], points) for row in features
    }
    shares = {
        row.feature_id: row.covered_share
        for row in queries.walk_coverage(spark, messy_dir).collect()
    }
    assert shares == pytest.approx(expected, abs=0.02)


def test_walk_coverage_of_thin_tiny_out_of_range_and_degenerate_polygons(
    spark, tmp_path
):
    points = [(20.0, 60.0), (20.012, 60.0), (20.006, 59.999)]
    geometries = {
        1: [[box(20, 60, 20.02, 60.01), box(20.0002, 60.0001, 20.0198, 60.0099)]],
        2: [[ring((20, 60), (20.0004, 60), (20.02, 60.01), (20.0196, 60.01))]],
        3: [[box(20.001, 60.001, 20.00101, 60.00101)]],
        4: [[box(20, 60.0037, 20.02, 60.01)]],
    }
    degenerate = (5, "flat", None, [[ring((20, 60), (21, 60), (22, 60))]])
    input_dir = write_tables(
        tmp_path,
        localities=[(n, str(n), None, geom) for n, geom in geometries.items()]
        + [degenerate],
    )
    points_df = spark.createDataFrame(points, ["lon", "lat"])
    result = coverage.walk_coverage(
        points_df, Tables(spark, input_dir)["localities"], 400.0
    )
    shares = {row.feature_id: row.covered_share for row in result.collect()}
    assert shares == pytest.approx(
        {n: sampled_coverage(geom, points) for n, geom in geometries.items()}, abs=0.03
    )
    assert shares[4] == 0


def test_walk_coverage_of_thin_l_shape_and_large_sparsely_served_polygon(
    spark, tmp_path
):
    l_shape = ring(
        (20, 1),
        (20.1, 1),
        (20.1, 1.00001),
        (20.00001, 1.00001),
        (20.00001, 1.1),
        (20, 1.1),
    )
    input_dir = write_tables(
        tmp_path,
        localities=[
            (1, "L", None, [[l_shape]]),
            (2, "D", None, [[box(30, -20, 70, 20)]]),
        ],
    )
    points_df = spark.createDataFrame(
        [(20 + 0.005 * n, 1.0) for n in range(21)] + [(50.0, 0.0)], ["lon", "lat"]
    )
    shares = dict(
        coverage.walk_coverage(points_df, Tables(spark, input_dir)["localities"], 400.0)
        .drop("feature_id")
        .take(2)
    )
    assert shares["L"] == pytest.approx(0.518, abs=0.005)
    assert shares["D"] == pytest.approx(
        math.pi * (400 / METRES_PER_DEGREE) ** 2 / 1600, rel=0.05
    )


def test_simplified_rings_stay_within_tolerance_and_douglas_peucker_vertex_count(
    spark, sample_dir, tmp_path
):
    rng = random.Random(10)
    originals = [row["geom"] for row in read_rows(sample_dir, "localities")]
    originals += [
        [[random_star_ring(rng, 5, 5, 1e-5, 9)]],
        [[ring((0, 0), (1, 0), (0, 1))]],
        [[ring(*[(1, 1)] * 6)]],
        None,
    ]
    input_dir = write_tables(
        tmp_path, localities=[(n, None, None, geom) for n, geom in enumerate(originals)]
    )
    rows = queries.simplified_boundaries(spark, input_dir).collect()

    assert {row.feature_id for row in rows} == {
        n for n, geom in enumerate(originals) if geom
    }
    for row in rows:
        assert list(map(len, row.geom)) == list(map(len, originals[row.feature_id]))
        rings_before, rings_after = (
            sum(geom, []) for geom in (originals[row.feature_id], row.geom)
        )
        assert (row.vertices_before, row.vertices_after) == (
            sum(map(len, rings_before)),
            sum(map(len, rings_after)),
        )
        for original, simplified in zip(rings_before, rings_after):
            remaining = iter(original)
            assert (
                all(vertex in remaining for vertex in simplified)
                and simplified[0] == simplified[-1] == original[0]
            )
            assert (
                4
                <= len(simplified)
                <= max(len(brute_force.douglas_peucker(original, 1e-4)), 5)
            )
            for vertex in original:
                assert (
                    min(
                        brute_force.distance_to_segment(vertex, *edge)
                        for edge in zip(simplified, simplified[1:])
                    )
                    <= 1e-4
                )
