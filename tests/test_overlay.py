"""Test polygon intersection areas against a reference implementation based on triangle clipping."""

import random

import numpy as np
import pytest

from linkshed.plans.spatial.jobs import boundary_crosswalk
from tests.support.archives import make_shapefile, signed_area, orient_rings, make_zip
from tests.support.compare import assert_same_rows
from tests.support.tables import box, write_tables
from tests.test_spatial import random_star_ring


def fan_triangulate(geom):
    """Fan-triangulate each ring, yielding the sign of each triangle's area contribution and its anticlockwise vertices."""
    for ring in orient_rings(geom):
        for vertices in zip([ring[0]] * len(ring), ring[1:], ring[2:-1]):
            if area := signed_area([*vertices, vertices[0]]):
                yield -np.sign(area), list(vertices if area > 0 else vertices[::-1])


def clipped_area(points, triangle):
    for (x1, y1), (x2, y2) in zip(triangle, triangle[1:] + triangle[:1]):
        point_sides, points = [
            (p, (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1)) for p in points
        ], []
        for (p, p_side), (q, q_side) in zip(
            point_sides, point_sides[1:] + point_sides[:1]
        ):
            points += [p] * (p_side >= 0)
            if p_side * q_side < 0:
                points.append(
                    [a + (b - a) * p_side / (p_side - q_side) for a, b in zip(p, q)]
                )
    return signed_area(points + points[:1])


def intersection_area(geom_a, geom_b):
    triangles_b = list(fan_triangulate(geom_b))
    return sum(
        sign_a * sign_b * clipped_area(a, b)
        for sign_a, a in fan_triangulate(geom_a)
        for sign_b, b in triangles_b
    )


def build_crosswalk(spark, data_dir, features, zones):
    write_tables(
        data_dir / "a",
        localities=[(i, f"00{i}", None, geom) for i, geom in enumerate(features)],
    )
    records = [(f"0{i}", None, orient_rings(geom)) for i, geom in enumerate(zones)]
    write_tables(
        data_dir / "b",
        boundary_archives=[(5, make_zip(make_shapefile(records))), (6, None)],
    )
    paths = {
        "boundaries": f"{data_dir}/a/localities.parquet",
        "zones": f"{data_dir}/b/boundary_archives.parquet",
    }
    return boundary_crosswalk(spark, str(data_dir), **paths)


def test_crosswalk_handles_holes_identical_geometries_and_shared_borders(
    spark, tmp_path
):
    geom_with_hole = [[box(0, 0, 4, 4), box(1, 1, 3, 3)]]
    zones = [
        [[box(0, 0, 2, 4)]],
        [[box(1, 1, 3, 3)]],
        [[box(4, 0, 5, 4)]],
        geom_with_hole,
        None,
    ]
    expected = [(0, 5, 1, "000", "00", 0.5, 0.75), (0, 5, 4, "000", "03", 1.0, 1.0)]
    assert_same_rows(
        build_crosswalk(spark, tmp_path, [geom_with_hole, None], zones), expected
    )


def test_crosswalk_handles_concave_polygons_at_different_scales(spark, tmp_path):
    rng = random.Random(3)

    def make_multipolygon(radius):
        x = rng.uniform(-radius, radius)
        y = rng.uniform(-radius, radius)
        rings = [
            random_star_ring(rng, x, y, radius, 50)[:: rng.choice([1, -1])],
            random_star_ring(rng, x, y, radius / 4, 6),
        ]
        return [rings, [random_star_ring(rng, x + 2 * radius, y, radius / 2, 5)]]

    features, zones = (
        [make_multipolygon(radius) for radius in (0.01, 0.02, 0.3, 0.3, 0.4, 9)]
        for _ in range(2)
    )
    area_shares = {
        (row[0], row[2] - 1): row[5:]
        for row in build_crosswalk(spark, tmp_path, features, zones).collect()
    }
    assert len(area_shares) > 10
    for i, feature in enumerate(features):
        for j, zone in enumerate(zones):
            areas = np.array(
                [-sum(map(signed_area, orient_rings(geom))) for geom in (feature, zone)]
            )
            assert area_shares.get((i, j), (0, 0)) == pytest.approx(
                intersection_area(feature, zone) / areas, abs=1e-6
            )
