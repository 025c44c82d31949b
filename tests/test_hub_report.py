"""Test hub analyses against hand-calculated results and verify their published tables and map layers."""

import json

import pytest

from linkshed.plans.hub import jobs, queries
from linkshed.plans.spatial.jobs import geojson_features
from tests.support import small_town
from tests.support.archives import make_gtfs_csv
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_reference_rows,
)
from tests.support.tables import make_link, read_rows, write_tables

EXPECTED_ROWS_BY_QUERY = {
    queries.direct_connections: [
        ("A", "Alder", 2),
        ("B", "Birch", 2),
        ("C", "Cedar", 1),
    ],
    queries.combo_weekend_change: [
        ("Bus + Rail", 2, 1, 50.0),
        ("Ferry Only", 1, None, None),
    ],
    queries.mode_weekend_change: [
        ("Bus", 2, 1, 50.0),
        ("Rail", 2, None, None),
        ("Ferry", 1, None, None),
    ],
    queries.travel_time_ecdf: [
        ("Bus", 10, 1, 0.5),
        ("Bus", 22, 1, 1.0),
        ("Rail", 12, 2, 1.0),
        ("Ferry", 40, 1, 1.0),
    ],
    queries.shared_mode_cumulative: [
        ("Birch", "B", -2.0, 1, 50.0),
        ("Alder", "A", 10.0, 2, 100.0),
    ],
    queries.reachability_share: [(2, 3, 2 / 3)],
    queries.accessibility_quadrants: [
        ("Alder", "A", 2, 12.0, 12.0, 2.0, "Fast + Frequent", 0),
        ("Birch", "B", 3, 10.0, 12.0, 2.0, "Fast + Frequent", 0),
        ("Cedar", "C", 1, 40.0, 12.0, 2.0, "Slow + Infrequent", 1),
    ],
}


@pytest.fixture
def town(tmp_path):
    return write_tables(
        tmp_path / "town",
        published_links=small_town.EXPECTED_SUMMARY,
        **small_town.TABLES,
    )


def read_geojson_features(layer_dir):
    return [
        json.loads(line)
        for part_file in layer_dir.glob("*.txt")
        for line in part_file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    "query", EXPECTED_ROWS_BY_QUERY, ids=lambda query: query.__name__
)
def test_small_town_analyses_return_expected_rows(spark, town, query):
    assert_same_rows(query(spark, town, hub="Hub"), EXPECTED_ROWS_BY_QUERY[query])


def test_reachable_split_accepts_custom_time_budget_and_modes(spark, town):
    split_df = queries.reachable_split(
        spark, town, hub="Hub", minutes=40, modes=["Ferry"]
    )
    assert_same_rows(split_df, [("Ferry", "Cedar", "C", 0, 40, True)])


def test_report_from_csv_summary_writes_all_tables_and_layers(
    spark, messy_dir, tmp_path
):
    summary_path = tmp_path / "summary.csv"
    summary_path.write_bytes(
        make_gtfs_csv(
            "published_links",
            [row.values() for row in read_rows(messy_dir, "published_links")],
        )
    )
    output_counts = jobs.hub_access_report(
        spark, messy_dir, str(tmp_path), summary=str(summary_path)
    ).collect()
    codes = [feature["loc_code"] for feature in read_rows(messy_dir, "localities")]

    assert len(output_counts) == 18
    for name, row_count, feature_count in output_counts:
        assert_matches_definition(
            spark.read.parquet(str(tmp_path / f"tables/analysis={name}")),
            name,
            messy_dir,
        )
        reference_rows = get_reference_rows(name, messy_dir)
        assert row_count == len(reference_rows) > 0
        if name in jobs.MAP_ANALYSES:
            expected = sum(
                max(codes.count(row["locality_code"]), 1) for row in reference_rows
            )
            assert (
                feature_count
                == len(read_geojson_features(tmp_path / f"layers/analysis={name}"))
                == expected
            )
        else:
            assert feature_count is None
    assert [
        feature["properties"]["feature_id"]
        for feature in read_geojson_features(tmp_path / "hub_outline")
    ] == [10]

    rerun_counts = jobs.hub_access_report(
        spark, messy_dir, str(tmp_path), hub="Unknown"
    ).collect()
    assert len(rerun_counts) == 18
    assert {row.analysis for row in rerun_counts if row.row_count} == {
        "connections_by_mode",
        "reachability_share",
    }
    assert {row.feature_count for row in rerun_counts} == {0, None}


def test_geojson_preserves_exact_geometry_and_explicit_nulls(
    spark, messy_dir, tmp_path
):
    localities = read_rows(messy_dir, "localities")
    expected = {}
    for row in get_reference_rows("direct_connections", messy_dir):
        matches = [
            feature
            for feature in localities
            if feature["loc_code"] == row["locality_code"]
        ]
        for feature in matches or [{"feature_id": None, "geom": None}]:
            geometry = feature["geom"] and {
                "type": "MultiPolygon",
                "coordinates": feature["geom"],
            }
            key = (
                row["locality_code"],
                row["locality"],
                feature["feature_id"],
                row["number_of_routes"],
            )
            expected[key] = {"type": "Feature", "properties": row, "geometry": geometry}

    rows = jobs.connections_geojson(spark, messy_dir, str(tmp_path)).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: json.loads(row.feature) for row in rows} == expected
    assert any(feature["geometry"] is None for feature in expected.values())
    assert sorted(
        read_geojson_features(tmp_path / "direct_connections"), key=repr
    ) == sorted(expected.values(), key=repr)


def test_base_map_exports_all_boundaries_exactly(spark, messy_dir):
    features = [
        json.loads(row.feature) for row in geojson_features(spark, messy_dir).collect()
    ]
    exported = [
        (
            *feature["properties"].values(),
            (feature["geometry"] or {}).get("coordinates"),
        )
        for feature in features
    ]
    assert_same_rows(
        exported,
        [row.values() for row in get_reference_rows("normalize_boundaries", messy_dir)],
    )


def test_ranked_connections_are_sorted_by_rank_then_locality(spark, tmp_path):
    modes_by_origin = {"c": [3], "b": [2, 3], "z": [0, 2, 3], "a": [2, 3]}
    links = [
        make_link(origin, "Hub", route_type=mode)
        for origin, modes in modes_by_origin.items()
        for mode in modes
    ]
    ranked = queries.ranked_connections(
        spark, write_tables(tmp_path, published_links=links), "Hub"
    ).collect()
    assert [(row.locality, row.route_rank) for row in ranked] == [
        ("z", 1),
        ("a", 2),
        ("b", 2),
        ("c", 4),
    ]
