"""Test the weekly release with boundaries in their published format and custom mode names."""

from datetime import date

import pytest

from linkshed.functions.days import service_week
from linkshed.plans.connections.queries import od_by_mode
from linkshed.plans.hub import queries
from linkshed.plans.hub.release import publish_release, weekly_access_release
from linkshed.sources.schemas import MissingColumnsError
from tests.support import small_town
from tests.support.archives import make_shapefile, orient_rings, make_zip
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

TIMETABLE_TABLES = {
    name: rows for name, rows in small_town.TABLES.items() if name != "localities"
}
CUSTOM_MODE_OPTIONS = {
    "mode_names": {2: "Metro", 3: "Coach", 4: "Coach"},
    "compared": ("Coach", "Metro"),
}


@pytest.fixture
def suburbs(spark, tmp_path):
    """Write boundaries with upper- and mixed-case column names and no feature ID, and return their path."""
    rows = [feature[1:] for feature in small_town.TABLES["localities"]]
    spark.createDataFrame(rows, ["LOC_CODE", "Locality", "GEOM"]).repartition(
        2
    ).write.parquet(f"{tmp_path}/suburbs")
    return f"{tmp_path}/suburbs"


def test_release_applies_mode_mapping_and_preserves_output_on_invalid_boundaries(
    spark, tmp_path, suburbs
):
    feed_dir = write_tables(tmp_path / "feed", **TIMETABLE_TABLES)
    output_dir = tmp_path / "out"
    expected = [
        ("Alder", "Coach + Metro", 2, 1, 50.0, 12.0, "Fast + Frequent", 10.0),
        ("Birch", "Coach + Metro", 3, 0, 100.0, 10.0, "Fast + Frequent", -2.0),
        ("Cedar", "Coach Only", 1, 0, 100.0, 40.0, "Slow + Infrequent", None),
    ]
    scores_df = weekly_access_release(
        spark,
        feed_dir,
        str(output_dir),
        boundaries=suburbs,
        hub="Hub",
        **CUSTOM_MODE_OPTIONS,
    )
    assert_same_rows(scores_df, expected)
    assert [
        len(list(output_dir.glob(f"{subdir}/*"))) for subdir in ("tables", "layers")
    ] == [18, 5]
    assert not any(
        spark.read.parquet(str(table_dir)).isEmpty()
        for table_dir in output_dir.glob("tables/*")
    )

    files = make_shapefile(
        [
            (code, name, orient_rings(geom))
            for _, code, name, geom in small_town.TABLES["localities"]
        ]
    )
    files["areas.dbf"] = files["areas.dbf"].replace(b"LOC_CODE", b"SAL_CODE")
    (tmp_path / "other.zip").write_bytes(make_zip(files))
    paths_before = sorted(output_dir.rglob("*"))
    with pytest.raises(MissingColumnsError, match="loc_code"):
        weekly_access_release(
            spark, feed_dir, str(output_dir), boundaries=f"{tmp_path}/other.zip"
        )
    assert sorted(output_dir.rglob("*")) == paths_before


def test_release_defaults_to_upcoming_week_and_warns_on_no_service(
    spark, tmp_path, suburbs, caplog
):
    feed_dir = write_tables(tmp_path / "feed", **TIMETABLE_TABLES | {"calendar": []})
    assert publish_release(
        spark,
        feed_dir,
        suburbs,
        "Hub",
        output_dir=f"{tmp_path}/out",
        **CUSTOM_MODE_OPTIONS,
    ).isEmpty()
    assert f"no service in the week {service_week(date.today())[0]}" in caplog.text


def test_individual_queries_accept_custom_boundaries_and_modes(
    spark, tmp_path, suburbs
):
    feed_dir = write_tables(
        tmp_path / "feed",
        published_links=small_town.EXPECTED_SUMMARY,
        **TIMETABLE_TABLES,
    )
    assert (
        od_by_mode(spark, feed_dir, boundaries=suburbs)
        .filter("from_loc_code != to_loc_code")
        .count()
        == 8
    )
    gaps_df = queries.shared_mode_gap(
        spark, feed_dir, "Hub", **CUSTOM_MODE_OPTIONS
    ).select("locality", "bus_minus_rail")
    assert_same_rows(gaps_df, [("Alder", 10.0), ("Birch", -2.0)])
    centres_df = queries.map_centres(
        spark, feed_dir, "Hub", boundaries=suburbs, **CUSTOM_MODE_OPTIONS
    )
    assert [row.point_count for row in centres_df.collect()] == [2, 2, 2]
