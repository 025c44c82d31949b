"""Tests for zipped shapefile ingestion and reprojection. The corrupt archives are synthetic test data."""

import math

import numpy as np
import pytest

from linkshed.functions.projections import FLATTENING, SEMI_MAJOR_AXIS_M, to_lon_lat
from linkshed.plans.ingest.jobs import boundary_ingest
from linkshed.plans.ingest.queries import boundary_scan, reproject_boundaries
from linkshed.sources.tables import read_table
from tests.support.archives import make_shapefile, orient_rings, make_zip
from tests.support.compare import assert_same_rows
from tests.support.tables import box, write_tables


def to_web_mercator(lon, lat):
    return [
        SEMI_MAJOR_AXIS_M * math.radians(lon),
        SEMI_MAJOR_AXIS_M * math.log(math.tan(math.radians(45 + lat / 2))),
    ]


def to_utm(lon, lat, zone):
    """Project to UTM using Snyder's series, which is derived independently of the inverse under test."""
    e2 = FLATTENING * (2 - FLATTENING)
    phi = math.radians(lat)
    radius = SEMI_MAJOR_AXIS_M / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    a = math.radians(lon - (6 * zone - 183)) * math.cos(phi)
    midpoints = (np.arange(100_000) + 0.5) * phi / 100_000
    meridian_arc = (
        SEMI_MAJOR_AXIS_M
        * (1 - e2)
        * phi
        * float(np.mean((1 - e2 * np.sin(midpoints) ** 2) ** -1.5))
    )
    easting = radius * (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * e2 / (1 - e2)) * a**5 / 120
    )
    northing_series = (
        a**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
        + (61 - 58 * t + t * t) * a**6 / 720
    )
    return [
        500_000 + 0.9996 * easting,
        0.9996 * (meridian_arc + radius * math.tan(phi) * northing_series)
        + (1e7 if lat < 0 else 0),
    ]


@pytest.mark.parametrize(
    "crs, position, projected",
    [
        ("WGS 84", (153.0, -27.5), [153.0, -27.5]),
        (
            "WGS_1984_Web_Mercator_Auxiliary_Sphere",
            (-140.5, 61.2),
            to_web_mercator(-140.5, 61.2),
        ),
        ("WGS_1984_UTM_Zone_7S", (-140.3, -32.1), to_utm(-140.3, -32.1, 7)),
        ("WGS 84 / UTM zone 33N", (12.4, 55.7), to_utm(12.4, 55.7, 33)),
    ],
)
def test_projection_round_trips_within_one_millimetre(spark, crs, position, projected):
    df = spark.createDataFrame([([[[projected]]], crs)], ["geom", "crs"])
    assert df.select(to_lon_lat("geom", "crs")).first()[0][0][0][0] == pytest.approx(
        position, abs=1e-8
    )


def test_ingest_assembles_rings_decodes_text_and_quarantines_invalid_archives(
    spark, tmp_path
):
    outer_shell, outer_hole, inner_shell, inner_hole = orient_rings(
        [[box(0, 0, 9, 9), box(1, 1, 8, 8)], [box(2, 2, 7, 7), box(3, 3, 4, 4)]]
    )
    records = [
        ("007", "Élan", [inner_hole, outer_shell, outer_hole, inner_shell]),
        (None, None, []),
        ("7", "Backwards", [outer_shell[::-1]]),
    ]
    valid_files = make_shapefile(records)
    archives = [
        make_zip(
            make_shapefile(records, stem="order/data/Areas") | {"about.txt": "sheet 1"}
        ),
        make_zip(make_shapefile(records, encoding=None)),
        None,
        make_zip(valid_files)[:-9],
        make_zip(
            {
                name: content
                for name, content in valid_files.items()
                if not name.endswith(".prj")
            }
        ),
        make_zip(make_shapefile(records, crs="WGS_1984_UTM_Zone_61S")),
        make_zip(valid_files | {"areas.shp": valid_files["areas.shp"][:-16]}),
    ]
    input_dir = write_tables(
        tmp_path / "in", boundary_archives=list(enumerate(archives))
    )
    boundary_ingest(spark, input_dir, str(tmp_path))
    summary_df = boundary_ingest(spark, input_dir, str(tmp_path))

    expected = [
        (1, "007", "Élan", 2, 2, 20, 0.0, 0.0, 9.0, 9.0),
        (2, None, "not found", 0, 0, 0, None, None, None, None),
        (3, "7", "Backwards", 1, 0, 5, 0.0, 0.0, 9.0, 9.0),
    ]
    assert_same_rows(
        summary_df, [(archive_id, *row) for archive_id in (0, 1) for row in expected]
    )
    stored_df = read_table(spark, str(tmp_path / "boundaries"), "localities").filter(
        "record_number = 1"
    )
    assert [row.geom for row in stored_df.collect()] == [
        [[outer_shell, outer_hole], [inner_shell, inner_hole]]
    ] * 2
    reasons_df = spark.read.parquet(str(tmp_path / "quarantine")).selectExpr(
        "archive_id", "split(reason, ':')[0]"
    )
    expected_reasons = ["not a readable ZIP"] * 2 + [
        "no .prj file",
        "unsupported coordinate system",
        "malformed shapefile",
    ]
    assert_same_rows(reasons_df, enumerate(expected_reasons, 2))


def test_unzipped_shapefile_with_unsupported_crs_raises(spark, tmp_path):
    for name, content in make_shapefile(
        [("1", "One", orient_rings([[box(0, 0, 1, 1)]]))], crs="Local_Grid"
    ).items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError, match="Local_Grid"):
        read_table(spark, str(tmp_path), "localities")


@pytest.mark.parametrize(
    "crs", ["GDA2020_MGA_Zone_56", "GDA94 / MGA zone 56", "GCS_GDA_1994"]
)
def test_wgs84_aligned_datums_are_read_directly_and_ingested_when_enabled(
    spark, tmp_path, crs
):
    outline = orient_rings([[box(153, -27.5, 153.1, -27.4)]])[0]
    source_ring = (
        outline
        if crs.startswith("GCS")
        else [to_utm(*vertex, 56) for vertex in outline]
    )
    archive = make_zip(make_shapefile([("1", "One", [source_ring])], crs=crs))
    (tmp_path / "areas.zip").write_bytes(archive)
    (feature,) = read_table(spark, str(tmp_path / "areas.zip"), "localities").collect()
    assert np.array(feature.geom) == pytest.approx(np.array([[outline]]), abs=1e-8)

    input_dir = write_tables(tmp_path / "in", boundary_archives=[(1, archive)])
    assert [
        boundary_ingest(spark, input_dir, aligned_datums=enabled).count()
        for enabled in (False, True)
    ] == [0, 1]


def test_scan_preserves_raw_records_and_reprojection_skips_unknown_crs(spark, tmp_path):
    outline = orient_rings([[box(10, 50, 11, 51)]])[0]
    source_ring = [to_web_mercator(*vertex) for vertex in outline]
    crs_by_archive = {1: "WGS_1984_Web_Mercator_Auxiliary_Sphere", 2: "Local_Grid"}
    archives = [
        (archive_id, make_zip(make_shapefile([("07", None, [source_ring])], crs=crs)))
        for archive_id, crs in crs_by_archive.items()
    ]
    input_dir = write_tables(tmp_path, boundary_archives=[*archives, (3, b"cut short")])

    expected = [
        (*source, 1, "07", "", [[source_ring]], None, "{}")
        for source in crs_by_archive.items()
    ]
    assert_same_rows(boundary_scan(spark, input_dir), expected)
    (reprojected,) = reproject_boundaries(spark, input_dir).collect()
    assert reprojected[:4] == (1, 1, "07", "not found")
    assert np.array(reprojected.geom) == pytest.approx(np.array([[outline]]), abs=1e-9)


@pytest.mark.parametrize("ids", [(3, -1, 20), (2**40, -(2**62), 5)])
def test_ingest_orders_feature_ids_by_archive_and_record_and_preserves_council(
    spark, tmp_path, ids
):
    files = make_shapefile(
        [(code, "Shire", orient_rings([[box(0, 0, 1, 1)]])) for code in "ab"]
    )
    files["areas.dbf"] = files["areas.dbf"].replace(b"Locality", b"COUNCIL\0")
    input_dir = write_tables(
        tmp_path / "in",
        boundary_archives=[(archive_id, make_zip(files)) for archive_id in ids],
    )
    runs = []
    for partitions in ("1", "5"):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        boundary_ingest(session, input_dir, str(tmp_path / partitions))
        runs.append(
            spark.read.parquet(str(tmp_path / partitions / "boundaries"))
            .orderBy("feature_id")
            .collect()
        )
    assert runs[0] == runs[1] and {row.council for row in runs[0]} == {"Shire"}
    assert [(row.archive_id, row.record_number) for row in runs[0]] == [
        (n, r) for n in sorted(ids) for r in (1, 2)
    ]
