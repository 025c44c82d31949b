"""Tests for zipped GTFS feed ingestion. All corrupt archives and malformed fields are synthetic."""

import zipfile
from datetime import date, datetime

import pytest

from linkshed.plans.connections.jobs import transit_summary
from linkshed.plans.ingest import jobs, queries
from linkshed.sources import feed_archives
from linkshed.toolkit import workspace
from tests.support import small_town
from tests.support.archives import (
    make_feed_files,
    make_shapefile,
    orient_rings,
    make_zip,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

STOPS_CSV = (
    "\N{BYTE ORDER MARK}stop_lon,stop_name,stop_id,shelter,stop_lat\r\n"
    ' 1.5 ,"Quay ""A"", bay 2\r\nupper",007,yes,"-32,01"\r\n'
    "\r\n"
    'n/a,"",NA,,2\r\n'
    "3, Élan ,7\r\n"
)
EDGE_CASE_FEED = make_feed_files(
    {"stop_times": [("t", "007", "x", "25:00:00", "TBA")] * 2}
) | {
    "stops.txt": STOPS_CSV,
    "calendar_dates.txt": "date,service_id,exception_type\n20260112,s,1\n20261340,s,2\n",
    "agency.txt": "agency_name,agency_id\nLines,01\n",
    "blank.txt": "",
    "docs/notes.txt": "not a table",
    "logo.png": "",
}


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


@pytest.fixture
def downloads(tmp_path):
    valid_zip = make_zip(EDGE_CASE_FEED)
    contents = [
        valid_zip,
        None,
        valid_zip[:-30],
        valid_zip[:45] + bytes(8) + valid_zip[53:],
        b"<html>Service unavailable</html>",
        make_zip({name.capitalize(): text for name, text in EDGE_CASE_FEED.items()}),
        make_zip({f"feed/{name}": text for name, text in EDGE_CASE_FEED.items()}),
    ]
    archives = [(n, "f", day(1), content) for n, content in enumerate(contents)]
    return write_tables(tmp_path / "in", feed_archives=archives)


def test_ingest_casts_known_tables_preserves_others_and_quarantines_invalid_archives(
    spark, downloads, tmp_path
):
    def read_output(name, *columns):
        return spark.read.parquet(str(tmp_path / "out" / name)).select(*columns)

    jobs.feed_archive_ingest(spark, downloads, str(tmp_path / "out"))
    manifest_df = jobs.feed_archive_ingest(spark, downloads, str(tmp_path / "out"))

    counts = dict(
        stops=3,
        routes=0,
        trips=0,
        calendar=0,
        stop_times=2,
        calendar_dates=2,
        agency=1,
        blank=0,
    )
    rejected = [(n, "unreadable") for n in (1, 2, 3, 4)] + [
        (5, "incomplete"),
        (6, "incomplete"),
    ]
    expected = [(0, "f", "ok", *count) for count in counts.items()] + [
        (n, "f", status, None, None) for n, status in rejected
    ]
    assert_same_rows(manifest_df, expected)
    assert_same_rows(read_output("quarantine", "archive_id", "status"), rejected)
    stop_times_df = read_output(
        "stop_times",
        "archive_id",
        "stop_id",
        "stop_sequence",
        "arrival_time_secs",
        "departure_time_secs",
    )
    assert_same_rows(stop_times_df, [(0, "007", None, 90000, None)] * 2)
    assert_same_rows(
        read_output("calendar_dates", "exception_date", "exception_type"),
        [(date(2026, 1, 12), 1), (None, 2)],
    )
    assert_same_rows(
        read_output("stops", "stop_id", "extra_columns.shelter"),
        [("007", "yes"), ("NA", None), ("7", None)],
    )
    assert_same_rows(
        read_output("other_tables", "table_name", "fields.agency_id"),
        [("agency", "01")],
    )


def test_stops_scan_preserves_exact_text(spark, downloads):
    expected = [
        (0, "f", "007", None, 'Quay "A", bay 2\r\nupper', None, 1.5, None, None, None),
        (0, "f", "NA", None, None, 2.0, None, None, None, None),
        (0, "f", "7", None, " Élan ", None, 3.0, None, None, None),
    ]
    assert_same_rows(queries.archive_stops_scan(spark, downloads), expected)


def test_scan_reads_directory_of_zip_files(spark, tmp_path):
    stop_times = [
        (f"t{n // 10}", "s", n % 10, "8:00:00", "8:00:00") for n in range(45_000)
    ]
    (tmp_path / "feed_archives").mkdir()
    (tmp_path / "feed_archives/city.zip").write_bytes(
        make_zip(make_feed_files({"stop_times": stop_times}))
    )
    (tmp_path / "feed_archives/town.zip").write_bytes(
        make_zip(make_feed_files(small_town.TABLES))
    )
    counts_df = (
        queries.feed_archive_scan(spark, str(tmp_path)).groupBy("feed_id").count()
    )
    assert_same_rows(counts_df, [("city", 45_000), ("town", 19)])


def test_large_archive_is_parsed_correctly_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "ROW_GROUP_BYTES", 32 * 1024)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    names = ["plain", "two\nlines", 'a "b"\r\n\r\nc', None, "x,y\u2028z"]
    routes = [(f"r{n}", names[n % len(names)], 3) for n in range(60_001)]
    content = make_zip(make_feed_files({"routes": routes}, quirky=True))
    data_dir = write_tables(tmp_path, feed_archives=[(1, "f", day(1), content)])
    routes_df = queries.feed_archive_scan(session, data_dir, "routes")
    assert_same_rows(
        routes_df.select("route_id", "route_short_name", "route_type"), routes
    )
    assert routes_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_version_diff_compares_content_and_ignores_formatting(either_session, tmp_path):
    original = small_town.TABLES
    reformatted = {
        **original,
        "stop_times": original["stop_times"][::-1]
        + [("t1", "a1", 1, "8:00:00", " 08:00:00", 3)],
    }
    edited = {
        **original,
        "trips": [("t1", "r1", "FR"), *original["trips"][1:5], ("t8", "r1", "MT")],
        "stop_times": original["stop_times"]
        + [("t2", None, 4, None, None), ("unlisted", "a1", 1, None, None)],
    }
    archives = [
        (9, "f", day(1), make_zip(make_feed_files(original))),
        (5, "f", day(2), make_zip(make_feed_files(reformatted, quirky=True))),
        (6, "f", day(2), None),
        (7, "f", day(2), make_zip(make_feed_files(edited))),
        (1, "f", day(3), make_zip(make_feed_files(edited))),
        (2, "empty", day(1), make_zip(make_feed_files({}))),
        (3, "empty", day(2), make_zip(make_feed_files({}))),
        *[
            (n, "daily", day(n), make_zip(make_feed_files(original)))
            for n in range(10, 20)
        ],
    ]
    expected = [
        (5, "f", 9, 0, 0, 0, 7),
        (7, "f", 5, 1, 2, 2, 3),
        (1, "f", 7, 0, 0, 0, 6),
        (3, "empty", 2, 0, 0, 0, 0),
    ]
    expected += [(n, "daily", n - 1, 0, 0, 0, 7) for n in range(11, 20)]
    data_dir = write_tables(tmp_path, feed_archives=archives)
    assert_same_rows(queries.feed_version_diff(either_session, data_dir), expected)


def test_summarises_each_feed_separately_from_latest_valid_archive(spark, tmp_path):
    town = small_town.TABLES
    ferry_only = {**town, "trips": [("t6", "r3", "FR")]}
    records = [
        (code, name, orient_rings(geom)) for _, code, name, geom in town["localities"]
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feed_archives=[
            (1, "town", day(2), make_zip(make_feed_files(town, quirky=True))),
            (2, "town", day(1), make_zip(make_feed_files(ferry_only))),
            (3, "town", day(3), None),
            (4, "ferry", day(1), make_zip(make_feed_files(town))),
            (5, "ferry", day(1), make_zip(make_feed_files(ferry_only))),
            (6, "broken", day(1), make_zip({})),
        ],
        boundary_archives=[
            (1, make_zip(make_shapefile(records[:2]))),
            (2, make_zip(make_shapefile(records[2:]))),
            (3, None),
        ],
    )
    summaries_df = jobs.archives_to_summary(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        summaries_df,
        [("town", *row) for row in small_town.EXPECTED_SUMMARY]
        + [("ferry", *small_town.EXPECTED_SUMMARY[-1])],
    )
    skipped_df = spark.read.parquet(str(tmp_path / "out/skipped_archives")).select(
        "kind", "archive_id"
    )
    assert_same_rows(
        skipped_df, [("timetable", 3), ("timetable", 6), ("boundaries", 3)]
    )


def test_scan_returns_unknown_columns_and_tables_as_json(spark, downloads):
    agency_json = '{"agency_name":"Lines","agency_id":"01"}'
    assert_same_rows(
        queries.feed_archive_scan(spark, downloads, "agency"), [(0, "f", agency_json)]
    )
    stop = (
        queries.feed_archive_scan(spark, downloads, "stops")
        .filter("stop_id = '007'")
        .first()
    )
    assert stop.extra_columns == '{"shelter":"yes"}'


def test_unpack_decompresses_each_member_once_and_handles_records_spanning_reads(
    monkeypatch,
):
    opened_files = []
    original_open = zipfile.ZipFile.open
    content = make_zip(EDGE_CASE_FEED)
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: opened_files.append(args[1].filename) or original_open(*args),
    )
    monkeypatch.setattr(feed_archives, "READ_SIZE", 3)
    chunk, _ = feed_archives._unpack_archive(["stops"], 1, "f", content)
    assert opened_files == list(EDGE_CASE_FEED)
    assert len(chunk["records"]) == 3 and chunk["records"][0].endswith(
        'upper",007,yes,"-32,01"\r\n'
    )


def test_ingest_writes_no_rows_from_archive_with_corrupt_last_member(spark, tmp_path):
    valid_zip = make_zip(make_feed_files(small_town.TABLES) | {"notes.bin": "x" * 99})
    offset = valid_zip.index(b"notes.bin") + 10
    archives = [
        (1, "f", day(1), valid_zip),
        (2, "f", day(1), valid_zip[:offset] + b"\0" + valid_zip[offset + 1 :]),
    ]
    manifest_df = jobs.feed_archive_ingest(
        spark, write_tables(tmp_path, feed_archives=archives), str(tmp_path / "out")
    )
    assert_same_rows(
        manifest_df.filter("archive_id = 2"), [(2, "f", "unreadable", None, None)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/stop_times"))
        .groupBy("archive_id")
        .count(),
        [(1, 19)],
    )


def test_same_filename_in_different_directories_gets_distinct_feed_ids(spark, tmp_path):
    for region in ("north side", "south"):
        (tmp_path / "my feeds/feed_archives" / region).mkdir(parents=True)
        (tmp_path / "my feeds/feed_archives" / region / "gtfs.zip").write_bytes(
            make_zip(make_feed_files(small_town.TABLES))
        )
    counts_df = (
        queries.feed_archive_scan(spark, str(tmp_path / "my feeds"))
        .groupBy("feed_id")
        .count()
    )
    assert_same_rows(counts_df, [("north side/gtfs", 19), ("south/gtfs", 19)])


def test_summary_rejects_feeds_with_colliding_ids_until_merged(spark, tmp_path):
    latest_zip = make_zip(make_feed_files(small_town.TABLES))
    superseded_zip = make_zip(EDGE_CASE_FEED)
    archives = [
        (1, "a:b", day(2), latest_zip),
        (2, "a%3Ab", day(2), latest_zip),
        (3, "a:b", day(1), superseded_zip),
    ]
    localities = small_town.TABLES["localities"]
    data_dir = write_tables(
        tmp_path,
        feed_archives=[*archives, (4, "c", day(1), None)],
        localities=localities,
    )
    jobs.feed_archive_ingest(spark, data_dir, f"{data_dir}/ingested")
    with pytest.raises(ValueError, match="several downloads"):
        transit_summary(
            spark, f"{data_dir}/ingested", boundaries=f"{data_dir}/localities.parquet"
        )

    stop_times_df = jobs.merged_feed(spark, data_dir, f"{data_dir}/merged")
    assert_same_rows(
        stop_times_df.groupBy("feed_id").count(), [("a:b", 19), ("a%3Ab", 19)]
    )
    expected = [
        (
            feed_id,
            f"{prefix}:t6",
            f"{prefix}:c1",
            1,
            21600,
            21600,
            f"{prefix}:r3",
            f"{prefix}:FR",
            f"{prefix}:F1",
            4,
            date(2026, 12, 31),
            1.1,
            0.1,
        )
        for feed_id, prefix in (("a:b", "a%3Ab"), ("a%3Ab", "a%253Ab"))
    ]
    assert_same_rows(stop_times_df.filter("stop_id LIKE '%:c1'"), expected)
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/merged/feed_sources"),
        [("a:b", day(2), 1), ("a%3Ab", day(2), 2)],
    )
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/merged/skipped_archives"), [(4, "unreadable")]
    )
    summary_df = transit_summary(
        spark, f"{data_dir}/merged", boundaries=f"{data_dir}/localities.parquet"
    )
    assert_same_rows(
        summary_df.select(summary_df.columns[:8]),
        [(*row[:7], 2) for row in small_town.EXPECTED_SUMMARY],
    )
