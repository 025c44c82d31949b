"""Test ingestion of the sample archives against the pandas CSV parser and the reference SQL for the summary."""

import io
import zipfile
from collections import defaultdict

import pandas as pd
import pytest

from linkshed.plans.ingest import jobs, queries
from tests.support.archives import FEED_TABLES
from tests.support.compare import assert_same_rows, get_reference_rows
from tests.support.tables import DOUBLE, INT, TABLE_SCHEMAS, read_rows, write_tables


def extract_tables(zip_bytes):
    """Return string-typed tables by name, or None if the archive is invalid or lacks a required table."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
    except zipfile.BadZipFile:
        return None
    names = [
        name.removesuffix(".txt")
        for name in archive.namelist()
        if name.endswith(".txt") and "/" not in name
    ]
    if not set(FEED_TABLES) <= set(names):
        return None
    return {
        name: pd.read_csv(archive.open(f"{name}.txt"), dtype=str, keep_default_na=False)
        for name in names
    }


def value(text, dtype=None):
    try:
        return {INT: int, DOUBLE: float}.get(dtype, str)(text) if text else None
    except ValueError:
        return None


def records(table, schema):
    return [
        tuple(value(row.get(name), dtype) for name, dtype in schema.items())
        for row in table.to_dict("records")
    ]


@pytest.fixture(scope="module")
def usable(larger_sample_dir):
    """Return ``(archive_id, feed_id, tables)`` for each valid archive, oldest first."""
    rows = sorted(
        read_rows(larger_sample_dir, "feed_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    )
    return [
        (row["archive_id"], row["feed_id"], tables)
        for row in rows
        if (tables := extract_tables(row["zip_bytes"]))
    ]


def test_manifest_row_counts_match_source_tables(spark, larger_sample_dir, usable):
    expected = [
        (*source_ids, "ok", name, len(table))
        for *source_ids, tables in usable
        for name, table in tables.items()
    ]
    assert_same_rows(
        jobs.feed_archive_ingest(spark, larger_sample_dir).where("status = 'ok'"),
        expected,
    )


def test_stops_are_read_by_column_name(spark, larger_sample_dir, usable):
    stops_df = queries.archive_stops_scan(spark, larger_sample_dir)
    schema = {name: TABLE_SCHEMAS["stops"].get(name) for name in stops_df.columns[2:]}
    expected = [
        (*source_ids, *stop)
        for *source_ids, tables in usable
        for stop in records(tables["stops"], schema)
    ]
    assert_same_rows(stops_df, expected)


def test_feed_version_diff_counts_trip_changes_between_consecutive_versions(
    spark, larger_sample_dir, usable, tmp_path
):
    expected, latest_by_feed = [], {}
    for archive_id, feed_id, tables in usable:
        stop_times = records(tables["stop_times"], TABLE_SCHEMAS["stop_times"])
        data_dir = write_tables(tmp_path / str(archive_id), stop_times=stop_times)
        calls_by_trip = defaultdict(set)
        for trip_id, *call, _, _ in map(
            dict.values, get_reference_rows("stop_times_typed", data_dir)
        ):
            calls_by_trip[trip_id].add(tuple(call))
        new_trips = {
            row.trip_id: (row.route_id, row.service_id, calls_by_trip[row.trip_id])
            for row in tables["trips"].itertuples()
        }
        if feed_id in latest_by_feed:
            previous_id, old_trips = latest_by_feed[feed_id]
            is_unchanged = [
                old_trips[trip] == new_trips[trip]
                for trip in old_trips.keys() & new_trips.keys()
            ]
            added = len(new_trips.keys() - old_trips.keys())
            removed = len(old_trips.keys() - new_trips.keys())
            expected.append(
                (
                    archive_id,
                    feed_id,
                    previous_id,
                    added,
                    removed,
                    is_unchanged.count(False),
                    is_unchanged.count(True),
                )
            )
        latest_by_feed[feed_id] = archive_id, new_trips
    assert_same_rows(queries.feed_version_diff(spark, larger_sample_dir), expected)


def test_archives_to_summary_matches_reference_for_each_feed(
    spark, larger_sample_dir, usable, tmp_path
):
    boundaries = queries.reproject_boundaries(spark, larger_sample_dir).collect()
    localities = [
        (feature_id, row.loc_code, row.locality, row.geom)
        for feature_id, row in enumerate(boundaries)
    ]
    expected = []
    for i, (feed_id, tables) in enumerate(
        {feed_id: tables for _, feed_id, tables in usable}.items()
    ):
        rows_by_table = {
            name: records(tables[name], TABLE_SCHEMAS[name]) for name in FEED_TABLES
        }
        data_dir = write_tables(
            tmp_path / str(i), localities=localities, **rows_by_table
        )
        expected += [
            (feed_id, *row.values())
            for row in get_reference_rows("transit_summary", data_dir)
        ]
    assert expected
    assert_same_rows(jobs.archives_to_summary(spark, larger_sample_dir), expected)
