"""Tests for the summary publishing jobs: outputs, input formats and reruns after an interruption."""

import csv
import logging
from datetime import date
from pathlib import Path

import pytest

from linkshed.operators.connections.rollup import SUMMARY_KEY
from linkshed.plans.connections import jobs, queries
from linkshed.plans.timetable.jobs import route_pair_files
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.route_files import read_route
from linkshed.sources.schemas import SUMMARY_SCHEMA, MissingColumnsError
from tests.support import small_town
from tests.support.archives import make_feed_files, make_shapefile, orient_rings
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_reference_rows,
)
from tests.support.tables import read_rows, write_tables


@pytest.fixture
def town(tmp_path):
    return write_tables(tmp_path / "town [1]", **small_town.TABLES)


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def mark_output_incomplete(folder):
    """Delete the _SUCCESS marker to simulate an interrupted write."""
    (Path(folder) / "_SUCCESS").unlink()


def test_transit_summary_overwrites_summary_boundaries_and_report(
    spark, town, tmp_path, caplog
):
    output = tmp_path / "out"
    assert jobs.transit_summary(
        spark, town, str(output), as_of=date(2030, 1, 1)
    ).isEmpty()
    with caplog.at_level(logging.INFO, "linkshed"):
        assert_same_rows(
            jobs.transit_summary(spark, town, str(output)), small_town.EXPECTED_SUMMARY
        )

    assert sorted(path.name for path in output.iterdir()) == [
        "boundaries",
        "run_report",
        "transit_summary.csv",
    ]
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in output.glob("transit_summary.csv/*.csv")
    ]
    assert all(part[0] == list(SUMMARY_SCHEMA.types) for part in parts)
    assert_same_rows(
        [row for part in parts for row in part[1:]],
        [map(str, row) for row in small_town.EXPECTED_SUMMARY],
    )
    assert_same_rows(
        spark.read.parquet(str(output / "boundaries")), small_town.TABLES["localities"]
    )
    expected_report = [
        (name, len(rows), date(2026, 1, 12), date(2026, 1, 18))
        for name, rows in small_town.TABLES.items()
    ]
    assert_same_rows(spark.read.parquet(str(output / "run_report")), expected_report)
    assert "2026-01-12 to 2026-01-18" in caplog.text


def test_transit_summary_reads_text_files_and_shapefile(spark, tmp_path):
    feed_dir = write_files(
        tmp_path / "feed", make_feed_files(small_town.TABLES, quirky=True)
    )
    records = [
        (code, name, orient_rings(geom))
        for _, code, name, geom in small_town.TABLES["localities"]
    ]
    boundaries_dir = write_files(tmp_path / "suburbs", make_shapefile(records))
    assert_same_rows(
        jobs.transit_summary(spark, feed_dir, boundaries=boundaries_dir),
        small_town.EXPECTED_SUMMARY,
    )


def test_missing_required_column_fails_before_writing_output(spark, tmp_path):
    feed_dir = write_files(
        tmp_path / "feed",
        make_feed_files(small_town.TABLES)
        | {"trips.txt": b"trip_id,route_id\nt1,r1\n"},
    )
    write_tables(feed_dir, localities=small_town.TABLES["localities"])
    with pytest.raises(MissingColumnsError, match="service_id"):
        jobs.transit_summary(spark, feed_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_duplicate_stop_times_do_not_cause_row_explosion(spark, tmp_path):
    duplicate_stop_times = [
        ("t4", "a1", 1, "10:00:00", "10:00:00"),
        ("t4", "h1", 2, "10:18:01", "10:18:01"),
    ] * 60_000
    folder = write_tables(
        tmp_path, **small_town.TABLES | {"stop_times": duplicate_stop_times}
    )
    patterns_df = queries.od_by_day_pattern(spark, folder)
    measures_df = patterns_df.select(
        "from_loc_code", "to_loc_code", "number_of_trips", "travel_time"
    )
    assert_same_rows(
        measures_df, [("A", "A", 1, 0.0), ("A", "H", 1, 18.02), ("H", "H", 1, 0.0)]
    )


def test_locality_pair_with_many_routes_is_aggregated_in_chunks(
    tiny_group_session, tmp_path
):
    route_names = [str(n) for n in range(1, 41)]
    skewed_tables = {
        "routes": [(name, name, 3) for name in route_names],
        "trips": [(name, name, "MT") for name in route_names],
        "stop_times": [(name, "a1", 1, None, "8:00:00") for name in route_names]
        + [(name, "h1", 2, f"8:{2 * int(name)}:00") for name in route_names],
    }
    summary_df = jobs.transit_summary(
        tiny_group_session, write_tables(tmp_path, **small_town.TABLES | skewed_tables)
    )
    assert_same_rows(
        summary_df, [(3, "A", "H", "Alder", "Hub", 1, 0, 40, 40, 2, 80, 41)]
    )


def test_backfill_skips_complete_weeks_and_recomputes_the_rest(
    spark, messy_dir, tmp_path
):
    jobs.weekly_summary_backfill(
        spark, messy_dir, str(tmp_path), date(2026, 1, 12), date(2026, 1, 19)
    )
    complete_partition, incomplete_partition = (
        tmp_path / f"weekly_summary/week_start=2026-01-{day}" for day in (12, 19)
    )
    mark_output_incomplete(incomplete_partition)
    files_before = {
        partition: set(partition.glob("*.parquet"))
        for partition in (complete_partition, incomplete_partition)
    }

    resumed_df = jobs.weekly_summary_backfill(spark, messy_dir, str(tmp_path))
    assert_matches_definition(resumed_df, "weekly_summary_backfill", messy_dir)
    assert set(complete_partition.glob("*.parquet")) == files_before[complete_partition]
    assert set(incomplete_partition.glob("*.parquet")).isdisjoint(
        files_before[incomplete_partition]
    )
    assert (
        jobs.weekly_summary_backfill(spark, messy_dir, str(tmp_path)).count()
        == resumed_df.count()
    )


def test_merge_is_atomic_and_idempotent(spark, messy_dir, tmp_path):
    target = KeyedTable(spark, str(tmp_path / "links"), SUMMARY_KEY, SUMMARY_SCHEMA.ddl)
    jobs.summary_merge(spark, messy_dir, str(tmp_path))
    mark_output_incomplete(next(tmp_path.glob("links/*.changes")))
    assert_same_rows(
        target.read(), [row.values() for row in read_rows(messy_dir, "published_links")]
    )

    assert_matches_definition(
        jobs.summary_merge(spark, messy_dir, str(tmp_path)), "summary_merge", messy_dir
    )
    assert_matches_definition(target.read(), "transit_summary", messy_dir)
    assert {
        row.change
        for row in jobs.summary_merge(spark, messy_dir, str(tmp_path)).collect()
    } == {"unchanged"}
    assert target.versions() == [0, 1]


def test_refresh_rewrites_only_changed_routes_and_can_be_retried(spark, tmp_path):
    extra_rows = {
        "routes": [("gone", "Gone", 3), ("new", "New", 3)],
        "trips": [("t8", "gone", "OLD"), ("t9", "new", "ALL")],
        "stop_times": [
            (trip, *stop_time[1:])
            for trip in ("t8", "t9")
            for stop_time in small_town.TABLES["stop_times"][-2:]
        ],
    }
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in small_town.TABLES.items()
    }
    folder = write_tables(tmp_path / "in", **tables)
    expected_outcomes = {
        "100": "kept",
        "F1": "kept",
        "RL": "rebuilt",
        "Gone": "removed",
        "New": "added",
    }

    jobs.incremental_route_refresh(spark, folder, str(tmp_path))
    changes_dir = next(tmp_path.glob("od_by_route/*.changes"))
    assert {
        row.route_short_name for row in spark.read.parquet(str(changes_dir)).collect()
    } == {"RL", "Gone", "New"}
    mark_output_incomplete(changes_dir)

    retry_df = jobs.incremental_route_refresh(spark, folder, str(tmp_path))
    assert {
        row.route_short_name: row.outcome for row in retry_df.collect()
    } == expected_outcomes
    expected_df = queries.od_by_route(spark, folder)
    assert_same_rows(
        KeyedTable(
            spark,
            str(tmp_path / "od_by_route"),
            ["route_short_name"],
            expected_df.schema,
        ).read(),
        expected_df,
    )


def test_read_route_returns_only_requested_route_with_no_stale_rows_after_rerun(
    spark, town, messy_dir, tmp_path
):
    route_pair_files(spark, town, str(tmp_path / "out"))
    route_pair_files(spark, messy_dir, str(tmp_path / "out"), buckets=5)
    expected_pairs = get_reference_rows("stop_pairs", messy_dir)
    for name in ("007", "7", "R1", "R1 ", "a/b", "", "100"):
        route_df = read_route(spark, str(tmp_path / "out/stop_pairs"), name)
        assert_same_rows(
            route_df,
            [
                pair.values()
                for pair in expected_pairs
                if pair["route_short_name"] == name
            ],
        )
