"""Streaming jobs must match the batch result regardless of arrival order and recover from a crash before commit."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from linkshed.sources.keyed_table import KeyedTable
from linkshed.streaming import calls, downloads
from tests.support import small_town
from tests.support.archives import make_feed_files, make_zip
from tests.support.compare import assert_matches_definition, assert_same_rows
from tests.support.messy_region import generate_messy_region
from tests.support.tables import write_file, write_tables

FULL_ARCHIVE = make_zip(make_feed_files(small_town.TABLES))
SMALL_ARCHIVE = make_zip(
    make_feed_files(
        {
            "trips": [("only", "r", "s")],
            "stop_times": [("only", "a", 1), ("only", "b", 2)],
        }
    )
)
NO_RECORDS_ARCHIVE = make_zip(make_feed_files({}))
EMPTY_ARCHIVE = make_zip({})
INPUT_BATCHES = [
    [
        (1, "town", datetime(2026, 1, 2, 23, 59), FULL_ARCHIVE),
        (2, "ferry", datetime(2026, 1, 2), FULL_ARCHIVE),
    ],
    [
        (3, "town", datetime(2026, 1, 3), SMALL_ARCHIVE),
        (4, "broken", datetime(2026, 1, 3), None),
    ],
    [
        (5, "town", datetime(2026, 1, 2), FULL_ARCHIVE),
        (6, "town", datetime(2026, 1, 4), EMPTY_ARCHIVE),
    ],
    [(7, "ferry", datetime(2026, 1, 2), NO_RECORDS_ARCHIVE)],
]


def simulate_crash_before_commit(output_dir):
    """Delete the last batch's commit file to simulate a crash right after its writes, forcing a replay on restart."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(job, spark, base_dir, table, batches):
    """Run the job on two batches, simulate a crash, then restart with the rest. Yield the result of each run."""
    for run_batches in (list(enumerate(batches))[:2], list(enumerate(batches))[2:]):
        for batch_id, rows in run_batches:
            write_file(base_dir / f"in/{table}.parquet/{batch_id}.parquet", table, rows)
        yield job(spark, str(base_dir / "in"), str(base_dir / "out"), files_per_batch=1)
        simulate_crash_before_commit(base_dir / "out")


@pytest.mark.parametrize(
    "job",
    [
        calls.stream_stop_departures,
        calls.stream_trip_spans,
        calls.stream_transit_summary,
    ],
)
def test_call_streams_match_batch_result_after_each_run(spark, tmp_path, job):
    region = generate_messy_region(seed=2)
    shuffled_calls = region.pop("stop_times")
    input_dir = write_tables(tmp_path / "in", **region)
    batches = [shuffled_calls[40::2], shuffled_calls[41::2], shuffled_calls[:40]]
    for result in run_with_restart(job, spark, tmp_path, "stop_times", batches):
        assert_matches_definition(result, job.__name__, input_dir)


def test_small_batch_reads_only_affected_buckets(spark, tmp_path):
    tables = dict(small_town.TABLES)
    late_call, *initial_calls = tables.pop("stop_times")
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    write_file(
        tmp_path / "in/stop_times.parquet/0.parquet", "stop_times", initial_calls
    )
    calls.stream_transit_summary(spark, input_dir, str(output_dir), buckets=16)

    bucket_files = output_dir.glob("buckets=16/calls/0/*/*.parquet")
    unaffected_files = [
        path
        for path in bucket_files
        if late_call[0] not in pq.read_table(path)["trip_id"].to_pylist()
    ]
    for path in unaffected_files:
        # Deliberately corrupt the file so the stream fails if it is read.
        path.write_bytes(b"not Parquet")
    write_file(tmp_path / "in/stop_times.parquet/1.parquet", "stop_times", [late_call])
    assert_same_rows(
        calls.stream_transit_summary(spark, input_dir, str(output_dir)),
        small_town.EXPECTED_SUMMARY,
    )
    assert len(unaffected_files) >= 3


def test_download_health_counts_late_rows_by_event_date(spark, tmp_path):
    *_, health_df = run_with_restart(
        downloads.stream_download_health,
        spark,
        tmp_path,
        "feed_archives",
        INPUT_BATCHES,
    )
    expected = [
        (date(2026, 1, 2), 4, 2, 0, 0, 3 * len(FULL_ARCHIVE) + len(NO_RECORDS_ARCHIVE)),
        (date(2026, 1, 3), 2, 2, 1, 0, len(SMALL_ARCHIVE)),
        (date(2026, 1, 4), 1, 1, 0, 1, len(EMPTY_ARCHIVE)),
    ]
    assert_same_rows(health_df, expected)


def test_only_newer_valid_download_replaces_feed(spark, tmp_path):
    *_, feeds_df = run_with_restart(
        downloads.stream_current_feeds, spark, tmp_path, "feed_archives", INPUT_BATCHES
    )
    assert_same_rows(
        feeds_df,
        [
            ("town", 4, 1, 3, 1, 2),
            ("ferry", 2, 0, 7, 0, 0),
            ("broken", 1, 1, None, None, None),
        ],
    )
    for table_name, expected_count in (("trips", 1), ("stop_times", 2)):
        table = KeyedTable(
            spark,
            str(tmp_path / "out" / table_name),
            ["feed_id"],
            "feed_id string, trip_id string",
        )
        assert_same_rows(table.read(), [("town", "only")] * expected_count)
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "archive_id", "status"
    )
    assert_same_rows(quarantine_df, [(4, "unreadable"), (6, "incomplete")])
