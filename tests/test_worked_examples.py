"""Tests on small timetables with hand-calculated expected results."""

from datetime import date

import pytest

from linkshed.plans.connections import queries as connections
from linkshed.plans.connections.jobs import transit_summary
from linkshed.plans.models.queries import trip_features
from linkshed.plans.network import queries as network
from linkshed.plans.quality.queries import block_conflicts
from linkshed.plans.timetable import jobs, queries
from tests.support import small_town
from tests.support.compare import assert_same_rows
from tests.support.tables import format_gtfs_time, make_link, write_tables


def to_seconds(hours, minutes=0):
    return 3600 * hours + 60 * minutes


def write_town_with_trips(folder, schedules, **tables):
    """Write the small town tables with their trips replaced by ``{trip: [(stop, seconds), ...]}``, on route r1 Monday to Thursday."""
    stop_times = [
        (trip, stop, seq, format_gtfs_time(secs), format_gtfs_time(secs))
        for trip, schedule in schedules.items()
        for seq, (stop, secs) in enumerate(schedule)
    ]
    overrides = {
        "trips": [(trip, "r1", "MT") for trip in schedules],
        "stop_times": stop_times,
        "calendar_dates": [],
    }
    return write_tables(folder, **small_town.TABLES | overrides | tables)


TRANSFER_TRIPS = {
    "gone": [("a1", to_seconds(7, 59)), ("h1", to_seconds(8, 49))],
    "slow": [("a1", to_seconds(8)), ("h1", to_seconds(8, 55))],
    "feeder": [("a1", to_seconds(8, 5)), ("b1", to_seconds(8, 15))],
    "tight": [("b1", to_seconds(8, 15)), ("h1", to_seconds(8, 25))],
    "easy": [("b1", to_seconds(8, 20)), ("h1", to_seconds(8, 30))],
    "onward": [("h1", to_seconds(8, 26)), ("c1", to_seconds(9, 1))],
}


def test_earliest_arrival_uses_multiple_transfers_when_faster(spark, tmp_path):
    arrivals_df = queries.earliest_arrival(
        spark, write_town_with_trips(tmp_path, TRANSFER_TRIPS), start_stop="a1"
    )
    assert_same_rows(
        arrivals_df,
        [
            ("a1", to_seconds(8)),
            ("b1", to_seconds(8, 15)),
            ("h1", to_seconds(8, 25)),
            ("c1", to_seconds(9, 1)),
        ],
    )


def test_one_transfer_to_hub_enforces_minimum_transfer_time(spark, tmp_path):
    best_times_df = queries.one_transfer_to_hub(
        spark, write_town_with_trips(tmp_path, TRANSFER_TRIPS), hub_stop="h1"
    )
    assert_same_rows(
        best_times_df,
        [
            ("a1", to_seconds(0, 50), to_seconds(0, 25)),
            ("b1", to_seconds(0, 10), to_seconds(0, 10)),
        ],
    )


def test_journey_time_matrix_limits_walking_to_transfers_and_respects_time_budget(
    spark, tmp_path
):
    schedules = TRANSFER_TRIPS | {
        "across": [("b2", to_seconds(8, 20)), ("c1", to_seconds(9))],
        "missed": [("b2", to_seconds(8, 19)), ("c1", to_seconds(8, 40))],
    }
    folder = write_town_with_trips(
        tmp_path, schedules, stops=[*small_town.TABLES["stops"], ("b2", 1.501, 0.5)]
    )
    short_journeys = [
        ("A", "B", 900, 1),
        ("A", "H", 1500, 2),
        ("B", "H", 1500, 1),
        ("B", "C", 2400, 1),
    ]
    assert_same_rows(
        jobs.journey_time_matrix(spark, folder, str(tmp_path / "out")),
        [*short_journeys, ("A", "C", 3600, 2)],
    )
    jobs.journey_time_matrix(spark, folder, str(tmp_path / "out"), budget_secs=3599)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/journey_times")), short_journeys
    )


def test_hub_service_span_per_locality(spark, tmp_path):
    span_df = connections.hub_service_span(
        spark, write_tables(tmp_path, **small_town.TABLES), hub="Hub"
    )
    assert_same_rows(
        span_df,
        [
            ("A", "Alder", 3, to_seconds(7), to_seconds(9), to_seconds(1)),
            ("B", "Birch", 3, to_seconds(7), to_seconds(9, 12), to_seconds(1, 11)),
        ],
    )


def test_service_by_date_compares_holiday_with_weekday_baseline(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        calendar=[("MO", 1, 0, 0, 0, 0, 0, 0, "20260105", "20260119")],
        calendar_dates=[("MO", "20260112", 2), ("EXTRA", "20260112", 1)],
        trips=[(f"t{n}", "r", "MO") for n in range(4)] + [("x", "r", "EXTRA")],
    )
    mondays = [
        (date(2026, 1, day), 1, trip_count, 4.0, trip_count / 4)
        for day, trip_count in ((5, 4), (12, 1), (19, 4))
    ]
    other_days = [
        (date(2026, 1, day), 0, 0, 0.0, None) for day in range(6, 19) if day != 12
    ]
    assert_same_rows(queries.service_by_date(spark, folder), mondays + other_days)


def test_midnight_rollover_does_not_inflate_trip_duration(spark, tmp_path):
    schedules = {
        "noon": [("a1", to_seconds(12)), ("h1", to_seconds(12, 30))],
        "night": [
            ("a1", to_seconds(23, 53)),
            ("b1", to_seconds(23, 59)),
            ("a2", to_seconds(0, 5)),
            ("h1", to_seconds(0, 23)),
        ],
    }
    folder = write_town_with_trips(
        tmp_path,
        schedules,
        trips=[(trip, "r1", "MT", None, "duty") for trip in schedules],
    )
    assert_same_rows(
        queries.peak_vehicles(spark, folder), [("100", 1, to_seconds(12), 1.0)]
    )
    assert block_conflicts(spark, folder).isEmpty()


def test_block_conflicts_are_detected_across_services_on_shared_dates(spark, tmp_path):
    schedules = {
        "MT": [("a1", to_seconds(8)), ("h1", to_seconds(9))],
        "ALL": [("a1", to_seconds(8, 50)), ("h1", to_seconds(10))],
    }
    schedules["FR"] = [("a1", to_seconds(8, 10)), ("h1", to_seconds(8, 20))]
    folder = write_town_with_trips(
        tmp_path,
        schedules,
        trips=[(service, "r1", service, None, "duty") for service in schedules],
    )
    assert_same_rows(
        block_conflicts(spark, folder),
        [("duty", "ALL", "ALL", "MT", 600, date(2026, 1, 19))],
    )


def test_trip_length_is_accurate_for_distant_stops(spark, tmp_path):
    folder = write_town_with_trips(
        tmp_path,
        {"t": [("s", to_seconds(8)), ("n", to_seconds(11))]},
        stops=[("s", 10.0, 1.0), ("n", 10.0, 3.8)],
    )
    assert trip_features(spark, folder).first().length_km == pytest.approx(
        311.35, abs=0.01
    )


def test_links_with_unmapped_locality_code_are_retained(spark, tmp_path):
    localities = [(*feature, "Town") for feature in small_town.TABLES["localities"]]
    links = [
        make_link("A", "C", trips=4, minutes=60),
        make_link("A", "unmapped", trips=2),
    ]
    folder = write_tables(tmp_path, published_links=links, localities=localities)
    speeds_df = network.link_speeds(spark, folder).selectExpr(
        "to_loc_code", "round(speed_kmh)"
    )
    assert_same_rows(speeds_df, [("C", 111.0), ("unmapped", None)])
    assert_same_rows(
        network.council_links(spark, folder),
        [("Town", "Town", 1, 1, 4, 60), ("Town", None, 1, 1, 2, 10)],
    )


def test_expanded_frequency_trips_replace_template_trip_in_summary(spark, tmp_path):
    schedules = {
        "t": [("a1", to_seconds(23, 55)), ("h1", to_seconds(0, 5))],
        "t@21600": [("a1", to_seconds(9)), ("h1", to_seconds(9, 10))],
    }
    rejected_frequencies = {
        ("t", "6:00", "7:00:00", 60): "unreadable time",
        ("t", "6:00:00", "7:00:00", 0): "no positive headway",
        ("t", "7:00:00", "7:00:00", 60): "empty window",
        ("lost", "6:00:00", "7:00:00", 60): "unknown trip",
    }
    frequencies = [
        ("t", "6:00:00", "6:40:00", 1200),
        ("t", " 6:20:00", "6:41:00", 1200),
        *rejected_frequencies,
    ]
    folder = write_town_with_trips(tmp_path, schedules, frequencies=frequencies)
    output = str(tmp_path / "out")
    stop_offsets = [(1, "a1", 0), (2, "h1", 600)]
    start_times = (to_seconds(6), to_seconds(6, 20), to_seconds(6, 40))
    expected = [
        ("t", start, seq, "r1", "MT", stop, start + offset, start + offset)
        for start in start_times
        for seq, stop, offset in stop_offsets
    ]
    assert_same_rows(jobs.frequency_trips(spark, folder, output), expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/unused_frequencies").select("reason"),
        zip(rejected_frequencies.values()),
    )
    summary_df = transit_summary(
        spark, folder, trips=f"{output}/trips", stop_times=f"{output}/stop_times"
    )
    assert_same_rows(
        summary_df, [(3, "A", "H", "Alder", "Hub", 1, 0, 1, 4, 10, 10, 10)]
    )
