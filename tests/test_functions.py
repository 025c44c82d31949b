"""Value-level tests for column functions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from linkshed.functions.days import service_week
from linkshed.functions.labels import faster_mode_text, mode_label
from linkshed.functions.measures import (
    minmax_scale,
    rounded_percent_drop,
    travel_minutes,
    whole_minutes,
)
from linkshed.functions.parsing import (
    lenient_date,
    lenient_double,
    service_time_seconds,
)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(func, cases):
        df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases]
        )
        results = [row[0] for row in df.select(func(*map(F.col, df.columns))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_service_time_seconds_allows_times_past_midnight_and_nulls_malformed_input(
    check,
):
    malformed = [
        None,
        "",
        "TBA",
        "08:15",
        "+8:00:00",
        "1000:00:00",
        "8:00:00:00",
        "08:00:00\n",
        "\t8:00:00",
        "٨:00:00",
    ]
    valid_cases = {
        "25:10:00": 90600,
        " 8:05:00 ": 29100,
        "09:60:00": 36000,
        "0:0:7": 7,
        "999:999:999": 3657339,
    }
    check(service_time_seconds, valid_cases | dict.fromkeys(malformed))


def test_lenient_date_requires_exact_format_match(check):
    malformed = [
        None,
        "",
        "20260230",
        "20261301",
        "2026011",
        "202601120",
        "2026-01-12",
        " 20260112",
    ]
    check(lenient_date, {"20240229": date(2024, 2, 29)} | dict.fromkeys(malformed))
    check(
        lambda col: lenient_date(col, "%d.%m.%Y"),
        {"12.01.2026": date(2026, 1, 12), "12/01/2026": None},
    )


def test_lenient_double_parses_only_decimal_numbers(check):
    check(
        lenient_double,
        {" -32.5 ": -32.5, "1.0E-4": 1e-4, "7": 7.0}
        | dict.fromkeys(["-32,01", "n/a", "NaN", "1d"]),
    )


@pytest.mark.parametrize("as_of, monday", [(7, 12), (11, 12), (12, 12), (13, 19)])
def test_service_week_starts_on_first_monday_on_or_after_date(as_of, monday):
    assert service_week(date(2026, 1, as_of)) == (
        date(2026, 1, monday),
        date(2026, 1, monday + 6),
    )


def test_travel_minutes_rounds_to_two_decimals_and_clamps_at_zero(check):
    cases = {(100, 100 + seconds): round(seconds / 60, 2) for seconds in range(200)}
    check(travel_minutes, cases | {(100, 40): 0.0, (None, 40): None, (100, None): None})


def test_whole_minutes_rounds_half_to_even_despite_floating_point_error(check):
    check(
        whole_minutes,
        {
            22.5: 22,
            23.5: 24,
            22.500000000001: 22,
            23.499999999999: 24,
            22.5001: 23,
            0.2: 1,
        },
    )


def test_percent_drop_rounds_half_to_even(check):
    check(
        rounded_percent_drop,
        {(16, 15): 6.2, (16, 13): 18.8, (2000, 1997): 0.2, (2, 3): -50.0, (0, 3): None},
    )


def test_minmax_scale_returns_half_for_equal_bounds(check):
    check(minmax_scale, {(3, 2, 6): 0.25, (2, 2, 2): 0.5})


def test_faster_mode_text_selects_label_from_unrounded_gap(check):
    cases = {
        0.5: "Train is faster by 0 min",
        -2.5: "Bus is faster by 2 min",
        0.0: "Bus and Train have same time",
    }
    check(faster_mode_text, cases)


def test_mode_label_accepts_custom_mapping(check):
    check(mode_label, {3: "Bus", 1: None})
    check(
        lambda route_type: mode_label(route_type, {1: "Metro"}), {3: None, 1: "Metro"}
    )
