"""Data quality checks for referential integrity, invalid values and inconsistent trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from linkshed.functions.sphere import is_valid_position
from linkshed.operators.timetable.calls import TIMED_CALL_ORDER, group_calls_by_trip
from linkshed.sources.schemas import SCHEMAS, apply_schema, ensure_schema_columns
from linkshed.toolkit.joins import skew_safe_lookup_join, union_all
from linkshed.toolkit.ordered import nearest_non_null
from linkshed.toolkit.sizing import KeyLoad
from linkshed.toolkit.workspace import stash

TRIP_FAILURE_CONDITIONS = {
    "repeated_sequences": "stop_sequence = previous_sequence",
    "unreadable_calls": "unreadable",
    "negative_dwells": "departure_time_secs < arrival_time_secs",
    "backward_steps": "arrival_time_secs < previous_departure",
}


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table as a single lazy query."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def cast_with_raw_dates(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Cast a table to its registered schema, preserving each raw date string in a ``<name>_text`` column."""
    raw_dates = {f"{name}_text": col(name) for name in SCHEMAS[table_name].dates}
    return apply_schema(
        ensure_schema_columns(raw_df, table_name).withColumns(raw_dates), table_name
    )


def with_unreadable_count(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Cast a table to its registered schema and add a per-row count of times and dates that failed to parse."""
    time_columns = {name: f"{name}_secs" for name in SCHEMAS[table_name].clocks}
    date_columns = {f"{name}_text": name for name in SCHEMAS[table_name].dates}
    parse_failures = [
        f"int({raw} IS NOT NULL AND {parsed} IS NULL)"
        for raw, parsed in {**time_columns, **date_columns}.items()
    ]
    return (
        cast_with_raw_dates(raw_df, table_name)
        .withColumn("unreadable_values", expr(" + ".join(parse_failures) or "0"))
        .drop(*date_columns)
    )


def build_integrity_checks(
    feed: Mapping[str, DataFrame],
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Map each checked table of a typed feed to its rows with lookup flags and its failure conditions by check name."""
    stop_times = feed["stop_times"]
    trips = feed["trips"]
    stops = feed["stops"]
    services = (
        feed["calendar"]
        .select("service_id")
        .union(feed["calendar_dates"].select("service_id"))
    )

    flagged_calls = stop_times
    for column, reference_df, flag_column in (
        ("trip_id", trips, "unknown_trip"),
        ("stop_id", stops, "unknown_stop"),
    ):
        unmatched_ids = _find_unmatched_ids(
            stop_times, column, reference_df
        ).withColumn(flag_column, lit(True))
        flagged_calls = KeyLoad.of(stop_times, column).join(
            flagged_calls, unmatched_ids, "left"
        )
    flagged_trips = _with_match_flag(
        trips, "route_id", feed["routes"].select("route_id"), "known_route"
    )
    flagged_trips = _with_match_flag(
        flagged_trips, "service_id", services.distinct(), "known_service"
    )
    flagged_trips = _with_match_flag(
        flagged_trips,
        "shape_id",
        feed["shapes"].select("shape_id").distinct(),
        "known_shape",
    )
    flagged_trips = _with_match_flag(
        flagged_trips,
        "trip_id",
        stop_times.groupBy("trip_id").count().filter("count > 1").drop("count"),
        "ridable",
    )
    flagged_stops = _with_match_flag(
        stops, "parent_station", stops.select("stop_id"), "known_parent"
    )

    call_checks = {
        "call_unknown_trip": expr("trip_id IS NULL OR unknown_trip IS NOT NULL"),
        "call_unknown_stop": expr("stop_id IS NULL OR unknown_stop IS NOT NULL"),
        "call_untimed": expr(
            "arrival_time_secs IS NULL OR departure_time_secs IS NULL"
        ),
    }
    trip_checks = {
        "trip_unknown_route": isnull("known_route"),
        "trip_unknown_service": isnull("known_service"),
        "trip_unknown_shape": expr("shape_id IS NOT NULL AND known_shape IS NULL"),
        "trip_too_short": isnull("ridable"),
    }
    stop_checks = {
        "stop_bad_position": ~is_valid_position("stop_lon", "stop_lat"),
        "stop_unknown_parent": expr(
            "parent_station IS NOT NULL AND known_parent IS NULL"
        ),
    }
    return {
        "stop_times": (flagged_calls, call_checks),
        "trips": (flagged_trips, trip_checks),
        "routes": (feed["routes"], {"route_unnamed": isnull("route_short_name")}),
        "stops": (flagged_stops, stop_checks),
        "calendar": (
            feed["calendar"],
            {"service_bad_dates": expr("(start_date <= end_date) IS NOT TRUE")},
        ),
    }


def _with_match_flag(
    df: DataFrame, column: str, reference_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true if ``column`` matches a value in ``reference_df`` (must be distinct), else null."""
    return skew_safe_lookup_join(
        df,
        reference_df.toDF(column).withColumn(flag_column, lit(True)),
        [column],
        "left",
    )


def _find_unmatched_ids(
    df: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Materialize the distinct ``column`` values missing from ``reference_df``, usually few enough to broadcast."""
    # Force a sort-merge join: IDs compress so well that Spark would otherwise broadcast millions of reference IDs.
    flagged_ids = _with_match_flag(
        df.select(column).distinct(),
        column,
        reference_df.select(column).hint("merge"),
        "known",
    )
    return stash(flagged_ids.filter("known IS NULL").select(column))


def explode_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return each row once per failed check, with the ``check_name``."""
    failed_checks = array(
        *[when(condition, name) for name, condition in checks.items()]
    )
    return df.withColumn("check_name", explode(failed_checks)).filter(
        "check_name IS NOT NULL"
    )


def count_failures(
    failures_df: DataFrame, checked_df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Count ``bad_rows`` and ``checked_rows`` for every check, including checks with no failures."""
    counts = failures_df.agg(
        *[count_if(col("check_name") == name).alias(name) for name in checks]
    )
    total_rows = checked_df.agg(count("*")).scalar()
    return counts.unpivot([], list(checks), "check_name", "bad_rows").withColumn(
        "checked_rows", total_rows
    )


def faulty_trips(stop_times: DataFrame) -> DataFrame:
    """Return trips with duplicate sequence numbers, unparseable times or decreasing times, with a count of each."""
    time_columns = SCHEMAS["stop_times"].clocks
    parse_failed = " OR ".join(
        f"({time_column} IS NOT NULL AND {time_column}_secs IS NULL)"
        for time_column in time_columns
    )
    failure_counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in TRIP_FAILURE_CONDITIONS.items()
    ]
    return (
        group_calls_by_trip(
            stop_times.selectExpr(
                "trip_id", *TIMED_CALL_ORDER, f"{parse_failed} AS unreadable"
            )
        )
        .before(
            previous_sequence=nearest_non_null("stop_sequence"),
            previous_departure=nearest_non_null("departure_time_secs"),
        )
        .rows()
        .groupBy("trip_id")
        .agg(count("*").alias("call_count"), *failure_counts)
        .filter(" + ".join(TRIP_FAILURE_CONDITIONS) + " > 0")
    )
