"""Operations on trip calls (stop times): ordering, stop pairs, stop patterns and trip spans."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    zip_with,
)

from linkshed.functions.days import (
    DAYS,
    DAY_TYPES,
    day_type_flags,
    pack_days,
    unpack_days,
)
from linkshed.functions.measures import clip_at_zero, travel_minutes
from linkshed.operators.timetable.service import filter_named_route_trips
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.ordered import (
    OrderedGroups,
    get_group_limit,
    nearest_non_null,
    nulls_last_fields,
)
from linkshed.toolkit.pairs import MAX_PAIRED_ROWS, ordered_pairs
from linkshed.toolkit.sizing import KeyLoad, repartition_by_size, row_count
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, save_with_metrics, stash

# Real feeds contain duplicate sequence numbers, so the remaining columns act as tiebreakers.
TIMED_CALL_ORDER = (
    "stop_sequence",
    "arrival_time_secs",
    "stop_id",
    "departure_time_secs",
)
BOARDING_RULES = ("pickup_type", "drop_off_type")
CALL_ORDER = TIMED_CALL_ORDER + BOARDING_RULES
CALL_COLUMNS = (
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time_secs",
    "departure_time_secs",
    *BOARDING_RULES,
)


def is_boarding_allowed(rule: Column) -> Column:
    """Check whether a pickup or drop-off type lets passengers on or off. In GTFS only 1 forbids it."""
    return ~rule.eqNullSafe(1)


def join_stop_times_to_trips(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Join calls to the given trips, keeping all trip columns.

    Spark estimates a join's size as the product of its inputs, so it would treat the week's trips as larger than the
    calls. Materializing the trips gives accurate size statistics, so they are broadcast only if they fit within the
    session's threshold.
    """
    return KeyLoad.of(stop_times, "trip_id").join(
        stop_times.select(*CALL_COLUMNS), stash(trips)
    )


def filter_calls_by_trips(
    calls: DataFrame, trips: DataFrame, *trip_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``calls`` that belong to the given trips, and those trips with their ``trip_columns``.

    Calls are filtered before any partitioning, packing or sorting. The trips are materialized so that Spark chooses
    join strategies from their actual size.
    """
    trips = stash(trips.select("trip_id", *trip_columns))
    return calls.join(trips, "trip_id", "left_semi"), trips


def prepare_calls_for_pairing(
    calls: DataFrame, trips: DataFrame, *trip_columns: str
) -> tuple[OrderedGroups, DataFrame]:
    """Filter as in :func:`filter_calls_by_trips`, order the calls and split off trips too long to pair in one task.

    The maximum trip length is collected in the job that materializes the trips. Calls are counted before the join,
    so only the counts are shuffled.
    """
    total_calls = row_count(calls)
    call_counts = repartition_by_size(
        calls.groupBy("trip_id").agg(count("*").alias("_calls")), total_calls, "trip_id"
    )
    trips, max_trip_length = save_with_metrics(
        stash,
        trips.select("trip_id", *trip_columns).join(call_counts, "trip_id"),
        "coalesce(max(_calls), 0)",
    )
    limit = min(MAX_PAIRED_ROWS, get_group_limit(calls))
    within_limit = col("_calls") <= limit
    regular, oversized = (
        calls.join(
            repartition_by_size(trips.filter(condition), total_calls, "trip_id"),
            "trip_id",
            "left_semi",
        )
        for condition in (within_limit, ~within_limit)
    )
    order_columns = tuple(column for column in CALL_ORDER if column in calls.columns)
    groups = OrderedGroups(
        ("trip_id",),
        order_columns,
        regular,
        oversized if max_trip_length > limit else None,
        total_calls,
    )
    return groups, trips.drop("_calls")


def join_trip_columns(
    calls: DataFrame, trips: DataFrame, *trip_columns: str
) -> DataFrame:
    """Inner join ``trip_columns`` onto ``calls``, materializing the trips so Spark plans from their actual size."""
    return calls.join(stash(trips.select("trip_id", *trip_columns)), "trip_id")


def weekly_timetable(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every call of the week's trips with its route and day flags, including duplicate and untimed calls."""
    route_columns = ("route_id", "route_short_name", "route_type")
    return join_stop_times_to_trips(stop_times, trips).select(
        *CALL_COLUMNS, *route_columns, "service_id", "direction_id", *DAYS, *DAY_TYPES
    )


def group_calls_by_trip(
    calls: DataFrame, stop_times: DataFrame | None = None, limit: int | None = None
) -> OrderedGroups:
    """Group ``calls`` by trip, ordered by whichever ``CALL_ORDER`` columns are present.

    If the calls are a subset of ``stop_times``, pass it to measure trip lengths without running the upstream joins.
    """
    order_columns = [column for column in CALL_ORDER if column in calls.columns]
    return OrderedGroups.of(
        calls, ["trip_id"], order_columns, limit, sized_by=stop_times
    )


def order_trip_calls(stop_times: DataFrame) -> DataFrame:
    """Return the calls with ``call_number``, a consecutive 1-based row number within each trip."""
    numbered = (
        group_calls_by_trip(stop_times.select(*CALL_COLUMNS))
        .numbered("call_number")
        .rows()
    )
    return numbered.withColumn("call_number", col("call_number").cast("int"))


def stop_pairs(
    stop_times: DataFrame,
    trips: DataFrame,
    stop_details: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Pair each call on a named route with every later call of the same trip, and compute the travel time.

    Both options are applied before the expansion to avoid shuffling the much larger set of pairs. ``stop_details``
    has one row per ``stop_id``; its other columns are added for both origin and destination. ``arrange`` partitions
    or sorts by route while each trip is still one row.
    """
    trip_routes = filter_named_route_trips(trips).withColumn("day_pattern", pack_days())
    calls, detail_columns = stop_times.select(*CALL_COLUMNS), []
    calls, trip_routes = prepare_calls_for_pairing(
        calls, trip_routes, "route_short_name", "route_type", "day_pattern"
    )
    fields = ["stop_id", "arrival_time_secs", "departure_time_secs", *BOARDING_RULES]
    packed_trips = calls.packed(fields, trip_routes)
    if stop_details is not None:
        packed_trips, detail_columns = (
            _with_stop_details(packed_trips, fields, stop_details),
            stop_details.drop("stop_id").columns,
        )
        if calls.oversized is not None:
            calls = replace(
                calls, oversized=calls.oversized.join(stop_details, "stop_id", "left")
            )
    minutes = travel_minutes(
        col("origin.departure_time_secs"), col("destination.arrival_time_secs")
    )
    return (
        ordered_pairs(
            calls, [*fields, *detail_columns], trip_routes, arrange, packed_trips
        )
        .withColumns({"travel_time": minutes, **unpack_days("day_pattern")})
        .withColumns(day_type_flags())
        .selectExpr(
            "origin.stop_id AS from_stop_id",
            "destination.stop_id AS to_stop_id",
            "origin.pickup_type AS pickup_from",
            "destination.drop_off_type AS drop_off_to",
            "trip_id",
            "route_short_name",
            "route_type",
            "travel_time",
            *DAYS,
            *DAY_TYPES,
            *[f"origin.{name} AS from_{name}" for name in detail_columns],
            *[f"destination.{name} AS to_{name}" for name in detail_columns],
        )
    )


def _with_stop_details(
    packed_trips: DataFrame, fields: list[str], stop_details: DataFrame
) -> DataFrame:
    """Enrich each struct in a packed trip's ``members`` array with stop details, keeping its ``fields``.

    Details are looked up once per distinct stop pattern, so they are not shuffled with every call. This also
    co-locates trips with the same pattern, which makes their pairs compress well.
    """
    packed_trips = stash(packed_trips)
    detail_columns = stop_details.drop("stop_id").columns

    def hash_pattern(stops_column: str) -> Column:
        return unhex(sha2(to_json(stops_column), 256)).alias("_pattern")

    def merge_structs(call: Column, stop: Column) -> Column:
        return struct(
            *[call[name].alias(name) for name in fields],
            *[stop[name].alias(name) for name in detail_columns],
        )

    patterns = (
        packed_trips.selectExpr("members.stop_id AS stops")
        .distinct()
        .select("stops", hash_pattern("stops"))
        .selectExpr("_pattern", "posexplode(stops) AS (_position, stop_id)")
        .join(stop_details, "stop_id", "left")
        .groupBy("_pattern")
        .agg(collect_list(struct("_position", *detail_columns)).alias("_stops"))
        .withColumn(
            "_stops",
            expr("array_sort(_stops, (one, other) -> one._position - other._position)"),
        )
    )
    enriched = skew_safe_lookup_join(
        packed_trips.select("*", hash_pattern("members.stop_id")),
        patterns.hint("merge"),
        ["_pattern"],
        "left",
    )
    return enriched.withColumn(
        "members", zip_with("members", "_stops", merge_structs)
    ).drop("_pattern", "_stops")


def fill_missing_times(stop_times: DataFrame) -> DataFrame:
    """Linearly interpolate missing times by call position between the nearest timed calls.

    A call with only an arrival or a departure uses it for both. Times before the first or after the last timed call
    remain null.
    """
    arrival = "coalesce(arrival_time_secs, departure_time_secs)"
    departure = "coalesce(departure_time_secs, arrival_time_secs)"
    timed_call_number = f"if({arrival} IS NULL, NULL, call_number)"
    calls_with_bounds = (
        group_calls_by_trip(stop_times.select("trip_id", *TIMED_CALL_ORDER))
        .numbered("call_number")
        .regroup(["trip_id"], ["call_number"])
        .before(
            from_call=nearest_non_null(timed_call_number),
            from_secs=nearest_non_null(departure),
        )
        .after(
            to_call=nearest_non_null(timed_call_number),
            to_secs=nearest_non_null(arrival),
        )
        .rows()
    )
    numerator = "(to_secs - from_secs) * (call_number - from_call)"
    denominator = "(to_call - from_call)"
    # Subtracting the positive remainder gives floor division even when times decrease.
    estimate = f"from_secs + ({numerator} - pmod({numerator}, {denominator})) div {denominator}"
    return calls_with_bounds.withColumn(
        "estimate", expr(estimate).cast("int")
    ).selectExpr(
        "trip_id",
        "int(call_number) AS call_number",
        "stop_id",
        "stop_sequence",
        f"coalesce({arrival}, estimate) AS arrival_time_secs",
        f"coalesce({departure}, estimate) AS departure_time_secs",
        f"{arrival} IS NULL AND estimate IS NOT NULL AS estimated",
    )


def trip_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's distinct stop patterns, with the count and share of its trips that follow each."""
    patterns = checkpoint(
        stop_times.filter("stop_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            expr(
                "sort_array(collect_set(struct(stop_sequence, stop_id))).stop_id AS stop_ids"
            )
        )
        .join(trips, "trip_id")
        .groupBy("route_id", "stop_ids")
        .agg(F.min("trip_id").alias("first_trip_id"), count("*").alias("trip_count"))
    )
    return with_group_aggregates(
        patterns, ["route_id"], route_trips=F.sum("trip_count")
    ).selectExpr(
        "route_id",
        "first_trip_id",
        "stop_ids",
        "trip_count",
        "trip_count / route_trips AS route_share",
    )


def sortable_call_struct() -> Column:
    """Build a struct of call fields that sorts in call order."""
    return struct(*nulls_last_fields(TIMED_CALL_ORDER))


def first_last_call_aggs(call: Column) -> list[Column]:
    """Build aggregates for a trip's ``first`` and ``last`` call from a :func:`sortable_call_struct` column."""
    return [F.min(call).alias("first"), F.max(call).alias("last")]


def trip_span_columns() -> list[Column]:
    """Derive a trip's first and last stops, start, end and duration from :func:`first_last_call_aggs`."""
    start = col("first.departure_time_secs")
    end = col("last.arrival_time_secs")
    return [
        col("first.stop_id").alias("first_stop_id"),
        col("last.stop_id").alias("last_stop_id"),
        start.alias("start_secs"),
        end.alias("end_secs"),
        clip_at_zero(end - start).alias("duration_secs"),
    ]


def trip_spans(stop_times: DataFrame) -> DataFrame:
    """Return each trip's count of distinct sequence numbers, first and last stops, and duration.

    Sequence numbers are counted with 64-bit bitmaps, so the distinct count needs no extra pass over the calls.
    """

    def aggregate_spans(calls: DataFrame) -> DataFrame:
        return (
            calls.select(
                "trip_id", "stop_sequence", sortable_call_struct().alias("call")
            )
            .groupBy("trip_id", shiftright("stop_sequence", 6))
            .agg(
                expr("bit_or(shiftleft(1L, stop_sequence & 63)) AS seen"),
                *first_last_call_aggs(col("call")),
            )
            .groupBy("trip_id")
            .agg(
                expr("coalesce(sum(bit_count(seen)), 0) AS call_count"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            )
            .select("trip_id", "call_count", *trip_span_columns())
        )

    trip_groups = group_calls_by_trip(stop_times.select("trip_id", *TIMED_CALL_ORDER))
    return trip_groups.bounded(row_count(stop_times)).map(aggregate_spans).rows()
