"""Exact aggregation of stop-to-stop journeys between zones.

A trip with n calls has n(n-1)/2 journeys, so they are never materialized or shuffled. A normal-sized trip is
collected into one row of arrays, and its journeys are exploded in generated code directly into a partial aggregate.
Oversized trips are aggregated in closed form by :mod:`linkshed.operators.connections.visits`.

Any trip that connects two zones has a journey from its first departure in the origin to its last arrival in the
destination. Counting only that journey gives the distinct trip count without a distinct aggregate.

Sums are integers stored as doubles, so they are exact regardless of summation order and cannot overflow.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    flatten,
    floor,
    lit,
    struct,
    transform,
    when,
)

from linkshed.functions.measures import seconds_to_centiminutes
from linkshed.operators.connections.visits import visit_journeys
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable.calls import (
    CALL_ORDER,
    TIMED_CALL_ORDER,
    is_boarding_allowed,
    prepare_calls_for_pairing,
)
from linkshed.toolkit.sizing import KeyLoad, get_rows_per_task

ADDITIVE_TOTALS = ("trips", "journeys", "hundredths")


@dataclass(frozen=True)
class JourneyRules:
    """Filtering and grouping rules for journeys. Each method takes a call as a struct column."""

    needs_times: bool = True
    obeys_boarding_rules: bool = False
    by_hour: bool = False

    def departs(self, call: Column) -> Column:
        """Return the departure time in seconds, or null if a journey cannot start at this call."""
        return self._time(call.departure_time_secs, call, "pickup_type")

    def arrives(self, call: Column) -> Column:
        """Return the arrival time in seconds, or null if a journey cannot end at this call."""
        return self._time(call.arrival_time_secs, call, "drop_off_type")

    def period(self, call: Column) -> Column:
        """Return the time bucket used to group journeys that start at this call."""
        return (
            floor(call.departure_time_secs / 3600).cast("int")
            if self.by_hour
            else lit(0)
        )

    def _time(self, secs: Column, call: Column, boarding_field: str) -> Column:
        secs = secs if self.needs_times else lit(0)
        return (
            when(is_boarding_allowed(call[boarding_field]), secs)
            if self.obeys_boarding_rules
            else secs
        )


TIMED_RULES = JourneyRules()
HOURLY_RULES = JourneyRules(by_hour=True)
TIMES_OPTIONAL_RULES = JourneyRules(needs_times=False)
BOARDABLE_RULES = JourneyRules(obeys_boarding_rules=True)


def journey_totals(
    stop_times: DataFrame,
    trips: DataFrame,
    zoning: Zoning,
    by: Sequence[str],
    rules: JourneyRules = TIMED_RULES,
) -> DataFrame:
    """Aggregate journeys by the ``by`` columns of ``trips``, labelled origin and destination zone, and ``period``.

    ``trips`` counts distinct trips, ``journeys`` counts call pairs (once per match of either stop), ``hundredths``
    is their total travel time in hundredths of a minute, and ``fastest_minutes`` is the minimum travel time.
    The first three are additive across disjoint sets of trips.
    """
    call_columns = CALL_ORDER if rules.obeys_boarding_rules else TIMED_CALL_ORDER
    calls, trips = prepare_calls_for_pairing(
        stop_times.select("trip_id", *call_columns), trips, *by
    )
    stop_key_load = KeyLoad.of(stop_times, "stop_id")
    calls = calls.map(lambda df: stop_key_load.join(df, zoning.stops))

    journeys = _explode_journeys(
        _to_parallel_arrays(calls.packed(["zones"], trips), by, rules), by
    )
    if calls.oversized is not None:
        call = struct(*call_columns)
        time_columns = {
            "departs": rules.departs(call),
            "arrives": rules.arrives(call),
            "period": rules.period(call),
        }
        journeys = journeys.unionByName(
            visit_journeys(
                calls.oversized.join(trips, "trip_id").withColumns(time_columns), by
            )
        )

    totals = journeys.groupBy(*by, "from_zone", "to_zone", "period").agg(
        count_if("counts_trip").alias("trips"),
        F.sum(col("matches") * col("journeys")).alias("journeys"),
        F.sum(col("matches") * col("hundredths")).alias("hundredths"),
        (seconds_to_centiminutes(F.min("fastest_secs")) / 100).alias("fastest_minutes"),
    )
    return zoning.label_ends(
        totals, many=stop_key_load.size > get_rows_per_task(totals)
    )


def _to_parallel_arrays(
    packed_trips: DataFrame, by: Sequence[str], rules: JourneyRules
) -> DataFrame:
    """Convert each packed trip to parallel arrays with one entry per call and zone of its stop.

    Trips with the same terminal zones are then co-located so that partial aggregation combines their journeys
    within one task. Spark splits any skewed partitions of that shuffle.
    """

    def build_zone_entries(call: Column, position: Column) -> Column:
        departure_secs = rules.departs(call)
        arrival_secs = rules.arrives(call)
        period = rules.period(call).alias("period")
        return transform(
            call.zones,
            lambda zone_match: struct(
                position.alias("position"),
                zone_match.matches.alias("matches"),
                departure_secs.alias("departs"),
                arrival_secs.alias("arrives"),
                when(
                    departure_secs.isNotNull(),
                    struct(zone_match.zone.alias("zone"), period),
                ).alias("origin"),
                when(arrival_secs.isNotNull(), zone_match.zone).alias("destination"),
            ),
        )

    # Keep the arrays non-nullable, or Spark would add a null check that recomputes them.
    return (
        packed_trips.withColumn(
            "entries",
            coalesce(flatten(transform("members", build_zone_entries)), array()),
        )
        .selectExpr(
            *by,
            "entries.position AS positions",
            "entries.matches AS matches",
            "entries.departs AS departures",
            "entries.arrives AS arrivals",
            "entries.origin AS origins",
            "entries.destination AS destinations",
            "xxhash64(element_at(members, 1).zones, element_at(members, -1).zones) AS corridor",
        )
        .hint("rebalance", *by, "corridor")
    )


def _explode_journeys(packed_trips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode packed trips into one row per journey, from the call at index ``i`` to the call at index ``j``."""
    is_first_sql = "transform(origins, (origin, i) -> array_position(origins, origin) = i + 1) AS is_first"
    is_last_sql = "reverse(transform(backwards, (zone, j) -> array_position(backwards, zone) = j + 1)) AS is_last"
    duration_secs = expr("greatest(arrivals[j] - departures[i], 0)")
    # Use outer explodes, or Spark would recompute the arrays to check whether they are empty.
    return (
        packed_trips.selectExpr("*", "reverse(destinations) AS backwards")
        .selectExpr("*", is_first_sql, is_last_sql)
        .selectExpr("*", "posexplode_outer(origins) AS (i, origin)")
        .filter("origin IS NOT NULL")
        .selectExpr("*", "posexplode_outer(destinations) AS (j, to_zone)")
        .filter("to_zone IS NOT NULL AND positions[i] < positions[j]")
        .select(
            *by,
            col("origin.zone").alias("from_zone"),
            "to_zone",
            "origin.period",
            expr("matches[i] * matches[j] AS matches"),
            expr("is_first[i] AND is_last[j] AS counts_trip"),
            lit(1.0).alias("journeys"),
            seconds_to_centiminutes(duration_secs).cast("double").alias("hundredths"),
            duration_secs.alias("fastest_secs"),
        )
    )
