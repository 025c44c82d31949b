"""Exact zone-to-zone journey totals for oversized trips, computed without enumerating the journeys.

A trip with n calls has n(n-1)/2 journeys. Consecutive calls in the same zone are first merged into a *visit*,
which stores only summary statistics of their times. Journey totals from one visit to a later one are derived from
those statistics in closed form, so the cost scales with the zones a trip connects rather than with its call pairs.

Two per-journey rules are preserved exactly by this aggregation:

* Travel time is rounded to the nearest hundredth of a minute. The rounding error depends only on the seconds
  modulo 3, so each visit counts its times by that remainder.
* Travel time is clamped to a minimum of 0. This only matters if a trip's times are non-monotonic, in which case
  only calls with identical times are merged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from linkshed.operators.timetable.calls import group_calls_by_trip
from linkshed.toolkit.ordered import (
    Fold,
    OrderedGroups,
    greatest,
    least,
    nearest_non_null,
    total,
)
from linkshed.toolkit.pairs import MAX_PAIRED_ROWS, ordered_pairs
from linkshed.toolkit.workspace import stash

ENDPOINT_COLUMNS = ("origin", "destination")
REMAINDERS = range(3)


def visit_journeys(calls: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute journey totals within each visit and from each visit to every later visit of the same trip.

    ``calls`` must contain the ``by`` columns, the stop's ``zones``, ``departs``, ``arrives`` and ``period``.
    """
    visits = stash(
        _aggregate_visits(
            _assign_visit_numbers(group_calls_by_trip(stash(calls))), by
        ).rows()
    )
    visit_columns = [name for name in visits.columns if name != "trip_id"]
    pairs = ordered_pairs(
        OrderedGroups.of(visits, ["trip_id"], ["visit", "zone"], MAX_PAIRED_ROWS),
        visit_columns,
    )
    inter_visit_pairs = pairs.filter("origin.visit < destination.visit")
    # A visit to overlapping zones has one row per zone, and its intra-visit journeys connect every pair of them.
    origins, destinations = (
        visits.select("trip_id", "visit", struct(*visit_columns).alias(endpoint))
        for endpoint in ENDPOINT_COLUMNS
    )
    intra_visit_pairs = origins.join(destinations, ["trip_id", "visit"])

    def select_journey_totals(
        df: DataFrame, total_exprs: Mapping[str, str]
    ) -> DataFrame:
        return df.selectExpr(
            *[f"origin.{name} AS {name}" for name in (*by, "period")],
            "origin.zone AS from_zone",
            "destination.zone AS to_zone",
            "origin.matches * destination.matches AS matches",
            "origin.is_first AND destination.is_last AS counts_trip",
            *[
                f"greatest({expression}, 0) AS {name}"
                for name, expression in total_exprs.items()
            ],
        )

    inter_visit_exprs = _journey_totals_sql("origin.out", "destination.in")
    intra_visit_exprs = {name: f"origin.inner_{name}" for name in inter_visit_exprs}
    return (
        select_journey_totals(inter_visit_pairs, inter_visit_exprs)
        .unionByName(select_journey_totals(intra_visit_pairs, intra_visit_exprs))
        .filter("journeys > 0")
    )


def _assign_visit_numbers(calls: OrderedGroups) -> OrderedGroups:
    """Assign each call a ``visit`` number within its trip."""
    same_zones_and_period_sql = "previous.zones = zones AND previous.period <=> period"
    same_times_sql = "previous.departs <=> departs AND previous.arrives <=> arrives"
    is_new_visit_sql = f"if({same_zones_and_period_sql} AND (runs_backwards IS NOT TRUE OR {same_times_sql}), 0, 1)"
    return (
        calls.numbered("position")
        .regroup(["trip_id"], ["position"])
        .before(
            previous=nearest_non_null("struct(zones, period, departs, arrives)"),
            latest_departure=greatest("departs"),
        )
        .overall(runs_backwards=greatest("arrives < latest_departure"))
        .map(lambda df: df.withColumn("opens_visit", expr(is_new_visit_sql)))
        .before(earlier_visits=total("opens_visit"))
        .map(
            lambda df: df.withColumn(
                "visit", expr("coalesce(earlier_visits, 0) + opens_visit")
            )
        )
    )


def _aggregate_visits(calls: OrderedGroups, by: Sequence[str]) -> OrderedGroups:
    """Aggregate departures (``out``), arrivals (``in``) and intra-visit journeys (``inner``) per visit and zone."""
    intra_visit_exprs = _journey_totals_sql("earlier", "in")
    aggregates = {
        **_time_aggregates("out", "departs"),
        **_time_aggregates("in", "arrives"),
        "inner_journeys": total(intra_visit_exprs["journeys"]),
        "inner_hundredths": total(intra_visit_exprs["hundredths"]),
        "inner_fastest_secs": least(intra_visit_exprs["fastest_secs"]),
    }

    def aggregate_calls(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {
                    name: agg.value
                    for name, agg in _time_aggregates("in", "arrives").items()
                }
            )
            .selectExpr("*", "inline(zones)")
            .groupBy("trip_id", *by, "visit", "period", "zone", "matches")
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )

    first_departure_visit = least(f"if({_count_sql('out')} > 0, visit, NULL)")
    last_arrival_visit = greatest(f"if({_count_sql('in')} > 0, visit, NULL)")
    output_exprs = (
        "* EXCEPT (first_out, last_in)",
        "visit = first_out AS is_first",
        "visit = last_in AS is_last",
    )
    return (
        calls.regroup(["trip_id", "visit"], ["position"])
        .before(**_time_aggregates("earlier", "departs"))
        .map(aggregate_calls)
        .regroup(["trip_id", "zone", "period"], ["visit"])
        .overall(first_out=first_departure_visit)
        .regroup(["trip_id", "zone"], ["visit"])
        .overall(last_in=last_arrival_visit)
        .map(lambda df: df.selectExpr(*output_exprs))
    )


def _time_aggregates(prefix: str, time_column: str) -> dict[str, Fold]:
    """Return the aggregates for a time column in seconds: count per remainder modulo 3, sum, min and max."""
    return {
        **{
            f"{prefix}_{remainder}": total(
                f"if({time_column} % 3 = {remainder}, 1D, 0D)"
            )
            for remainder in REMAINDERS
        },
        f"{prefix}_sum": total(f"coalesce({time_column}, 0D)"),
        f"{prefix}_min": least(time_column),
        f"{prefix}_max": greatest(time_column),
    }


def _count_sql(prefix: str) -> str:
    return "(" + " + ".join(f"{prefix}_{remainder}" for remainder in REMAINDERS) + ")"


def _journey_totals_sql(departure_prefix: str, arrival_prefix: str) -> dict[str, str]:
    """Build SQL expressions for the journey totals over the cross product of departures and arrivals.

    s seconds equal 5s/3 hundredths of a minute. Rounding to the nearest integer adds 1/3 when s % 3 == 1
    and subtracts 1/3 when s % 3 == 2.
    """
    total_secs_sql = f"{_count_sql(departure_prefix)} * {arrival_prefix}_sum - {_count_sql(arrival_prefix)} * {departure_prefix}_sum"
    rounding_correction_sql = " + ".join(
        f"{departure_prefix}_{remainder} * ({arrival_prefix}_{(remainder + 1) % 3} - {arrival_prefix}_{(remainder + 2) % 3})"
        for remainder in REMAINDERS
    )
    return {
        "journeys": f"{_count_sql(departure_prefix)} * {_count_sql(arrival_prefix)}",
        "hundredths": f"(5 * ({total_secs_sql}) + {rounding_correction_sql}) / 3",
        "fastest_secs": f"{arrival_prefix}_min - {departure_prefix}_max",
    }
