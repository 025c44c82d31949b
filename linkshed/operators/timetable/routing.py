"""Routing with transfers within a single service day.

A call is one ``stop_times`` row. A ride goes from one call to a later call of the same trip whose arrival is no
earlier than the first call's departure. Running minima over each trip avoid materializing every ride.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linkshed.graphs.messages import Graph
from linkshed.operators.timetable.best_times import IMPROVED_CONDITION, BestTimes
from linkshed.operators.timetable.calls import (
    TIMED_CALL_ORDER,
    group_calls_by_trip,
    filter_calls_by_trips,
)
from linkshed.operators.timetable.service import filter_named_route_trips
from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.ordered import OrderedGroups, greatest, least
from linkshed.toolkit.pairs import MAX_PAIRED_ROWS, ordered_pairs
from linkshed.toolkit.workspace import (
    PARTITIONS_SETTING,
    checkpoint,
    save_with_metrics,
    stash,
)

# The best times hold a row per origin for each stop, so keep the number of stops per partition low.
STOPS_PER_PARTITION = 2000
# Ride count of the earliest arrival, with ties broken by fewest rides. Packing both into one bigint avoids a sort.
MIN_RIDES_EXPR = "int(min(shiftleft(bigint(secs), 32) + rides) % 4294967296) AS rides"


def _prepare_routing_calls(
    stop_times: DataFrame, trips: DataFrame, limit: int | None = None
) -> OrderedGroups:
    """Group named routes' calls by trip, with ``position``, non-null ``stop_id``, ``arrives`` and ``departs``."""
    calls, _ = filter_calls_by_trips(
        stop_times.select("trip_id", *TIMED_CALL_ORDER).filter("stop_id IS NOT NULL"),
        filter_named_route_trips(trips),
    )
    columns = (
        "trip_id",
        "position",
        "stop_id",
        "arrival_time_secs AS arrives",
        "departure_time_secs AS departs",
    )
    return (
        group_calls_by_trip(calls, limit=limit)
        .numbered("position")
        .map(lambda df: df.selectExpr(*columns))
        .regroup(["trip_id"], ["position"])
    )


def earliest_arrival(
    stop_times: DataFrame, trips: DataFrame, start_stop: str, start_secs: int
) -> DataFrame:
    """Return the earliest arrival time in seconds at each stop from ``start_stop``, allowing any number of rides.

    Each iteration adds one ride from the stops whose arrival time improved in the previous one. The timetable is
    materialized once, and only the per-stop arrival times are carried between iterations.
    """
    calls = _get_calls_in_window(stop_times, trips, start_secs)
    start_columns = (
        lit(0).alias("origin"),
        lit(start_stop).alias("stop_id"),
        lit(start_secs).alias("secs"),
    )
    best_times, improved_count = _merge_best_times(
        None, stop_times.sparkSession.range(1, numPartitions=1).select(*start_columns)
    )
    with _prepare_ride_step(calls) as expand_frontier:
        while improved_count:
            best_times, improved_count = _merge_best_times(
                best_times, expand_frontier(best_times)
            )
    return best_times.selectExpr("stop_id", "secs AS arrival_secs")


def journey_times(
    stop_times: DataFrame,
    trips: DataFrame,
    places: DataFrame,
    walks: DataFrame,
    start_secs: int,
    budget_secs: int,
) -> DataFrame:
    """Return the minimum ``travel_secs`` within the time budget from each ``origin`` to every other ``place``.

    ``rides`` is the fewest rides that achieve that time. ``places`` maps each ``place`` to its ``stop_id`` values.
    A journey starts and ends with a ride, and between two rides it may use one of ``walks``, from ``stop_id`` to
    ``to_stop_id`` in ``walk_secs``. All origins are processed together, one ride per iteration, using only the
    calls within the time budget.
    """
    calls = _get_calls_in_window(
        stop_times, trips, start_secs, start_secs + budget_secs
    )
    served_stops = calls.rows().selectExpr("stop_id AS to_stop_id")
    walks = stash(walks.join(served_stops, "to_stop_id", "left_semi"))
    num_partitions = min(
        places.count() // STOPS_PER_PARTITION + 2,
        int(places.sparkSession.conf.get(PARTITIONS_SETTING)),
    )
    start_times = places.selectExpr(
        "place AS origin", "stop_id", f"{start_secs:d} AS secs"
    ).distinct()
    with _prepare_ride_step(calls) as expand_frontier, BestTimes(
        num_partitions
    ) as arrival_times, BestTimes(num_partitions) as ready_times:
        frontier, _ = ready_times.improve(start_times)
        for ride_count in count(1):
            improved_arrivals = arrival_times.improve(
                expand_frontier(frontier), ride_count
            )[0].select("origin", "stop_id", "secs")
            walk_arrivals = improved_arrivals.join(walks, "stop_id").selectExpr(
                "origin", "to_stop_id", "secs + walk_secs"
            )
            within_budget = improved_arrivals.union(walk_arrivals).filter(
                col("secs") <= start_secs + budget_secs
            )
            frontier, improved_count = ready_times.improve(
                within_budget.groupBy("origin", "stop_id").agg(
                    F.min("secs").alias("secs")
                )
            )
            if not improved_count:
                break
    return (
        arrival_times.history()
        .join(places, "stop_id")
        .filter("origin != place")
        .groupBy("origin", "place")
        .agg(expr(f"min(secs) - {start_secs:d} AS travel_secs"), expr(MIN_RIDES_EXPR))
    )


def _get_calls_in_window(
    stop_times: DataFrame, trips: DataFrame, start_secs: int, end_secs: int = 2**31 - 1
) -> OrderedGroups:
    in_window = col("arrives").between(start_secs, end_secs) | col("departs").between(
        start_secs, end_secs
    )
    arrives = when(col("arrives") <= end_secs, col("arrives"))
    return _prepare_routing_calls(stop_times, trips).map(
        lambda df: stash(df.filter(in_window).withColumn("arrives", arrives))
    )


def _merge_best_times(
    previous_times: DataFrame | None, candidate_times: DataFrame
) -> tuple[DataFrame, int]:
    """Return the minimum ``secs`` and its previous value (``was``) per origin and stop, and the improved row count."""
    all_times = candidate_times.withColumn("was", lit(None).cast("int"))
    all_times = (
        all_times
        if previous_times is None
        else all_times.unionByName(previous_times.withColumn("was", col("secs")))
    )
    best_times = all_times.groupBy("origin", "stop_id").agg(
        F.min("secs").alias("secs"), F.min("was").alias("was")
    )
    return save_with_metrics(checkpoint, best_times, f"count_if({IMPROVED_CONDITION})")


@contextmanager
def _prepare_ride_step(
    calls: OrderedGroups,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield :func:`_expand_frontier` bound to calls pre-partitioned by stop and by trip, to avoid reshuffling them."""
    arrivals = (
        calls.rows()
        .selectExpr("trip_id AS src", "stop_id AS dst", "position", "arrives")
        .dropna()
    )
    with ExitStack() as stack:

        def build_departure_graph(df: DataFrame) -> Graph:
            departures = df.selectExpr(
                "stop_id AS src", "trip_id AS dst", "position", "departs"
            ).dropna()
            return stack.enter_context(Graph(None, departures))

        departure_graphs = [
            build_departure_graph(df)
            for df in (calls.ordinary, calls.oversized)
            if df is not None
        ]
        yield partial(
            _expand_frontier,
            departure_graphs,
            stack.enter_context(Graph(None, arrivals)),
        )


def _expand_frontier(
    departures: list[Graph], arrivals: Graph, ready: DataFrame
) -> DataFrame:
    """Return the earliest arrival ``secs`` per ``origin`` and stop, using only newly reachable departures.

    ``departures`` holds the graph for ordinary trips, followed by the graph for oversized trips if there are any.
    Boarding a trip at a later stop only helps if its times are non-monotonic, so most trips are traversed once.
    """
    frontier = ready.filter(IMPROVED_CONDITION).selectExpr(
        "origin", "stop_id AS node", "secs", "was"
    )

    def find_boardings(departure_graph: Graph) -> DataFrame:
        newly_reachable = departure_graph.send(frontier).filter(
            "departs >= secs AND (departs >= was) IS NOT TRUE"
        )
        return newly_reachable.selectExpr(
            "origin", "node AS trip_id", "position", "departs"
        )

    boardings = OrderedGroups(
        ("trip_id", "origin"), ("position",), *map(find_boardings, departures)
    )
    earliest_boardings = (
        boardings.before(sooner=least("departs"))
        .rows()
        .filter("(departs >= sooner) IS NOT TRUE")
        .selectExpr(
            "origin", "trip_id AS node", "position AS boarded_at", "departs AS boarded"
        )
    )
    return (
        arrivals.send(earliest_boardings)
        .filter("position > boarded_at AND arrives >= boarded")
        .groupBy("origin", col("node").alias("stop_id"))
        .agg(F.min("arrives").alias("secs"))
    )


def one_transfer_to_hub(
    stop_times: DataFrame,
    trips: DataFrame,
    hub_stop: str,
    min_wait_secs: int,
    max_wait_secs: int,
) -> DataFrame:
    """Return each stop's shortest time to ``hub_stop``, direct and with at most one transfer within the wait limits."""
    calls = (
        _prepare_routing_calls(stop_times, trips, MAX_PAIRED_ROWS)
        .before(latest_departure=greatest("departs"))
        .overall(runs_backwards=greatest("arrives < latest_departure"))
        .map(lambda df: stash(df.drop("latest_departure")))
    )
    is_not_hub = col("stop_id") != hub_stop

    # Search backwards from the hub: final legs, then arrivals that can transfer to one, then legs to those arrivals.
    calls_with_hub_arrival = calls.map(
        lambda df: df.withColumn("finish", when(~is_not_hub, col("arrives")))
    )
    final_legs = stash(
        _compute_earliest_finish(calls_with_hub_arrival).filter(is_not_hub)
    )
    calls_with_transfer = calls.map(
        lambda df: stash(
            _with_best_transfer(df, final_legs, min_wait_secs, max_wait_secs)
        )
    )
    first_legs = _compute_earliest_finish(calls_with_transfer).filter(is_not_hub)
    return (
        final_legs.withColumn("direct", lit(True))
        .unionByName(first_legs.withColumn("direct", lit(False)))
        .groupBy("stop_id")
        .agg(
            expr("min(if(direct, finish - departs, NULL)) AS direct_secs"),
            expr("min(finish - departs) AS best_secs"),
        )
    )


def _compute_earliest_finish(calls: OrderedGroups) -> DataFrame:
    """Return the minimum ``finish`` over the calls reachable from each departure on the same trip.

    On trips with monotonic times every later call is reachable, so a running minimum is enough.
    The few non-monotonic trips are checked pairwise.
    """
    monotonic_rides = (
        calls.map(lambda df: df.filter("runs_backwards IS NOT TRUE"))
        .after(onward=least("finish"))
        .rows()
    )
    non_monotonic_calls = calls.map(lambda df: df.filter("runs_backwards"))
    non_monotonic_rides = (
        ordered_pairs(non_monotonic_calls, ["stop_id", "arrives", "departs", "finish"])
        .filter("origin.departs <= destination.arrives")
        .groupBy("trip_id", "origin.stop_id", "origin.departs")
        .agg(F.min("destination.finish"))
    )
    rides = monotonic_rides.selectExpr(
        "trip_id", "stop_id", "departs", "onward AS finish"
    ).union(non_monotonic_rides)
    return rides.filter("departs IS NOT NULL AND finish IS NOT NULL")


def _with_best_transfer(
    calls: DataFrame, rides: DataFrame, min_wait_secs: int, max_wait_secs: int
) -> DataFrame:
    """Add to each call the minimum ``finish`` over the ``rides`` that an arriving passenger can transfer to.

    Transfers to the same trip are not allowed, but this only matters for trips with non-monotonic times; on other
    trips it is equivalent to staying on board. Arrivals at a stop in the same second can therefore share a result,
    and only the top two trips per departure second are needed. With time bucketed by the width of the wait window,
    the join size is bounded by the number of distinct seconds, even at the busiest stop.
    """
    bucket_secs = max_wait_secs - min_wait_secs + 1
    transfer_candidates = (
        rides.groupBy(
            "stop_id", col("departs").alias("leaves"), col("trip_id").alias("next_trip")
        )
        .agg(F.min("finish").alias("finish"))
        .withColumn(
            "choice",
            expr(
                "row_number() OVER (PARTITION BY stop_id, leaves ORDER BY finish, next_trip)"
            ),
        )
        .filter("choice <= 2")
        .selectExpr(
            "*",
            f"explode(array(leaves div {bucket_secs} - 1, leaves div {bucket_secs})) AS slot",
        )
    )
    join_keys = ["stop_id", "arrives", "barred_trip"]
    calls = calls.withColumn("barred_trip", expr("if(runs_backwards, trip_id, NULL)"))
    best_transfers = (
        calls.select(*join_keys)
        .distinct()
        .withColumn("slot", expr(f"(arrives + {min_wait_secs:d}) div {bucket_secs}"))
        .join(transfer_candidates.hint("merge"), ["stop_id", "slot"])
        .filter(
            f"leaves - arrives BETWEEN {min_wait_secs:d} AND {max_wait_secs:d} AND NOT next_trip <=> barred_trip"
        )
        .groupBy(*join_keys)
        .agg(F.min("finish").alias("finish"))
    )
    return join_null_safe(calls, best_transfers, join_keys, "left").drop("barred_trip")
