"""Three-stage rollup of journeys into the summary of direct connections between localities.

The stages cannot be merged. Travel times are averaged over journeys, then over day patterns with equal weight, and
only then compared across routes. Trips per day is the median over day patterns, summed across routes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor

from linkshed.functions.days import (
    DAYS,
    DAY_TYPES,
    day_type_flags,
    pack_days,
    unpack_days,
)
from linkshed.functions.measures import whole_minutes
from linkshed.operators.connections.journeys import (
    ADDITIVE_TOTALS,
    TIMED_RULES,
    JourneyRules,
    journey_totals,
)
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable import service
from linkshed.toolkit.ordered import OrderedGroups, get_group_limit, total
from linkshed.toolkit.sizing import repartition_by_size
from linkshed.toolkit.statistics import middle_values
from linkshed.toolkit.workspace import stash

CODE_COLUMNS = ("from_loc_code", "to_loc_code")
ENDPOINT_COLUMNS = (*CODE_COLUMNS, "from_locality", "to_locality")
ROUTE_COLUMNS = ("route_type", "route_short_name")
PATTERN_KEY = (*ROUTE_COLUMNS, *ENDPOINT_COLUMNS, "day_pattern")
SUMMARY_KEY = ("route_type", *ENDPOINT_COLUMNS, *DAY_TYPES)
# SUMMARY_KEY with the most selective column first, since Spark only compares the leading sort column cheaply.
SORT_KEY = (*ENDPOINT_COLUMNS, "route_type", *DAY_TYPES)
TIME_MEASURES = ("travel_time_min", "travel_time_max", "travel_time_median")
SUMMARY_MEASURES = ("number_of_routes", "number_of_trips_per_day", *TIME_MEASURES)
MEAN_MINUTES_SQL = "hundredths / (100 * journeys)"
# Approximate number of sort and aggregation buffers holding each row when one task runs all stages.
COPIES_IN_MEMORY = 8


def pattern_totals(
    stop_times: DataFrame,
    trips: DataFrame,
    zoning: Zoning,
    rules: JourneyRules = TIMED_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute additive journey totals per named route, locality pair, day pattern and any extra ``by`` columns."""
    trips = service.filter_named_route_trips(trips).withColumn(
        "day_pattern", pack_days()
    )
    totals = journey_totals(
        stop_times, trips, zoning, [*by, *ROUTE_COLUMNS, "day_pattern"], rules
    )
    return totals.select(*by, *PATTERN_KEY, *ADDITIVE_TOTALS)


def add_up(totals: DataFrame) -> DataFrame:
    """Sum :func:`pattern_totals` results computed over disjoint sets of trips."""
    return totals.groupBy(*PATTERN_KEY).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_TOTALS]
    )


def od_by_day_pattern(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stage 1: compute the distinct trip count and mean travel time per route, locality pair and day pattern."""
    return (
        totals.withColumns(unpack_days("day_pattern"))
        .withColumns(day_type_flags())
        .selectExpr(
            *by,
            *ROUTE_COLUMNS,
            *ENDPOINT_COLUMNS,
            *DAYS,
            *DAY_TYPES,
            "trips AS number_of_trips",
            f"{MEAN_MINUTES_SQL} AS travel_time",
        )
    )


def od_by_route(pattern_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stage 2: compute each route's median trip count and unweighted mean time over patterns with the same day types."""
    return (
        pattern_stats.withColumn(
            "middle",
            middle_values([*SORT_KEY, *by, "route_short_name"], "number_of_trips"),
        )
        .groupBy(*by, *ROUTE_COLUMNS, *ENDPOINT_COLUMNS, *DAY_TYPES)
        .agg(
            avg("middle").alias("number_of_trips"),
            avg("travel_time").alias("travel_time"),
        )
    )


def od_by_mode(
    route_stats: DataFrame, by: Sequence[str] = (), skip_skew_handling: bool = False
) -> DataFrame:
    """Stage 3: compute the route count, total trips and min/max/median travel time per route type, unrounded.

    Unless ``skip_skew_handling`` is set, locality pairs with very many routes are ranked in chunks.
    """
    group_keys = (*SORT_KEY, *by)
    order_by = ("travel_time",)
    if skip_skew_handling:
        od_groups = OrderedGroups(group_keys, order_by, route_stats)
    else:
        route_stats = stash(route_stats)
        od_groups = OrderedGroups.of(route_stats, group_keys, order_by).bounded(
            COPIES_IN_MEMORY * route_stats.count()
        )
    return (
        od_groups.numbered("place")
        .overall(places=total("1"))
        .rows()
        .withColumn(
            "middle",
            expr("if(2 * place BETWEEN places AND places + 2, travel_time, NULL)"),
        )
        .groupBy(*by, *SUMMARY_KEY)
        .agg(
            count("*").alias("number_of_routes"),
            F.sum("number_of_trips").alias("number_of_trips_per_day"),
            F.min("travel_time").alias("travel_time_min"),
            F.max("travel_time").alias("travel_time_max"),
            avg("middle").alias("travel_time_median"),
        )
    )


def finalize_measures(modes: DataFrame) -> DataFrame:
    """Floor the trip counts and convert travel times to whole minutes, with a minimum of 1 minute."""
    rounded_times = {name: whole_minutes(col(name)) for name in TIME_MEASURES}
    return modes.withColumns(
        {"number_of_trips_per_day": floor("number_of_trips_per_day"), **rounded_times}
    )


def filter_inter_locality(df: DataFrame) -> DataFrame:
    """Keep rows whose origin and destination locality codes differ."""
    return df.filter("from_loc_code != to_loc_code")


def summarize(
    totals: DataFrame,
    routes: DataFrame,
    by: Sequence[str] = (),
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the connection summary from :func:`pattern_totals` results computed over ``routes``.

    The two remaining stages share one shuffle, except for skewed locality pairs, which cannot occur if one task can
    sort all routes. ``combine`` (e.g. :func:`add_up`) is applied to the totals first and reuses that shuffle.
    """
    totals = filter_inter_locality(totals)
    partition_keys = (*by, "route_type", *CODE_COLUMNS)

    def roll_up(df: DataFrame, skip_skew_handling: bool) -> DataFrame:
        pattern_stats = od_by_day_pattern(combine(df) if combine else df, by)
        return finalize_measures(
            od_by_mode(od_by_route(pattern_stats, by), by, skip_skew_handling)
        )

    if routes.count() <= get_group_limit(routes):
        return roll_up(totals.repartition(*partition_keys), True)
    totals = stash(totals)
    od_groups = OrderedGroups.of(totals, partition_keys, ())
    non_skewed_totals = repartition_by_size(
        od_groups.ordinary.repartition(*partition_keys),
        COPIES_IN_MEMORY * totals.count(),
        *partition_keys,
    )
    summary = roll_up(non_skewed_totals, True)
    return (
        summary
        if od_groups.oversized is None
        else summary.unionByName(roll_up(od_groups.oversized, False))
    )
