"""Network-wide analyses of a connection summary, with localities identified by code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    min_by,
    row_number,
)

from linkshed.functions.labels import COMPARED_MODES, MODES
from linkshed.functions.sphere import distance_m
from linkshed.graphs.communities import TOLERANCE, detect_communities
from linkshed.graphs.components import connected_components
from linkshed.graphs.paths import shortest_paths
from linkshed.operators.access.hub import (
    bus_rail_gap,
    cumulative_rank,
    inbound_links,
    filter_weekday_links,
)
from linkshed.operators.connections.rollup import CODE_COLUMNS
from linkshed.operators.spatial.geometry import area_moments, explode_polygons
from linkshed.toolkit.joins import skew_safe_lookup_join, prefix_columns
from linkshed.toolkit.statistics import rank_descending, with_group_aggregates
from linkshed.toolkit.workspace import checkpoint


def locality_nodes(summary: DataFrame, hub: str | None = None) -> DataFrame:
    """Return each distinct endpoint code as ``node``, flagged ``is_hub`` if it has the hub's name on any link."""
    endpoints = summary.selectExpr(
        "stack(2, from_loc_code, from_locality, to_loc_code, to_locality) AS (node, name)"
    )
    return endpoints.groupBy("node").agg(
        bool_or(col("name").eqNullSafe(hub)).alias("is_hub")
    )


def weekday_service(summary: DataFrame) -> DataFrame:
    """Compute total weekday trips and minimum median time per origin-destination pair, across all route types."""
    return (
        filter_weekday_links(summary)
        .groupBy(*CODE_COLUMNS)
        .agg(
            F.sum("number_of_trips_per_day").alias("weekday_trips"),
            F.min("travel_time_median").alias("fastest_minutes"),
        )
    )


def weekend_gaps(summary: DataFrame) -> DataFrame:
    """Rank origins by their number of weekday-only destinations. A seven-day link counts under both day types."""
    origins = (
        summary.groupBy(*CODE_COLUMNS)
        .agg(
            expr("bool_or(weekday = 1) AS on_weekday"),
            expr("bool_or(weekend = 1) AS on_weekend"),
            expr("sum(weekday * number_of_trips_per_day) AS weekday_trips"),
            expr("sum(weekend * number_of_trips_per_day) AS weekend_trips"),
        )
        .groupBy("from_loc_code")
        .agg(
            expr("count_if(on_weekday) AS weekday_destinations"),
            expr("count_if(on_weekend) AS weekend_destinations"),
            expr("count_if(on_weekday AND NOT on_weekend) AS lost_destinations"),
            expr("sum(weekday_trips) AS weekday_trips"),
            expr("sum(weekend_trips) AS weekend_trips"),
        )
    )
    return rank_descending(origins, "lost_destinations", "loss_rank")


def mode_gap(
    summary: DataFrame,
    modes: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Compute and rank the bus-rail travel time gap for every origin-destination pair served by both modes."""
    return cumulative_rank(
        bus_rail_gap(inbound_links(summary, None, modes), CODE_COLUMNS, compared),
        CODE_COLUMNS,
    )


def top_destinations(summary: DataFrame, top_n: int) -> DataFrame:
    """Return each origin's ``top_n`` destinations by weekday trips, with their share of the origin's total."""
    service = weekday_service(summary)
    rank_window = Window.partitionBy("from_loc_code").orderBy(
        desc("weekday_trips"), "fastest_minutes", "to_loc_code"
    )
    # Filtering directly on the row number lets Spark apply a window group limit in each task before the shuffle.
    top_ranked = service.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = (
        filter_weekday_links(summary)
        .groupBy("from_loc_code")
        .agg(F.sum("number_of_trips_per_day").alias("all_trips"))
    )
    return top_ranked.join(totals, "from_loc_code").selectExpr(
        "from_loc_code",
        "place",
        "to_loc_code",
        "weekday_trips",
        "fastest_minutes",
        "weekday_trips / all_trips AS trip_share",
    )


def link_asymmetry(summary: DataFrame) -> DataFrame:
    """Compute weekday trips and minimum travel time in each direction, per pair of codes and route type."""
    return (
        filter_weekday_links(summary)
        .withColumn("forward", expr("from_loc_code < to_loc_code"))
        .groupBy(
            "route_type",
            least(*CODE_COLUMNS).alias("code_a"),
            greatest(*CODE_COLUMNS).alias("code_b"),
        )
        .agg(
            expr("sum(if(forward, number_of_trips_per_day, 0)) AS trips_ab"),
            expr("sum(if(forward, 0, number_of_trips_per_day)) AS trips_ba"),
            expr("min(if(forward, travel_time_median, NULL)) AS minutes_ab"),
            expr("min(if(forward, NULL, travel_time_median)) AS minutes_ba"),
            expr("min(forward) = max(forward) AS one_way"),
        )
    )


def neighbour_links(neighbours: DataFrame, summary: DataFrame) -> DataFrame:
    """Join adjacent localities to their direct weekday service. Unmatched pairs get 0 trips and a null time."""
    return neighbours.join(weekday_service(summary), list(CODE_COLUMNS), "left").fillna(
        {"weekday_trips": 0}
    )


def _join_endpoint_attributes(links: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes`` (one row per ``loc_code``) to both endpoints. Unmatched endpoints get nulls."""
    for prefix in ("from_", "to_"):
        links = skew_safe_lookup_join(
            links, prefix_columns(attributes, prefix), [f"{prefix}loc_code"], "left"
        )
    return links


def council_links(summary: DataFrame, localities: DataFrame) -> DataFrame:
    """Compute weekday connection and origin counts, maximum trips and minimum time per ordered pair of councils.

    Each code maps to the first non-null council among its features, or to null if there is none. Trips are not
    summed, because one trip connects many locality pairs and would be double-counted.
    """
    councils = (
        localities.filter("council IS NOT NULL")
        .groupBy("loc_code")
        .agg(min_by("council", "feature_id").alias("council"))
    )
    return (
        _join_endpoint_attributes(weekday_service(summary), councils)
        .groupBy("from_council", "to_council")
        .agg(
            count("*").alias("connections"),
            count_distinct("from_loc_code").alias("origins"),
            F.max("weekday_trips").alias("most_trips"),
            F.min("fastest_minutes").alias("fastest_minutes"),
        )
    )


def link_speeds(summary: DataFrame, localities: DataFrame) -> DataFrame:
    """Return :func:`weekday_service` with the straight-line distance between centroids and the implied speed.

    A code's centroid is computed over all its features. Distance and speed are null if either code has no area.
    """
    moments = area_moments(explode_polygons(localities, "loc_code"), ["loc_code"])
    centroids = moments.selectExpr(
        "loc_code", "centroid_lon AS lon", "centroid_lat AS lat"
    )
    return (
        _join_endpoint_attributes(weekday_service(summary), centroids)
        .withColumn(
            "distance_km", distance_m("from_lon", "from_lat", "to_lon", "to_lat") / 1000
        )
        .select(*CODE_COLUMNS, "weekday_trips", "fastest_minutes", "distance_km")
        .withColumn("speed_kmh", 60 * col("distance_km") / col("fastest_minutes"))
    )


def weekday_edges(summary: DataFrame) -> DataFrame:
    """Return :func:`weekday_service` as graph edges: ``src``, ``dst``, ``weight`` (trips) and ``minutes``."""
    return weekday_service(summary).toDF("src", "dst", "weight", "minutes")


def _paths_to_hub(summary: DataFrame, hub: str, cost_expr: str) -> DataFrame:
    nodes = locality_nodes(summary, hub)
    reversed_edges = weekday_edges(summary).selectExpr(
        "dst AS src", "src AS dst", f"{cost_expr} AS cost"
    )
    return shortest_paths(nodes, reversed_edges, nodes.filter("is_hub"))


def fewest_rides_to_hub(summary: DataFrame, hub: str) -> DataFrame:
    """Compute the minimum number of weekday rides from each code to any hub code; null if unreachable."""
    return _paths_to_hub(summary, hub, "1").selectExpr(
        "node AS loc_code", "hops AS rides"
    )


def fastest_path_to_hub(
    summary: DataFrame, hub: str, transfer_minutes: int
) -> DataFrame:
    """Compute each code's minimum weekday time to the hub, including transfers, and the fewest rides that achieve it."""
    # Add the transfer penalty to every ride, then subtract it once because the first ride needs no transfer.
    return _paths_to_hub(summary, hub, f"minutes + {transfer_minutes:d}").selectExpr(
        "node AS loc_code",
        f"cost - if(hops > 0, {transfer_minutes:d}, 0) AS minutes",
        "hops AS rides",
    )


def separate_networks(summary: DataFrame, hub: str) -> DataFrame:
    """Return each code's connected component and whether that component contains the hub."""
    nodes = locality_nodes(summary, hub)
    components = connected_components(
        nodes, summary.select(*CODE_COLUMNS).toDF("src", "dst")
    ).join(nodes, "node")
    return with_group_aggregates(
        components, ["component"], has_hub=bool_or("is_hub")
    ).selectExpr("node AS loc_code", "component", "component_size", "has_hub")


def travel_regions(summary: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Detect communities weighted by direct trips on all days, with each code's trips and intra-community share."""
    edges = summary.select(*CODE_COLUMNS, "number_of_trips_per_day").toDF(
        "src", "dst", "weight"
    )
    communities = checkpoint(
        detect_communities(locality_nodes(summary), edges, tolerance)
    )
    endpoints = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)", "weight"
    )
    endpoints = skew_safe_lookup_join(
        endpoints,
        communities.selectExpr("node AS other", "community AS other_community"),
        ["other"],
    )
    return (
        skew_safe_lookup_join(endpoints, communities, ["node"])
        .groupBy(col("node").alias("loc_code"), "community", "community_size")
        .agg(
            expr("sum(weight) AS trips"),
            expr(
                "sum(if(community = other_community, weight, 0)) / sum(weight) AS internal_share"
            ),
        )
    )
