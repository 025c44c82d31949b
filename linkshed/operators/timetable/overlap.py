"""Find routes that largely serve the same stops, using an exact set-similarity join with prefix filtering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from linkshed.toolkit.joins import prefix_columns, salted_join
from linkshed.toolkit.ordered import OrderedGroups, total
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, stash

# Prevents floating-point error in a bound from excluding a pair that is exactly on the threshold.
BOUND_TOLERANCE = 1e-9


def overlapping_routes(timetable: DataFrame, min_similarity: float) -> DataFrame:
    """Return all pairs of route names whose stop sets have a Jaccard similarity of at least ``min_similarity``.

    A self-join on every stop would pair all routes that share a hub. Instead, each route's stops are ranked by
    ascending frequency. Two similar routes must share a stop with enough stops remaining on both routes to reach
    the required overlap, so frequent stops, which rank last, generate very few candidates. The join is salted to
    handle skew where very short routes do share such a stop. Candidate pairs are then verified using all stops.
    """
    route_stops = checkpoint(
        timetable.selectExpr("route_short_name AS route", "stop_id").dropna().distinct()
    )
    with_route_counts = with_group_aggregates(
        route_stops, ["stop_id"], routes=count("*")
    )
    ranked = stash(
        OrderedGroups.of(
            with_route_counts, ["route"], ["routes", "stop_id"], sized_by=route_stops
        )
        .numbered("rank")
        .overall(size=total("1"))
        .rows()
        .selectExpr("route", "stop_id", "size", "size - rank + 1 AS remaining")
    )

    # Sets of sizes a <= b need an overlap of overlap_ratio * (a + b), which is at least 2 * overlap_ratio * a
    # and threshold * b.
    threshold = min_similarity - BOUND_TOLERANCE
    overlap_ratio = threshold / (1 + threshold)
    smaller = prefix_columns(
        ranked.filter(f"remaining >= {2 * overlap_ratio!r}D * size"), "small_"
    )
    larger = prefix_columns(
        ranked.filter(f"remaining >= {threshold!r}D * size"), "large_"
    )
    join_inputs = smaller.withColumnRenamed(
        "small_stop_id", "stop_id"
    ), larger.withColumnRenamed("large_stop_id", "stop_id")
    pair_columns = ("small_route", "small_size", "large_route", "large_size")
    candidates = (
        salted_join(*join_inputs, ["stop_id"], "small_route")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small_route < large_route)"
        )
        .filter(
            f"least(small_remaining, large_remaining) >= {overlap_ratio!r}D * (small_size + large_size)"
        )
        .select(*pair_columns)
        .distinct()
    )
    return (
        candidates.join(
            ranked.selectExpr("route AS small_route", "stop_id"), "small_route"
        )
        .join(
            ranked.selectExpr("route AS large_route", "stop_id"),
            ["large_route", "stop_id"],
        )
        .groupBy(*pair_columns)
        .agg(count("*").alias("shared_stops"))
        .selectExpr(
            "least(small_route, large_route) AS route_a",
            "greatest(small_route, large_route) AS route_b",
            "shared_stops",
            "shared_stops / (small_size + large_size - shared_stops) AS similarity",
        )
        .filter(col("similarity") >= min_similarity)
    )
