"""Great-circle distance joins for walking transfers and interchanges.

Points are bucketed into cubes in Earth-centred (ECEF) coordinates, so the poles and the antimeridian need no special
handling. Two points are within a great-circle distance if and only if they are within the corresponding chord length.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    sqrt,
    struct,
)

from linkshed.functions.sphere import EARTH_RADIUS_M, distance_m, to_ecef
from linkshed.graphs.components import connected_components
from linkshed.operators.spatial.geometry import located_stops
from linkshed.toolkit.joins import prefix_columns, salted_join, union_all
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, save_with_metrics, stash

AXES = ("x", "y", "z")
CUBE_KEYS = [f"cube_{axis}" for axis in AXES]
# Cell width shrinks by this factor on each refinement of a pair of dense cubes. A power of two divides exactly.
SUBDIVISION_FACTOR = 4


def join_within_distance(
    large_df: DataFrame,
    small_df: DataFrame,
    radius_m: float,
    crowds_split_by: str | None = None,
) -> DataFrame:
    """Join two tables of ``lon`` and ``lat`` on great-circle distance; columns get the prefixes a_ and b_.

    A cube is twice the radius wide, so each row of ``small_df`` is replicated to at most eight cubes. If both tables
    can be skewed towards one cube, set ``crowds_split_by`` to a unique column of ``large_df`` to salt the join by.
    """
    max_chord = _chord_length(radius_m)
    left = prefix_columns(large_df.withColumns(to_ecef("lon", "lat")), "a_")
    right = prefix_columns(small_df.withColumns(to_ecef("lon", "lat")), "b_")
    for axis, cube_key in zip(AXES, CUBE_KEYS):
        min_cube, max_cube = (
            floor((col(f"b_{axis}") + offset) / (2 * max_chord))
            for offset in (-max_chord, max_chord)
        )
        left = left.withColumn(cube_key, floor(col(f"a_{axis}") / (2 * max_chord)))
        right = right.withColumn(cube_key, explode(sequence(min_cube, max_cube)))
    if crowds_split_by:
        candidates = salted_join(left, right, CUBE_KEYS, f"a_{crowds_split_by}")
    else:
        candidates = left.join(right.hint("merge"), CUBE_KEYS)
    return candidates.filter(_euclidean_distance("a_", "b_") <= max_chord).drop(
        *CUBE_KEYS
    )


def walk_transfers(stops: DataFrame, radius_m: float) -> DataFrame:
    """Return every unordered pair of stops at most ``radius_m`` apart, with its great-circle distance."""
    points = located_stops(stops)
    return (
        join_within_distance(points, points, radius_m, crowds_split_by="stop_id")
        .filter("a_stop_id < b_stop_id")
        .withColumn("distance_m", distance_m("a_lon", "a_lat", "b_lon", "b_lat"))
        .selectExpr("a_stop_id AS stop_a", "b_stop_id AS stop_b", "distance_m")
    )


def stop_clusters(stops: DataFrame, radius_m: float) -> DataFrame:
    """Cluster stops into interchanges: connected components linked by parent station or at most ``radius_m`` apart."""
    nodes = stops.selectExpr("stop_id AS node")
    parent_links = stops.selectExpr("stop_id AS src", "parent_station AS dst").join(
        nodes.toDF("dst"), "dst", "left_semi"
    )
    clusters = connected_components(
        nodes,
        _build_proximity_links(located_stops(stops), radius_m).unionByName(
            parent_links
        ),
    )
    return clusters.toDF("stop_id", "cluster_id", "cluster_size")


def _build_proximity_links(points: DataFrame, radius_m: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as all pairs of stops within ``radius_m``.

    Stops in one small cube are all within range of each other, so each is linked only to the cube's leader (its lowest
    ``stop_id``). Two cubes are linked if any two of their stops are within range, which comparing the leaders usually
    decides. This avoids generating all pairs in a dense group of stops.
    """
    max_chord = _chord_length(radius_m)
    # Size the cubes so that their diagonal equals ``max_chord``.
    cube = struct(*[floor(col(axis) / (max_chord / math.sqrt(3))) for axis in AXES])
    bucketed = points.withColumns(to_ecef("lon", "lat")).withColumn("cube", cube)
    members = checkpoint(
        with_group_aggregates(
            bucketed, ["cube"], leader=F.min("stop_id"), crowd=count("*")
        ).drop("cube")
    )

    leaders = members.filter("stop_id = leader").select("leader", "crowd", "lon", "lat")
    cube_pairs = checkpoint(
        join_within_distance(leaders, leaders, 3 * radius_m)
        .withColumn("settled", _euclidean_distance("a_", "b_") <= max_chord)
        .filter("a_leader < b_leader AND (settled OR a_crowd + b_crowd > 2)")
        .select("a_leader", "b_leader", "settled")
    )
    return (
        members.selectExpr("stop_id AS src", "leader AS dst")
        .union(cube_pairs.filter("settled").select("a_leader", "b_leader"))
        .union(
            _filter_cube_pairs_by_distance(
                cube_pairs.filter("NOT settled"), members, max_chord
            )
        )
    )


def _filter_cube_pairs_by_distance(
    cube_pairs: DataFrame, members: DataFrame, max_chord: float
) -> DataFrame:
    """Return the leaders of cube pairs that have at least one pair of members within ``max_chord``.

    Both cubes are iteratively subdivided into cells. A cell pair is pruned once its members' bounding boxes are out of
    range, and a cube pair is accepted once the first members of any cell pair are within range. Only cell pairs near
    the distance threshold are subdivided further, and that work is distributed across the cluster.
    """
    leader_keys = ["a_leader", "b_leader"]
    squared_gaps = [
        f"pow(greatest(a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}, 0), 2)"
        for axis in AXES
    ]
    bbox_aggs = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in AXES
    ]
    parent, cell_size, matches = (
        array().cast("array<bigint>"),
        max_chord,
        [cube_pairs.select(*leader_keys).limit(0)],
    )
    pairs, remaining = save_with_metrics(
        stash,
        cube_pairs.withColumns({"a_parent": parent, "b_parent": parent}),
        "count(*)",
    )
    while remaining:
        cell_size /= SUBDIVISION_FACTOR
        cell = array(*[floor(col(axis) / cell_size) for axis in AXES])
        pending = members.join(
            pairs.selectExpr("stack(2, a_leader, b_leader) AS leader"),
            "leader",
            "left_semi",
        )
        cells = pending.groupBy("leader", parent.alias("parent"), cell.alias("cell"))
        cells = stash(
            cells.agg(*bbox_aggs, F.min(struct(*AXES)).alias("first")).select(
                "*", "first.*"
            )
        )
        for side in ("a_", "b_"):
            pairs = pairs.join(
                prefix_columns(cells, side), [f"{side}leader", f"{side}parent"]
            )
        candidates = pairs.filter(sqrt(expr(" + ".join(squared_gaps))) <= max_chord)
        candidates = stash(
            candidates.select(
                *leader_keys,
                "a_cell",
                "b_cell",
                (_euclidean_distance("a_", "b_") <= max_chord).alias("settled"),
            )
        )
        matches.append(candidates.filter("settled").select(*leader_keys).distinct())
        pairs = candidates.join(matches[-1], leader_keys, "left_anti").selectExpr(
            *leader_keys, "a_cell a_parent", "b_cell b_parent"
        )
        (pairs, remaining), parent = save_with_metrics(stash, pairs, "count(*)"), cell
    return union_all(matches)


def _chord_length(arc_length_m: float) -> float:
    """Convert a great-circle distance to the length of its chord through the Earth, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def _euclidean_distance(a_prefix: str, b_prefix: str) -> Column:
    """Return the Euclidean distance between the ECEF points whose columns have the given prefixes."""
    dx, dy, dz = (col(a_prefix + axis) - col(b_prefix + axis) for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)
