"""Community detection on weighted graphs using parallel Louvain modularity optimisation.

Modularity counts only the internal edge weight in excess of that expected from the members' weighted degrees,
so a highly connected hub does not collapse the graph into one community as it would under label propagation.
"""

import logging
import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkshed.graphs.components import resolve_merged_labels, relabel_edges
from linkshed.graphs.messages import Graph
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, save_with_metrics, stash

log = logging.getLogger(__name__)

# If all nodes moved at once, neighbours would swap communities indefinitely. Only a hash-based sample of nodes
# may move in each iteration, and the sample shrinks after a stalled iteration.
NODE_MOVE_PERCENT = 70
TOLERANCE = 1e-4
MAX_STALLED_ITERATIONS = 3


def detect_communities(
    nodes: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each ``node`` with its ``community`` (the lowest member id) and ``community_size``.

    Edges are treated as undirected. Each level moves nodes to neighbouring communities, then contracts every
    community into one node. A level ends after three consecutive iterations improve modularity by at most
    ``tolerance``, and the algorithm stops when a whole level gains no more than that. The result is deterministic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    level_edges, strengths = _merge_parallel_edges(symmetric_edges)
    total_weight, modularity = _weight_and_modularity(strengths)
    merges, gain = [], math.inf
    while total_weight and gain > tolerance:
        labels = _move_nodes(
            level_edges, strengths, total_weight, tolerance, seed=len(merges)
        )
        level_edges, strengths = _merge_parallel_edges(
            relabel_edges(level_edges, labels)
        )
        gain = _weight_and_modularity(strengths)[1] - modularity
        if gain > 0:
            merges.append(labels)
            modularity += gain
    log.info("Communities have modularity %s after %d levels", modularity, len(merges))
    labels = checkpoint(resolve_merged_labels(nodes, merges))
    return with_group_aggregates(
        labels, ["label"], community=F.min("node"), community_size=F.count("*")
    ).drop("label")


def _merge_parallel_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum parallel edges. Also return each node's weighted degree (``strength``) and self-loop weight (``inner``)."""
    merged = stash(
        edges.groupBy("src", "dst").agg(expr("double(sum(weight)) AS weight"))
    )
    strengths = merged.groupBy(col("src").alias("node")).agg(
        expr("sum(weight) AS strength"), expr("sum(if(src = dst, weight, 0)) AS inner")
    )
    return merged, strengths


def _weight_and_modularity(strengths: DataFrame) -> tuple[float | None, float | None]:
    modularity = (
        "sum(inner) / sum(strength) - sum(strength * strength) / pow(sum(strength), 2)"
    )
    return tuple(strengths.selectExpr("sum(strength)", modularity).first())


def _move_nodes(
    level_edges: DataFrame,
    strengths: DataFrame,
    total_weight: float,
    tolerance: float,
    seed: int,
) -> DataFrame:
    """Run the Louvain local moving phase and return the best labels found.

    Each iteration also computes the modularity of its input labels.
    """
    labels = strengths.selectExpr("node", "strength", "node AS label")
    receivers = strengths.selectExpr("node AS dst", "strength AS receiver_strength")
    edges = skew_safe_lookup_join(level_edges.filter("src != dst"), receivers, ["dst"])
    gain = f"(pull - strength * (label_strength - if(current, strength, 0)) / {total_weight!r}D) / {total_weight!r}D"
    best_labels = labels
    best_modularity = -math.inf
    stalled_iterations = 0
    with Graph(strengths, edges) as graph:
        for iteration in count():
            can_move = f"pmod(xxhash64(node, {seed}, {iteration}), 100) < {NODE_MOVE_PERCENT // (1 + stalled_iterations)}"
            assignments = (
                graph.send(
                    with_group_aggregates(
                        labels, ["label"], label_strength=F.sum("strength")
                    )
                )
                .groupBy("node", "label", "label_strength")
                .agg(
                    expr("sum(if(own, 0, weight)) AS pull"),
                    expr("bool_or(own) AS current"),
                    expr("max(if(own, strength, receiver_strength)) AS strength"),
                )
                .groupBy("node", "strength")
                .agg(
                    expr(
                        f"max(if(current OR {can_move}, struct({gain}, current, label), NULL)).label AS label"
                    ),
                    expr(f"sum(if(current, {gain}, 0)) AS held"),
                    expr(f"max({gain}) AS possible"),
                )
            )
            assignments, modularity, potential_modularity = save_with_metrics(
                checkpoint, assignments, "sum(held)", "sum(possible)"
            )
            stalled_iterations = (
                0
                if modularity > best_modularity + tolerance
                else stalled_iterations + 1
            )
            if modularity > best_modularity:
                best_labels, best_modularity = labels, modularity
            if (
                stalled_iterations == MAX_STALLED_ITERATIONS
                or potential_modularity <= modularity + tolerance
            ):
                return best_labels.select("node", "label")
            labels = assignments.select("node", "strength", "label")
