"""Multi-source shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkshed.graphs.messages import Graph
from linkshed.toolkit.workspace import checkpoint, save_with_metrics

HOPS_PER_CHECKPOINT = 4


def shortest_paths(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node's minimum ``cost`` from any source and the fewest ``hops`` at that cost; null if unreachable.

    Edge costs must be non-negative. Edges are relaxed until convergence, with no limit on path length.
    """
    state = sources.selectExpr(
        "node", "struct(0L AS cost, 0 AS hops) AS best", "true AS improved"
    )
    best_path = (
        "min(if(own, best, struct(best.cost + cost AS cost, best.hops + 1 AS hops)))"
    )
    relax_aggs = expr(f"{best_path} AS best"), expr(
        f"NOT {best_path} <=> min(if(own, best, NULL)) AS improved"
    )
    with Graph(nodes, edges) as graph:
        any_improved = True
        while any_improved:
            for _ in range(HOPS_PER_CHECKPOINT):
                state = (
                    graph.send(state)
                    .filter("own OR improved")
                    .groupBy("node")
                    .agg(*relax_aggs)
                )
            state, any_improved = save_with_metrics(
                checkpoint, state, "bool_or(improved)"
            )
    return nodes.join(state, "node", "left").select("node", "best.*")
