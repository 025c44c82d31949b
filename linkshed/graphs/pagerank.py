"""Weighted PageRank, solved to a given tolerance.

Teleportation and dangling nodes both contribute uniformly to all nodes, so the scores are proportional to the
solution of ``mass = 1 + damping * inflow(mass)``, which needs no global sum per step. Each node's residual is
measured relative to its own mass, because a hub's mass grows with the size of the graph.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkshed.graphs.messages import Graph
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.workspace import checkpoint, save_with_metrics

STEPS_PER_CHECKPOINT = 6
# Enough stalled checkpoints for the momentum to decay, leaving rounding error as the only possible cause.
MAX_STALLED_CHECKPOINTS = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank using edge ``weight``, converging each ``score`` to a relative error of about ``tolerance``.

    Uses second-order Richardson iteration with the optimal momentum for bidirectional edges, which cuts the step
    count to a third. Momentum can hurt on directed cycles, so it is halved whenever convergence is slower than the
    rate guaranteed without it. Raises ``ArithmeticError`` if the residuals stall before reaching the tolerance.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, not {damping}")
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    share = (damping * col("weight") / col("outflow")).alias("share")
    state = nodes.selectExpr("node", "1D AS mass", "1D AS previous")
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1

    with Graph(
        nodes,
        skew_safe_lookup_join(edges, outflow, ["src"]).select("src", "dst", share),
    ) as graph:
        max_residual = total_residual = best_max_residual = best_total_residual = (
            math.inf
        )
        stalled_checkpoints = 0
        while max_residual > tolerance * (1 - damping):
            for _ in range(STEPS_PER_CHECKPOINT):
                state = _step(graph, state, momentum)
            no_momentum_bound = total_residual * damping**STEPS_PER_CHECKPOINT
            residual_metrics = (
                "nvl(max(residual / greatest(previous, 1)), 0)",
                "nvl(sum(residual), 0)",
            )
            state, max_residual, total_residual = save_with_metrics(
                checkpoint, state, *residual_metrics
            )
            if total_residual > no_momentum_bound:
                momentum /= 2
            stalled_checkpoints = (
                0
                if max_residual < best_max_residual
                or total_residual < best_total_residual
                else stalled_checkpoints + 1
            )
            best_max_residual, best_total_residual = min(
                max_residual, best_max_residual
            ), min(total_residual, best_total_residual)
            if stalled_checkpoints == MAX_STALLED_CHECKPOINTS:
                raise ArithmeticError(
                    f"PageRank stalled at a relative residual of {best_max_residual}"
                )
    # Use the mass from before the last step, since that is what the measured residual applies to.
    return state.select(
        "node", (col("previous") / state.agg(F.sum("previous")).scalar()).alias("score")
    )


def _step(graph: Graph, state: DataFrame, momentum: float) -> DataFrame:
    return (
        graph.send(state)
        .groupBy("node")
        .agg(
            expr("1 + sum(if(own, 0, share * mass)) AS target"),
            expr("sum(if(own, mass, 0)) AS mass"),
            expr("sum(if(own, previous, 0)) AS previous"),
        )
        .selectExpr(
            "node",
            f"target + {momentum!r}D * (target - previous) AS mass",
            "mass AS previous",
            "abs(target - mass) AS residual",
        )
    )
