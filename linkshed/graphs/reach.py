"""Approximate k-hop neighbourhood sizes for every node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from linkshed.graphs.messages import Graph
from linkshed.toolkit.workspace import checkpoint

# Sketches have 2 ** 11 registers, for a standard error of about 2 percent.
SKETCH_PRECISION = 11


def neighbourhood_sizes(nodes: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Estimate how many nodes each node reaches within 1 to ``max_hops`` hops, including itself.

    Two hops through a hub reach nearly every node, so reachable sets are stored as fixed-size HyperLogLog
    sketches. Each step unions a node's sketch with those of its out-neighbours.
    """
    state = nodes.groupBy("node").agg(
        hll_sketch_agg(xxhash64("node"), SKETCH_PRECISION).alias("sketch"),
        expr("array(1L) AS sizes"),
    )
    merge_aggs = expr("hll_union_agg(sketch) AS sketch"), expr(
        "max(if(own, sizes, NULL)) AS sizes"
    )
    sizes_expr = "array_append(sizes, greatest(hll_sketch_estimate(sketch), array_max(sizes))) AS sizes"
    with Graph(nodes, edges.selectExpr("dst AS src", "src AS dst")) as graph:
        for _ in range(max_hops):
            # Force a sort-merge join: the planner estimates a sketch at a few bytes and would broadcast the table.
            state = (
                graph.send(state.hint("merge"))
                .groupBy("node")
                .agg(*merge_aggs)
                .selectExpr("node", "sketch", sizes_expr)
            )
        return checkpoint(
            state.selectExpr("node", "posexplode(sizes) AS (hops, size)").filter(
                "hops > 0"
            )
        )
