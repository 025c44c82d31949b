"""Connected components by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, save_with_metrics, stash


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the lowest member id) and ``component_size``, ignoring direction.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours, then relabels
    the edges. This removes a constant fraction of the nodes, so the iteration count is logarithmic in component
    size regardless of diameter, and each iteration processes less data than the last.
    """
    merges = []
    edges, edge_count = save_with_metrics(
        stash, _canonicalize_edges(input_edges), "count(*)"
    )
    while edge_count:
        adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        node_key, neighbour_key = (
            f"struct(xxhash64({col}, {len(merges)}) AS draw, {col} AS id)"
            for col in ("node", "other")
        )
        merges.append(
            adjacency.groupBy("node").agg(
                expr(f"least({node_key}, min({neighbour_key})).id AS label")
            )
        )
        edges, edge_count = save_with_metrics(
            stash, _canonicalize_edges(relabel_edges(edges, merges[-1])), "count(*)"
        )

    labels = checkpoint(resolve_merged_labels(nodes, merges))
    return with_group_aggregates(
        labels, ["label"], component=F.min("node"), component_size=count("*")
    ).drop("label")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with the ``label`` of those nodes."""
    for endpoint in ("src", "dst"):
        lookup = labels.selectExpr(f"node AS {endpoint}", "label")
        edges = (
            skew_safe_lookup_join(edges, lookup, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def resolve_merged_labels(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Resolve each node's final ``label`` by composing the merges in reverse order, starting with the smallest."""
    *earlier_merges, resolved = [nodes.selectExpr("node", "node AS label"), *merges]
    for merge in reversed(earlier_merges):
        lookup = resolved.selectExpr("node AS label", "label AS later_label")
        resolved = skew_safe_lookup_join(merge, lookup, ["label"], "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    return resolved


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
