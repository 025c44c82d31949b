"""Message passing over a directed graph. Each step is a join followed by an aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, lit

from linkshed.toolkit.ordered import get_group_limit
from linkshed.toolkit.workspace import PARTITIONS_SETTING, save_with_metrics, stash

EDGES_PER_PARTITION = 50_000


class Graph:
    """Edges (``src``, ``dst`` and attributes) materialized once for reuse across steps. Use as a context manager.

    A large graph is partitioned by sender and cached, so a step shuffles only node state and pre-aggregated
    messages. Skewed senders are salted into shards. Each of ``nodes`` also gets a self-loop, flagged ``own``,
    so a step reads the state only once and steps can be chained without the query plan doubling in size.
    """

    def __init__(self, nodes: DataFrame | None, edges: DataFrame) -> None:
        if nodes is not None:
            self_loops = nodes.selectExpr("node AS src", "node AS dst", "true AS own")
            edges = edges.withColumn("own", lit(False)).unionByName(
                self_loops, allowMissingColumns=True
            )
        self._edges, edge_count = save_with_metrics(stash, edges, "count(*)")
        self._crowded = None
        self._sender = ["src"]
        self._partitions = None
        if edge_count > get_group_limit(edges):
            self._lay_out(edge_count)

    def __enter__(self) -> "Graph":
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Join ``state`` to outgoing edges, returning sender state, edge attributes and the receiver as ``node``."""
        senders = self._with_shard(
            state.withColumnRenamed("node", "src"), "explode(sequence(0, shards - 1))"
        )
        if self._partitions:
            # If the state had more partitions than the edges, Spark would shuffle the edges to match.
            senders = senders.repartition(self._partitions, *self._sender)
        return (
            senders.join(self._edges, self._sender)
            .drop(*self._sender)
            .withColumnRenamed("dst", "node")
        )

    def _lay_out(self, edge_count: int) -> None:
        """Salt, partition and cache an edge table that is too large to redistribute in every step."""
        shards = ceil(count("*") / get_group_limit(self._edges)).alias("shards")
        skewed_senders = self._edges.groupBy("src").agg(shards).filter("shards > 1")
        if not skewed_senders.isEmpty():
            self._crowded, self._sender = stash(skewed_senders), ["src", "shard"]
        # Spark does not coalesce cached partitions, and each one costs a task in every step.
        num_partitions = min(
            edge_count // EDGES_PER_PARTITION + 2,
            int(self._edges.sparkSession.conf.get(PARTITIONS_SETTING)),
        )
        edges = self._with_shard(
            self._edges, "pmod(xxhash64(dst), shards)"
        ).repartition(num_partitions, *self._sender)
        self._edges, self._partitions = (
            edges.sortWithinPartitions(*self._sender).persist(),
            num_partitions,
        )
        # Materialize the cache so the planner knows the actual size and partitioning of the edges.
        self._edges.count()

    def _with_shard(self, df: DataFrame, shard_expr: str) -> DataFrame:
        if self._crowded is None:
            return df
        with_shard_counts = df.join(self._crowded, "src", "left").fillna({"shards": 1})
        return with_shard_counts.selectExpr(
            "* EXCEPT (shards)", f"{shard_expr} AS shard"
        )
