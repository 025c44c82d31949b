"""Best-time state for a multi-origin search, stored so that each iteration shuffles only its new results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from linkshed.toolkit.joins import union_all
from linkshed.toolkit.workspace import checkpoint, save_with_metrics

KEY_COLUMNS = ["origin", "stop_id"]
IMPROVED_CONDITION = "(secs >= was) IS NOT TRUE"
MAX_LAYERS = 8


class BestTimes:
    """Track the minimum ``secs`` per ``origin`` and ``stop_id``. Use as a context manager.

    Each iteration's improvements are cached as a layer. All layers are co-partitioned, so new times can be joined
    to them without shuffling the cached data.
    """

    def __init__(self, num_partitions: int) -> None:
        self._partitions = num_partitions
        self._steps: list[DataFrame] = []
        self._layers: list[DataFrame] = []

    def __enter__(self) -> "BestTimes":
        return self

    def __exit__(self, *_: object) -> None:
        for layer in self._layers:
            layer.unpersist()

    def improve(self, candidates: DataFrame, rides: int = 0) -> tuple[DataFrame, int]:
        """Record candidates (one per key) that beat the previous best, ``was``. Return those rows and their count."""
        candidates = candidates.withColumns(
            {"rides": lit(rides), "was": lit(None).cast("int")}
        )
        candidates = candidates.repartition(self._partitions, *KEY_COLUMNS)
        for layer in self._layers:
            candidates = (
                candidates.join(layer.hint("merge"), KEY_COLUMNS, "left")
                .withColumn("was", least("was", "best"))
                .drop("best")
            )
        improved, count = save_with_metrics(
            checkpoint, candidates.filter(IMPROVED_CONDITION), "count(*)"
        )
        self._steps.append(improved)
        if count:
            self._add_layer(improved)
        return improved, count

    def history(self) -> DataFrame:
        """Return every recorded improvement with its ``rides``, including those later superseded."""
        return union_all(self._steps)

    def _add_layer(self, times: DataFrame) -> None:
        if len(self._layers) == MAX_LAYERS:
            # Later iterations yield few rows, so compact them into the last layer to keep the query plan small.
            self._layers.pop().unpersist()
            times = (
                union_all(self._steps[MAX_LAYERS - 1 :])
                .groupBy(*KEY_COLUMNS)
                .agg(F.min("secs").alias("secs"))
            )
        layer = (
            times.selectExpr(*KEY_COLUMNS, "secs AS best")
            .repartition(self._partitions, *KEY_COLUMNS)
            .sortWithinPartitions(*KEY_COLUMNS)
        )
        self._layers.append(layer.persist())
        # Materialize the cache so the planner knows its partitioning and sort order.
        layer.count()
