"""Skew-tolerant window calculations over ordered groups.

A Spark window sorts each group in a single task. That works for a trip with forty stop times, but fails when a
faulty export assigns a third of a feed to one trip ID. :class:`OrderedGroups` counts the rows in each group first.
Ordinary groups use plain windows. Oversized groups are range-partitioned; each partition is windowed independently
and then merged with the partial aggregates of the preceding partitions, which gives exactly the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    isnull,
    last,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.sizing import repartition_by_size
from linkshed.toolkit.workspace import PARTITIONS_SETTING, checkpoint, stash

GROUP_LIMIT_SETTING = "spark.linkshed.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
PIECE, ROW, COPY = "_piece", "_row", "_copy"


@dataclass(frozen=True)
class Fold:
    """An aggregate that can be computed per partition and merged. Ignores nulls and returns null for empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    follows_order: bool = False

    def of_piece(self) -> Column:
        if self.follows_order:
            return max_by(self.value, when(self.value.isNotNull(), col(ROW)))
        return self.aggregate(self.value)


def total(expression: str) -> Fold:
    """Return a fold that sums a SQL expression."""
    return Fold(
        F.expr(expression),
        F.sum,
        lambda local_sum, prefix_sum: coalesce(
            local_sum + prefix_sum, local_sum, prefix_sum
        ),
    )


def least(expression: str) -> Fold:
    """Return a fold that computes the minimum of a SQL expression."""
    return Fold(F.expr(expression), F.min, F.least)


def greatest(expression: str) -> Fold:
    """Return a fold that computes the maximum of a SQL expression."""
    return Fold(F.expr(expression), F.max, F.greatest)


def nearest_non_null(expression: str) -> Fold:
    """Return a fold that selects the non-null value of a SQL expression closest to the current row."""
    return Fold(
        F.expr(expression),
        lambda value: last(value, True),
        coalesce,
        follows_order=True,
    )


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows of one group that a single task should process."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls last). ``size`` is an optional row count bound."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    size: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_group_rows: int | None = None,
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Split ``df`` into ordinary groups and oversized groups with more than ``max_group_rows`` rows.

        This triggers one count job over the key columns. ``sized_by`` is an optional DataFrame that is cheaper to
        count and whose groups are at least as large, such as the input of a filter or join.
        """
        max_group_rows = min(max_group_rows or get_group_limit(df), get_group_limit(df))
        group_counts_df = (df if sized_by is None else sized_by).groupBy(*keys).count()
        skewed_keys_df = group_counts_df.filter(f"count > {max_group_rows}").drop(
            "count"
        )
        if skewed_keys_df.isEmpty():
            return cls(tuple(keys), tuple(order_by), df)
        skewed_keys_df = stash(skewed_keys_df)
        ordinary_df, oversized_df = (
            join_null_safe(df, skewed_keys_df, keys, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(tuple(keys), tuple(order_by), ordinary_df, oversized_df)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame."""
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def packed(
        self, fields: Sequence[str], attributes_df: DataFrame | None = None
    ) -> DataFrame:
        """Collect each ordinary group into one row with a sorted ``members`` array of its sort columns and ``fields``.

        ``attributes_df`` has one row per group to keep. It is joined last to keep the rows narrow during the sort.
        """
        keys = list(self.keys)
        member_struct = struct(
            *nulls_last_fields(self.order),
            *[name for name in fields if name not in self.order],
        )
        # collect_list does not reduce the data, so partial aggregation before the shuffle would only add a second sort.
        shuffled_df = self.ordinary.repartition(*keys)
        # Joins use at least the session's partition count. Matching it lets the aggregation reuse a join's shuffle.
        min_partitions = int(shuffled_df.sparkSession.conf.get(PARTITIONS_SETTING))
        grouped = repartition_by_size(
            shuffled_df, self.size, *keys, at_least=min_partitions
        ).groupBy(*keys)
        collected_df = grouped.agg(
            sort_array(collect_list(member_struct)).alias("members")
        )
        return (
            collected_df
            if attributes_df is None
            else collected_df.join(attributes_df, keys)
        )

    def map(self, transform_fn: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a transformation, which must not combine rows from different groups."""
        return self._apply(transform_fn, transform_fn)

    def bounded(self, row_count: int) -> "OrderedGroups":
        """Repartition the ordinary groups into enough partitions for ``row_count`` rows."""
        return replace(
            self, ordinary=repartition_by_size(self.ordinary, row_count, *self.keys)
        )

    def regroup(self, keys: Sequence[str], order_by: Sequence[str]) -> "OrderedGroups":
        """Change the grouping keys and sort order. ``keys`` must include the keys used to detect oversized groups."""
        return replace(self, keys=tuple(keys), order=tuple(order_by))

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group. Tied rows get distinct numbers."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*_asc_nulls_last(self.order))
        )
        return self._apply(
            lambda df: df.withColumn(output_col, row_number.cast("bigint")),
            lambda df: number_rows(df, self.order, output_col, self.keys, tied=True),
        )

    def before(self, **folds: Fold) -> "OrderedGroups":
        """Add columns aggregated over the preceding rows of the group."""
        return self._scan(_asc_nulls_last(self.order), folds)

    def after(self, **folds: Fold) -> "OrderedGroups":
        """Add columns aggregated over the following rows of the group. Scans in reverse to run in linear time."""
        return self._scan([desc_nulls_first(name) for name in self.order], folds)

    def overall(self, **folds: Fold) -> "OrderedGroups":
        """Add columns aggregated over the entire group."""
        group_window = Window.partitionBy(*self.keys)
        agg_exprs = {name: fold.aggregate(fold.value) for name, fold in folds.items()}

        def join_group_aggregates(df: DataFrame) -> DataFrame:
            aggregated_df = df.groupBy(*self.keys).agg(
                *[expr.alias(name) for name, expr in agg_exprs.items()]
            )
            return join_null_safe(df, aggregated_df, self.keys)

        window_exprs = {
            name: expr.over(group_window) for name, expr in agg_exprs.items()
        }
        return self._apply(
            lambda df: df.withColumns(window_exprs), join_group_aggregates
        )

    def _scan(
        self, order_by: list[Column], folds: Mapping[str, Fold]
    ) -> "OrderedGroups":
        preceding_window = _preceding_rows_window(self.keys, order_by)
        window_exprs = {
            name: fold.aggregate(fold.value).over(preceding_window)
            for name, fold in folds.items()
        }
        return self._apply(
            lambda df: df.withColumns(window_exprs),
            lambda df: _scan_across_partitions(
                df, self.keys, order_by, folds, tied=True
            ),
        )

    def _apply(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        oversized_fn: Callable[[DataFrame], DataFrame],
    ) -> "OrderedGroups":
        oversized_df = None if self.oversized is None else oversized_fn(self.oversized)
        return replace(
            self, ordinary=ordinary_fn(self.ordinary), oversized=oversized_df
        )


def nulls_last_fields(columns: Sequence[str]) -> list[Column]:
    """Return struct fields that sort ``columns`` nulls last. Structs sort nulls first, so each gets an is-null flag."""
    return [
        field
        for name in columns
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    keys: Sequence[str] = (),
    tied: bool = False,
) -> DataFrame:
    """Add a 1-based row number over a whole table, or within a few very large groups, without a single-task sort.

    Set ``tied`` if many rows may have equal ``order_by`` values.
    """
    counted_df = _scan_across_partitions(
        df, keys, _asc_nulls_last(order_by), {output_col: total("1")}, tied
    )
    return counted_df.withColumn(output_col, F.expr(f"coalesce({output_col}, 0) + 1"))


def _asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(
    df: DataFrame, order_by: list[Column | str], tied: bool
) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID and a row ID that increases within each partition."""
    if tied:
        # Equal sort keys need a tiebreaker to span partitions. Checkpoint it so it stays stable across task retries.
        df = checkpoint(df.withColumn(COPY, monotonically_increasing_id()))
        order_by = [*order_by, COPY]
    # Range boundaries are sampled, so checkpoint the result to give both downstream plans the same partitions.
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({PIECE: spark_partition_id(), ROW: monotonically_increasing_id()})
        .drop(COPY)
    )


def _scan_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[Column],
    folds: Mapping[str, Fold],
    tied: bool,
) -> DataFrame:
    partitioned_df = _range_partition(df, [*keys, *order_by], tied)
    # Each group has one row per partition, so the window size is bounded by the number of partitions.
    partial_aggs_df = partitioned_df.groupBy(*keys, PIECE).agg(
        *[fold.of_piece().alias(name) for name, fold in folds.items()]
    )
    prefix_window = _preceding_rows_window(keys, [PIECE])
    local_window = _preceding_rows_window([*keys, PIECE], [ROW])
    prefix_aggs_df = partial_aggs_df.select(
        *keys,
        PIECE,
        *[
            fold.aggregate(col(name)).over(prefix_window).alias(f"_far_{name}")
            for name, fold in folds.items()
        ],
    )
    local_aggs_df = partitioned_df.withColumns(
        {
            name: fold.aggregate(fold.value).over(local_window)
            for name, fold in folds.items()
        }
    )
    return (
        join_null_safe(local_aggs_df, prefix_aggs_df, [*keys, PIECE])
        .withColumns(
            {
                name: fold.merge(col(name), col(f"_far_{name}"))
                for name, fold in folds.items()
            }
        )
        .drop(PIECE, ROW, *[f"_far_{name}" for name in folds])
    )
