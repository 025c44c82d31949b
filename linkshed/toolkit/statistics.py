"""Group aggregates, ranks and medians that avoid shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.ordered import OrderedGroups, total


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``keys`` is empty.

    Unlike a window function, this pre-aggregates before the shuffle, so group size does not matter.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return join_null_safe(df, df.groupBy(*keys).agg(*agg_exprs), keys)
    return df.withColumn("_totals", df.agg(struct(*agg_exprs)).scalar()).select(
        *df.columns, "_totals.*"
    )


def pivot_measure(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    measure: Column,
) -> DataFrame:
    """Pivot ``measure`` into one column per ``pivot_col`` value in ``aliases``. Values without rows yield null."""
    return (
        df.groupBy(*keys)
        .pivot(pivot_col, list(aliases))
        .agg(measure)
        .withColumnsRenamed(dict(aliases))
    )


def rank_descending(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by descending ``count_col``, with gaps after ties. Only the few distinct counts are sorted."""
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("ties"))
        .select(
            count_col,
            (coalesce(F.sum("ties").over(preceding_window), lit(0)) + 1).alias(
                output_col
            ),
        )
    )
    return df.join(ranks_df, count_col).select(*df.columns, output_col)


def with_category_codes(
    df: DataFrame, keys: Sequence[str], label_col: str, output_col: str
) -> DataFrame:
    """Encode a low-cardinality ``label_col`` as zero-based codes, assigned alphabetically within each group."""
    return (
        with_group_aggregates(df, keys, _labels=sort_array(collect_set(label_col)))
        .withColumn(output_col, expr(f"int(array_position(_labels, {label_col}) - 1)"))
        .drop("_labels")
    )


def middle_values(keys: Sequence[str], value_col: str) -> Column:
    """Return ``value_col`` for the one or two middle rows of each group, and null for all other rows.

    The mean of these values is the median. ``value_col`` must not contain nulls.

    Use this for many small groups, where Spark's ``median`` spends most of its time allocating a buffer per
    group. This sorts instead, so a group does not need to fit in memory.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    group_size = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return when(
        row_number().over(window).between(group_size / 2, group_size / 2 + 1),
        col(value_col),
    )


def median_by_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact median of a non-null, continuous ``value_col`` per group.

    Spark's ``median`` holds a group's distinct values in memory. That works for whole minutes or seconds, but
    not for high-cardinality values.
    """
    groups = OrderedGroups.of(df.select(*keys, value_col), keys, [value_col])
    ranked_df = groups.numbered("place").overall(places=total("1")).rows()
    return (
        ranked_df.filter("2 * place BETWEEN places AND places + 2")
        .groupBy(*keys)
        .agg(avg(value_col).alias(value_col))
    )
