"""Join and union helpers that the DataFrame API lacks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from linkshed.toolkit.sizing import repartition_by_size

ROWS_PER_SALT = 128


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def skew_safe_lookup_join(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to a DataFrame that was just aggregated on ``keys``.

    Spark only splits a skewed key if both sides come directly from a shuffle. A plain join would reuse the
    aggregate's partitioning and leave a hot key to one task. A null-safe join rehashes its keys, forcing a new shuffle.
    """
    return join_null_safe(df, aggregated_df.dropna(subset=list(keys)), keys, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    output_row_count: int = 0,
) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides. ``id_col`` must be unique in ``left_df``.

    Spark handles skew in a join's input, but not in its output. Each key gets a number of salts proportional to its
    row count in ``left_df``. Left rows are assigned one salt each, and right rows are replicated across all salts.
    If given, ``output_row_count`` determines the number of partitions for the join.
    """
    salt_counts_df = left_df.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    left_df = skew_safe_lookup_join(left_df, salt_counts_df, keys).withColumn(
        "_salt", pmod(xxhash64(id_col), "_salts")
    )
    right_df = skew_safe_lookup_join(right_df, salt_counts_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    right_df = repartition_by_size(right_df, output_row_count, *keys, "_salt")
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"]).drop(
        "_salt", "_salts"
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, so that one table can be joined as both origin and destination."""
    return df.toDF(*[prefix + name for name in df.columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
