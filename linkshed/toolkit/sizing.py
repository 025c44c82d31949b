"""Repartitioning and join helpers that bound the number of rows per task, regardless of table size.

Spark sizes tasks by compressed bytes. Timetables compress so well that one task can sort many millions of rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence, when

from linkshed.toolkit.workspace import stash

TASK_ROWS_SETTING = "spark.linkshed.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
# A key that exceeds this fraction of a task's rows is skewed, and is salted into buckets no larger than that.
SKEW_THRESHOLD = 0.1


def get_rows_per_task(df: DataFrame) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def row_count(df: DataFrame) -> int:
    """Return the row count, which needs no scan for Parquet. Streams cannot be counted and return 0."""
    return 0 if df.isStreaming else df.count()


def repartition_by_size(
    df: DataFrame, num_rows: int, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``num_rows`` rows. No-op if they fit in one task."""
    num_partitions = math.ceil(num_rows / get_rows_per_task(df))
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, at_least, df.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def materialize_and_repartition(
    df: DataFrame, expansion_factor: int, *keys: str
) -> DataFrame:
    """Materialize and count ``df``, then repartition it for ``expansion_factor`` times as many rows."""
    materialized_df = stash(df)
    return repartition_by_size(
        materialized_df, expansion_factor * materialized_df.count(), *keys
    )


@dataclass(frozen=True)
class KeyLoad:
    """Skew statistics for a table's join ``key``.

    ``size`` is the row count, ``crowded`` holds the skewed key values, and ``salts`` is the number of salt buckets
    that the most frequent value needs.

    Spark only splits a key that takes up hundreds of megabytes compressed. Below that, one task sorts all its rows.
    """

    key: str
    size: int
    crowded: tuple = ()
    salts: int = 1

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyLoad":
        """Measure key skew in ``df``. Only the skewed values, at most ten per task, are collected to the driver."""
        num_rows = row_count(df)
        rows_per_salt = math.ceil(get_rows_per_task(df) * SKEW_THRESHOLD)
        if num_rows <= get_rows_per_task(df):
            return cls(key, num_rows)
        counts = dict(
            df.groupBy(key).count().filter(col("count") > rows_per_salt).collect()
        )
        return cls(
            key,
            num_rows,
            tuple(counts),
            math.ceil(max(counts.values(), default=1) / rows_per_salt),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to ``lookup_df``, salting skewed keys to bound the task size.

        ``df`` must come from the measured table. Only ``lookup_df`` is explicitly repartitioned: Spark shuffles
        ``df`` to match, or skips that shuffle if ``lookup_df`` is broadcast.
        """
        if not self.crowded:
            return df.join(
                repartition_by_size(lookup_df, self.size, self.key), self.key, how
            )
        num_salts = when(
            isnull(self.key) | col(self.key).isin(*self.crowded), self.salts
        ).otherwise(1)
        df = df.withColumn(
            "_salt",
            when(num_salts > 1, pmod(F.hash(*df.columns), self.salts)).otherwise(0),
        )
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_keys = [self.key, "_salt"]
        return df.join(
            repartition_by_size(lookup_df, self.size, *join_keys), join_keys, how
        ).drop("_salt")
