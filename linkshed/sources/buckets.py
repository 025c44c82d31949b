"""Hash bucketing by key columns, so that key lookups only scan the matching partition directories."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from linkshed.toolkit.files import glob_paths

BUCKET, BUCKETS = "bucket", "buckets"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing keys and bucket count. The ``count`` is recorded in a directory named ``buckets=<count>``."""

    keys: tuple[str, ...]
    count: int

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(xxhash64(*self.keys), lit(self.count)).cast("int")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``bucket``, rebalance by it and sort within partitions. Spark splits skewed buckets across tasks."""
        return (
            df.withColumn(BUCKET, self.number())
            .hint("rebalance", BUCKET)
            .sortWithinPartitions(BUCKET, *self.keys)
        )

    def holding(self, df: DataFrame) -> str:
        """Return a glob pattern matching the bucket directories for the keys in ``df``."""
        bucket_ids = df.agg(collect_set(self.number())).first()[0]
        return f"{BUCKET}={{{','.join(map(str, bucket_ids))}}}"


def read_bucket_count(spark: SparkSession, base_dir: str) -> int | None:
    """Return the bucket count that ``base_dir`` was written with, or None if it has not been written."""
    return next(
        (
            int(path.rpartition("=")[2])
            for path in glob_paths(spark, base_dir, f"{BUCKETS}=*")
        ),
        None,
    )
