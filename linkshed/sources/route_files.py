"""Stop pair storage optimized for single-route reads.

Files are partitioned by a hash of the route name and clustered by name, so reading a route scans one partition and
skips unrelated row groups. Partitioning by name would create millions of small files and mishandle names that
are empty, look like numbers or differ only in case.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkshed.sources.buckets import BUCKET, BUCKETS, BucketSpec
from linkshed.toolkit.files import literal_pattern, replace_table

ROUTE_KEY = ("route_short_name",)
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group, so these limits bound task memory. With more buckets, tasks fall back to sorting.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 8 * 1024**2


def arrange_by_route(buckets: int, rows: DataFrame) -> DataFrame:
    """Repartition rows by bucket and sort each partition by bucket and route name."""
    return BucketSpec(ROUTE_KEY, buckets).arrange(rows).drop(BUCKET)


def write_route_files(stop_pairs: DataFrame, path: str, buckets: int) -> DataFrame:
    """Overwrite ``path`` with the stop pairs and return the written rows. See :func:`arrange_by_route`."""
    bucketed_df = stop_pairs.withColumns(
        {BUCKETS: lit(buckets), BUCKET: BucketSpec(ROUTE_KEY, buckets).number()}
    )
    with _several_open_files(stop_pairs.sparkSession):
        written_df = replace_table(
            bucketed_df,
            path,
            BUCKETS,
            BUCKET,
            **{"parquet.block.size": ROW_GROUP_BYTES}
        )
    return written_df.drop(BUCKETS, BUCKET)


@contextmanager
def _several_open_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid a sort, as Spark cannot tell the pairs are already sorted."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, int(previous_value) or MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


def read_route(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the stop pairs for an exact route name, regardless of the bucket count they were written with."""
    bucket_filter = col(BUCKET) == pmod(xxhash64(lit(name)), col(BUCKETS))
    stop_pairs = spark.read.parquet(literal_pattern(path))
    return stop_pairs.filter(bucket_filter & (col("route_short_name") == name)).drop(
        BUCKETS, BUCKET
    )
