"""File listing and plain Parquet I/O helpers for any file system Spark is configured to use."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Override cluster defaults so that overwrites always remove stale partitions and write a _SUCCESS marker.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, glob_path = get_fs_and_path(
        spark, f"{literal_pattern(folder)}/{pattern}"
    )
    matches = file_system.globStatus(glob_path) or []
    return sorted(matches[index].getPath().toString() for index in range(len(matches)))


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a ``_SUCCESS`` marker."""
    return [marker.split("/")[-2] for marker in glob_paths(spark, folder, "*/_SUCCESS")]


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*map(literal_pattern, folders))


def replace_table(
    rows: DataFrame, path: str, *partition_by: str, **options: str | int
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.options(**WRITE_OPTIONS, **options).parquet(
        path, "overwrite", list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_pattern(path))
