"""Helpers for loading downloaded ZIP files into a DataFrame and decoding them on executors."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkshed.toolkit.files import literal_pattern, get_fs_and_path
from linkshed.toolkit.workspace import pickle_module_by_value

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

pickle_module_by_value(__name__)


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``.zip`` files, one row each. ``feed_id`` is the relative path without the extension."""
    files = spark.read.load(
        literal_pattern(path),
        "binaryFile",
        pathGlobFilter="*.zip",
        recursiveFileLookup=True,
    )
    fs, hadoop_path = get_fs_and_path(spark, path)
    root = fs.makeQualified(
        hadoop_path if fs.isDirectory(hadoop_path) else hadoop_path.getParent()
    )
    return files.withColumn(
        "name", expr(f"substr(path, {len(root.toString().rstrip('/')) + 2})")
    ).selectExpr(
        "xxhash64(name) AS archive_id",
        "regexp_replace(name, '[.]zip$', '') AS feed_id",
        "path AS source_url",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "content AS zip_bytes",
    )


def open_zip(content: bytes | None, verify: bool = True) -> zipfile.ZipFile | None:
    """Open ``content`` as a ZIP archive, or return None if unreadable. ``verify`` also checks every member's CRC."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return None if verify and archive.testzip() else archive
    except ZIP_ERRORS:
        return None


def flat_map_rows(
    df: DataFrame, decode: Callable[..., Iterable[dict]], schema: str, batch_size: int
) -> DataFrame:
    """Flat-map each row to the records yielded by ``decode(*row)``. Columns missing from a record are null.

    Output is streamed in Arrow batches of ``batch_size`` rows, so a large download is never fully decoded in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (row for batch in batches for row in zip(*batch.columns))
        outputs = (
            output
            for row in inputs
            for output in decode(*[value.as_py() for value in row])
        )
        while chunk := list(islice(outputs, batch_size)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(decode_batches, schema)
