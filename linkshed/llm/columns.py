"""Column helpers for adding an operator's results to a DataFrame, regardless of its other columns."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8_bytes(name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(name).cast("binary")


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, used in place of the text in shuffles.

    Unlike an id, the digest of a non-null text is never null or ambiguous.
    """
    return unhex(substring(sha2(value, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than per element in higher-order functions."""
    return transform(array(value), func)[0]


def binary_search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for the last index whose element is at most ``value``, or 0 if none is."""

    def advance(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate) <= value, candidate).otherwise(index)

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), advance
    )


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.Array]], Iterator[list]],
    source: Column,
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow batches of ``source``.

    Only ``source`` is sent to Python. Output batches may be of any size but must preserve row order.
    """
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.StructArray.from_arrays(columns, result_type.names)

    # With a plain projection, predicate pushdown would duplicate the UDF in later filters. A generator prevents that.
    result_col = temp_column_name()
    return rows.withColumn(result_col, explode(array(compute_udf(source)))).transform(
        _flatten_struct, result_col
    )


def join_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup`` and add its non-key columns as the struct ``name``, which is null for unmatched rows.

    ``key`` is matched against the first column of ``lookup``, which must be unique. The join is null-safe, so it
    reshuffles both sides, which lets Spark split skewed keys.
    """
    key_col, *value_cols = lookup.columns
    left_key = temp_column_name()
    right_key = temp_column_name()
    packed = lookup.select(
        col(key_col).alias(right_key), struct(*value_cols).alias(name)
    )
    # Projecting the join key as its own column lets Spark prune the text column when the caller does not select it.
    return (
        rows.withColumn(left_key, key)
        .join(packed, col(left_key).eqNullSafe(col(right_key)), "left")
        .drop(left_key, right_key)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a ``spans`` array for each text ``key``."""
    preceding = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A span starting after the maximum preceding end (``reach``) begins a new interval; the previous one ends at ``reach``.
    starts = expr(
        "sort_array(collect_list(start) FILTER (WHERE reach IS NULL OR start > reach)) AS start"
    )
    ends = expr(
        "array_append(sort_array(collect_list(reach) FILTER (WHERE start > reach)), max(end)) AS end"
    )
    merged = (
        spans.withColumn("reach", F.max("end").over(preceding))
        .groupBy("key")
        .agg(starts, ends)
    )
    return merged.select("key", arrays_zip("start", "end").alias("spans"))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of a text's spans, as produced by :func:`merge_spans`."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.start
    )


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    return (
        rows.drop(*rows.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
    )
