"""Exact substring deduplication: remove long repeated byte strings from a corpus using distributed suffix arrays.

Texts are split into overlapping pieces so that identical windows get the same key (see ``anchors``). Keys are counted
first, and only pieces with a repeated key are shuffled. Tasks then sort the suffixes of each key's pieces.

Key skew is handled in two ways. Identical texts and pieces are duplicates in full, so they are deduplicated before the
shuffle. Pieces of a key that is still skewed, such as at the edges of a very common passage, are processed recursively
with longer anchors. At the last level an anchor is a whole window, so all of its pieces are identical.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    length,
    lit,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from linkshed.llm.anchors import PIECES_SCHEMA, find_pieces, find_repeats
from linkshed.llm.blocks import iter_text_blocks
from linkshed.llm.columns import (
    utf8_bytes,
    digest,
    merge_spans,
    evaluate_once,
    temp_column_name,
    with_arrow_columns,
    join_lookup,
)
from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.workspace import (
    checkpoint,
    discarding_stashes,
    save_with_metrics,
    pickle_module_by_value,
    stash,
)

pickle_module_by_value(__name__)

WINDOW_BYTES = 400
PIECES_PER_KEY = 512
# Batch sizes: windows per segment of a long text, bytes per hashing block, and pieces per suffix sort.
SEGMENT_WINDOWS = 32 * 1024
BLOCK_BYTES = 64 * 1024
PIECES_PER_SORT = 2000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_substrings(
    docs: DataFrame,
    text: str = "text",
    window: int = WINDOW_BYTES,
    pieces_per_key: int = PIECES_PER_KEY,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text with all repeated ``window``-byte substrings removed.

    All occurrences are removed, including the first, whether across texts or overlapping within one. Spans are the
    maximal removed ranges, with ``start`` and exclusive ``end``. They may split a character, so ``kept_bytes`` is
    binary; use ``make_valid_utf8`` to convert it to text. ``pieces_per_key`` only affects how work is partitioned.

    Null texts are treated as empty. Texts shorter than the window are always kept. Duplicate rows count as repeats,
    so their text is removed entirely if it is at least one window long. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one byte")
    segments = (
        docs.select(utf8_bytes(text).alias("body"))
        .filter(length("body") >= window)
        .withColumn("parent", digest("body"))
        .withColumn(
            "offset",
            expr(f"explode(sequence(0, length(body) - {window}, {SEGMENT_WINDOWS}))"),
        )
        .transform(_slice_body, lit(SEGMENT_WINDOWS + window - 1))
    )
    grams = sorted({max(window // 4, 1), window - window // 25, window})
    with discarding_stashes(), _shuffle_cleanup_enabled(docs.sparkSession):
        segment_spans = _repeats(
            segments.select("id", "body"), window, grams, pieces_per_key
        )
        doc_spans = _map_spans_to_parents(
            segment_spans, segments.drop("body").distinct()
        )
        spans = checkpoint(merge_spans(doc_spans.withColumnRenamed("id", "key")))

    lookup_col = temp_column_name()
    removed_spans = coalesce(col(lookup_col).spans, array())
    output_cols = {
        "removed_spans": removed_spans,
        "kept_bytes": evaluate_once(
            utf8_bytes(text), lambda body: _remove_spans(body, removed_spans)
        ),
    }
    return (
        join_lookup(docs, digest(utf8_bytes(text)), spans, lookup_col)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def _repeats(
    texts: DataFrame, window: int, grams: Sequence[int], pieces_per_key: int
) -> DataFrame:
    """Return (``id``, ``start``, ``end``) spans covering the repeated windows of ``texts``, whose ids are digests."""
    gram, *longer_grams = grams

    def plan_pieces(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [find_pieces(block, window, gram)]
            for block in iter_text_blocks(batches, BLOCK_BYTES)
        )

    piece_plans = with_arrow_columns(
        texts.withColumn("end", length("body")),
        plan_pieces,
        col("body"),
        f"pieces {PIECES_SCHEMA}",
    )
    piece_plans = stash(
        piece_plans.groupBy("id", "end").agg(
            count("*").alias("copies"), first("pieces").alias("pieces")
        )
    )
    pieces = stash(_extract_candidate_pieces(texts, piece_plans))
    piece_counts = pieces.groupBy("key", "id").agg(
        count("*").alias("copies"), first("body").alias("body")
    )
    distinct_pieces = stash(piece_counts.withColumn("end", length("body")))

    spans = _exact_duplicate_spans(distinct_pieces)
    if longer_grams:
        skewed_keys = (
            distinct_pieces.groupBy("key").count().filter(col("count") > pieces_per_key)
        )
        skewed_keys, skewed_key_count = save_with_metrics(
            stash, skewed_keys.select("key"), "count(*)"
        )
        if skewed_key_count:
            skewed_pieces = stash(
                distinct_pieces.join(skewed_keys, "key", "left_semi").select(
                    "id", "body"
                )
            )
            spans = spans.union(
                _repeats(skewed_pieces, window, longer_grams, pieces_per_key)
            )
            distinct_pieces = distinct_pieces.join(skewed_keys, "key", "left_anti")
    sorted_pieces = (
        distinct_pieces.select("key", "id", "body")
        .repartition(xxhash64("key"))
        .sortWithinPartitions("key")
    )
    spans = spans.union(
        sorted_pieces.mapInArrow(
            partial(_find_repeated_spans, window, gram), "id binary, start int, end int"
        )
    )
    # All windows of a piece overlap, so merge them into one span before joining to the piece's source locations.
    spans = stash(
        spans.groupBy("id").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
    )
    return _map_spans_to_parents(spans, pieces).union(
        _exact_duplicate_spans(piece_plans)
    )


def _extract_candidate_pieces(texts: DataFrame, piece_plans: DataFrame) -> DataFrame:
    """Extract from each distinct text the pieces whose anchor occurs more than once."""
    pieces = piece_plans.select("id", inline("pieces"))
    repeated_keys = (
        pieces.groupBy("key")
        .agg(F.sum("anchors").alias("times"))
        .filter("times > 1")
        .select("key")
    )
    candidates_by_text = join_null_safe(
        pieces, repeated_keys, ["key"], "left_semi"
    ).groupBy("id")
    return (
        texts.dropDuplicates(["id"])
        .join(
            candidates_by_text.agg(
                collect_list(struct("key", "offset", "size")).alias("pieces")
            ),
            "id",
        )
        .selectExpr("id AS parent", "body", "inline(pieces)")
        .transform(_slice_body, col("size"))
    )


def _slice_body(rows: DataFrame, size: Column) -> DataFrame:
    """Slice ``body`` to at most ``size`` bytes from ``offset`` and set ``id`` to the slice's digest."""
    return rows.withColumn(
        "body", substring("body", col("offset") + 1, size)
    ).withColumn("id", digest("body"))


def _exact_duplicate_spans(copy_counts: DataFrame) -> DataFrame:
    return copy_counts.filter("copies > 1").selectExpr("id", "0 AS start", "end")


def _map_spans_to_parents(spans: DataFrame, places: DataFrame) -> DataFrame:
    """Convert slice-relative spans to parent offsets for every occurrence of the slice in ``places``."""
    return places.join(spans, "id").selectExpr(
        "parent AS id", "offset + start AS start", "offset + end AS end"
    )


def _find_repeated_spans(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in _rebatch_by_key(batches):
        piece_indices, *bounds = find_repeats(
            pieces["body"], pieces["key"].to_numpy(), window, gram
        )
        columns = [
            pieces["id"].take(piece_indices),
            *(bound.astype(np.int32) for bound in bounds),
        ]
        yield pa.record_batch(columns, ["id", "start", "end"])


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into small batches without splitting a key across batches."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), PIECES_PER_SORT):
            rows = pa.concat_batches([*pending, batch.slice(start, PIECES_PER_SORT)])
            keys = rows["key"].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            pending = [rows.slice(last_key_start)]
            if last_key_start:
                yield rows.slice(0, last_key_start)
    yield from pending


def _remove_spans(body: Column, spans: Column) -> Column:
    """Return ``body`` with ``spans`` removed. ``array_join`` requires strings, and the casts preserve the bytes."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(body))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(body, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once it is materialized, retaining only one copy of the text."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
