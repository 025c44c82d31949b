"""SimHash near-duplicate detection using connected components of fingerprints linked by a small Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct

from linkshed.graphs.components import connected_components
from linkshed.llm.columns import (
    utf8_bytes,
    digest,
    text_or_empty,
    temp_column_name,
    with_arrow_columns,
    join_lookup,
)
from linkshed.llm.gray_index import find_spanning_edges
from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import pickle_module_by_value, stash

pickle_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Small enough that a batch's per-bit counts cannot overflow uint16.
SHINGLES_PER_STEP = 2**15


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            packed = b"".join(
                _fingerprint(text.as_py(), shingle_words) for text in texts
            )
            yield [np.frombuffer(packed, np.int64)]

    return with_arrow_columns(
        docs, fingerprint_partition, utf8_bytes(text), "fingerprint bigint"
    )


def near_duplicate_classes(
    docs: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum id in the document's near-duplicate cluster.

    Fingerprints within Hamming distance ``max_distance`` are clustered transitively, including those of texts
    without words. Ids may be duplicated or null; a cluster with only null ids has a null ``component_id``.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    clusters = _assign_duplicate_classes(
        docs, identifier, text, shingle_words, max_distance
    )
    lookup_col = temp_column_name()
    output_cols = {
        "fingerprint": col(lookup_col).fingerprint,
        "component_id": col(lookup_col).leader.id,
    }
    return (
        join_lookup(docs, _document_key(identifier, text), clusters, lookup_col)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` cluster, choosing the minimum id with nulls last."""
    clusters = _assign_duplicate_classes(
        docs, identifier, text, shingle_words, max_distance
    )
    digest_col = temp_column_name()
    row_number_col = temp_column_name()
    leaders = clusters.filter("member = leader").select(
        col("member.text").alias(digest_col)
    )
    # Filtering directly on the row number lets each task deduplicate its texts before the single shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(asc_nulls_last(identifier))
    )
    deduplicated = (
        docs.withColumn(digest_col, digest(text_or_empty(text)))
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(leaders, digest_col).drop(digest_col, row_number_col)


def _document_key(identifier: str, text: str) -> Column:
    """Build a composite key that distinguishes different texts with the same id. It sorts by id, with nulls last."""
    doc_id = col(identifier)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        digest(text_or_empty(text)).alias("text"),
    )


def _assign_duplicate_classes(
    docs: DataFrame, identifier: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct document's key (``member``), ``fingerprint`` and cluster representative (``leader``)."""
    keyed_docs = docs.select(
        _document_key(identifier, text).alias("member"), col(text).alias("text")
    )
    members = stash(
        with_fingerprints(keyed_docs, "text", shingle_words).drop("text").distinct()
    )
    # Index each fingerprint once, regardless of how many documents share it.
    fingerprints = stash(
        members.groupBy(col("fingerprint").alias("node")).agg(
            F.min("member").alias("first")
        )
    )
    edges = stash(
        find_spanning_edges(fingerprints.selectExpr("node AS code"), max_distance)
    )

    nodes = edges.selectExpr("stack(2, src, dst) AS node").distinct()
    components = (
        connected_components(nodes, edges)
        .join(fingerprints, "node")
        .select("node", "component", "first")
    )
    leaders = with_group_aggregates(
        stash(components), ["component"], leader=F.min("first")
    ).select("node", "leader")
    leader_lookup = fingerprints.join(leaders, "node", "left").selectExpr(
        "node AS fingerprint", "coalesce(leader, first) AS leader"
    )
    return members.join(stash(leader_lookup), "fingerprint").select(
        "member", "fingerprint", "leader"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()
