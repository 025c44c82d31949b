"""Find benchmark passages in documents with a prefix-filtered set join, using only Spark SQL.

Each window of a benchmark item is a set of word shingles, all of which a document must contain. For full containment,
the prefix filter needs only one token, regardless of shingle order. Shingles are ordered by ascending corpus frequency
to minimize the number of candidates. Candidates are filtered by length and position, then verified word by word.
Texts are scanned within their partitions: only the few words around each candidate are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    size,
    sort_array,
    split,
    translate,
)

from linkshed.llm.columns import (
    digest,
    merge_spans,
    text_or_empty,
    total_span_length,
    temp_column_name,
    join_lookup,
)
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.workspace import save_with_metrics, stash

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# The only broadcast is a bitmap of at most this many 64-bit rows, regardless of benchmark size.
BITMAP_ROWS = 2**20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    bitmap_rows: int = BITMAP_ROWS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    ``items`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the whole item
    if it is shorter, with ASCII letters lowercased. A word inside any occurrence of a window is a hit; the spans give
    the ``start`` and exclusive ``end`` of each run of hits. For benchmarks above roughly ten million words, increasing
    ``bitmap_rows`` reduces shuffling. It never changes the result.

    Null and empty texts have no words. Duplicate items count once. An item with a null id produces hits but is omitted
    from ``item_ids``. Duplicate documents get identical results. An empty benchmark produces no hits, and empty
    ``docs`` produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    windows, widths = save_with_metrics(
        stash, _item_windows(items, window_words), "collect_set(width)"
    )
    doc_shingles = (
        docs.select(
            digest(text_or_empty(text)).alias("key"),
            tokenize_words(text).alias("words"),
        )
        .select("key", "words", posexplode_outer("words").alias("place", "word"))
        .withColumn("width", explode(lit(sorted(widths) or [SHINGLE_WORDS])))
        .filter("place + width <= size(words)")
        .select("key", "words", "place", _shingle_hash("words", "place"))
    )
    prefixes = stash(_rarest_shingles(windows, doc_shingles, bitmap_rows))
    candidates = _bitmap_prefilter(doc_shingles, prefixes, bitmap_rows)
    occurrences = stash(
        _verify_candidates(candidates, prefixes, window_words).distinct()
    )

    matched_items = (
        occurrences.select("key", "window").distinct().join(windows, "window")
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = stash(merge_spans(occurrences).join(item_ids, "key"))
    hits_col = temp_column_name()
    spans = coalesce(col(hits_col).spans, array())
    result_cols = {
        "hit_spans": spans,
        "n_hit": total_span_length(spans),
        "item_ids": coalesce(col(hits_col).item_ids, array()),
        "contaminated": col(hits_col).isNotNull(),
    }
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")
    )
    return (
        join_lookup(with_counts, digest(text_or_empty(text)), hits, hits_col)
        .withColumns(result_cols)
        .drop(hits_col)
    )


def tokenize_words(text: str) -> Column:
    """Split a text column into words, lowercasing ASCII letters only."""
    normalized = translate(
        text_or_empty(text),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase.ljust(128),
    )
    return array_remove(split(normalized, " "), "")


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows per ``item_id``: a ``window`` key, its words (``wanted``) and the shingle ``width``."""
    return (
        items.select("item_id", tokenize_words("text").alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS start",
        )
        .selectExpr("item_id", f"slice(words, start + 1, {window_words}) AS wanted")
        .filter("size(wanted) > 0")
        .distinct()
        .withColumn("window", digest(array_join("wanted", " ")))
        .withColumn("width", least(size("wanted"), lit(SHINGLE_WORDS)))
    )


def _shingle_hash(words_col: str, start_col: str) -> Column:
    """Hash the ``width`` words starting at ``start_col``. Null padding does not affect the hash."""
    word_exprs = [
        f"if({i} < width, get({words_col}, {start_col} + {i}), NULL)"
        for i in range(SHINGLE_WORDS)
    ]
    return expr(f"xxhash64({', '.join(word_exprs)}) AS shingle")


def _rarest_shingles(
    windows: DataFrame, doc_shingles: DataFrame, bitmap_rows: int
) -> DataFrame:
    """Select each window's rarest shingle as its prefix token, along with its ``offset`` in the window.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    shingles = (
        windows.select("window", "wanted", "width")
        .distinct()
        .withColumn("offset", explode(expr("sequence(0, size(wanted) - width)")))
        .select("window", "wanted", "offset", _shingle_hash("wanted", "offset"))
    )
    frequencies = (
        _bitmap_prefilter(doc_shingles, shingles, bitmap_rows)
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )
    sort_key = expr("struct(coalesce(frequency, 0) AS frequency, shingle, offset)")
    return (
        skew_safe_lookup_join(shingles, frequencies, ["shingle"], "left")
        .groupBy("window", "wanted")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("window", "wanted", "rarest.shingle", "rarest.offset")
    )


def _bitmap_prefilter(
    doc_shingles: DataFrame, target_shingles: DataFrame, bitmap_rows: int
) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``target_shingles``, plus a few false positives from bitmap collisions."""
    row = expr(f"pmod(shiftright(shingle, 6), {bitmap_rows})")
    bit = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = target_shingles.groupBy(row.alias("row")).agg(bit_or(bit).alias("bits"))
    return doc_shingles.join(
        broadcast(bitmap),
        (row == col("row")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``window``, ``start`` and ``end`` where the words around a prefix token match the full window."""
    radius = window_words - 1
    contexts = candidates.withColumn(
        "first", expr(f"greatest(place - {radius}, 0)")
    ).selectExpr(
        "* EXCEPT (words)",
        "size(words) AS n_words",
        f"slice(words, first + 1, {radius + window_words}) AS around",
    )
    length_filter = "size(wanted) <= n_words"
    position_filter = "start >= 0 AND end <= n_words"
    exact_match = "slice(around, start - first + 1, size(wanted)) = wanted"
    return (
        contexts.join(prefixes, "shingle")
        .withColumns(
            {
                "start": expr("place - offset"),
                "end": expr("place - offset + size(wanted)"),
            }
        )
        .filter(f"if({length_filter} AND {position_filter}, {exact_match}, false)")
        .select("key", "window", "start", "end")
    )
