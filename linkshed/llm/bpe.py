"""Byte-level BPE encoding and decoding using DuckDB queries within each partition, without a shuffle.

Each task processes its texts in blocks. It splits a block into words, encodes each distinct word once with a
recursive query, and concatenates the token ids in the original word order.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from linkshed.llm.blocks import (
    to_binary_array,
    flat,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)
from linkshed.llm.columns import utf8_bytes, with_arrow_columns
from linkshed.llm.pre_tokens import (
    character_classes,
    deduplicate_pre_tokens,
    split_by_class,
)
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

IDS = "token_ids array<int>"
DECODED = "decoded binary"
# Words are deduplicated within a text buffer of this size. Together with ROWS_PER_QUERY, this bounds task memory.
DEDUP_BUFFER_BYTES = 12 * 1024**2
ROWS_PER_QUERY = 120_000
LONG_WORD_BYTES = 256

# Each row is a token: its word, its position in the word, its id and the next token's id. Each iteration merges every
# word's lowest-ranked pair, leftmost on ties, by dropping the left row and assigning the merged id to the right row.
# A word with no pair in the merge table has reached its fixpoint and leaves the recursion.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, place, id, next_id, finished) AS (
    SELECT word, place, id, next_id, false FROM letters
    UNION ALL (
        WITH live AS (FROM state WHERE NOT finished),
        least AS (
            SELECT word, min(rank::BIGINT * 4294967296 + place) AS pair
            FROM live JOIN merges USING (id, next_id) GROUP BY word
        ),
        best AS (SELECT word, (pair >> 32)::INT AS merged, (pair & 4294967295)::INT AS site FROM least)
        SELECT word, if(place > site, place - 1, place), if(place = site + 1, merged, id),
            if(place = site - 1, merged, next_id), site IS NULL
        FROM live LEFT JOIN best USING (word) WHERE place IS DISTINCT FROM site
    )
)
SELECT word, place, id FROM state WHERE finished
"""

# One merge per iteration is quadratic in word length, so independent merges are applied together for long words.
# In a trained vocabulary, a merge only creates pairs of higher rank. A pair can therefore only be invalidated by a
# lower-ranked pair within ``reach`` (the maximum token length), or by an identical pair overlapping it from the left.
# Each iteration merges all pairs with no lower-ranked pair in that range. Where identical pairs overlap, it merges
# every other one, starting from the leftmost. A token's position is that of its last byte, so ``reach`` is in bytes.
MERGE_INDEPENDENT_PAIRS_SQL = """
WITH RECURSIVE state(word, place, id, next_id, finished) AS (
    SELECT word, place, id, next_id, false FROM letters
    UNION ALL (
        WITH live AS (FROM state WHERE NOT finished),
        pairs AS (
            SELECT word, place, id, rank, row_number() OVER along AS number,
                rank = min(rank) OVER (along RANGE BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS least,
                rank IS DISTINCT FROM lag(rank) OVER along AS opens_run
            FROM live LEFT JOIN merges USING (id, next_id) WINDOW along AS (PARTITION BY word ORDER BY place)
        ),
        sites AS (
            SELECT word, place, id, max(if(opens_run, number, 0)) OVER so_far AS run,
                if(max(if(least, 0, number)) OVER so_far < run AND (number - run) % 2 = 0, rank, NULL) AS merged
            FROM pairs WINDOW so_far AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
        )
        SELECT word, place, coalesce(lag(merged) OVER along, id), lead(coalesce(merged, id), 1, -1) OVER along,
            count(merged) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) = 0
        FROM sites WINDOW along AS (PARTITION BY word ORDER BY place) QUALIFY merged IS NULL
    )
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY place) - 1)::INT, id FROM state WHERE finished
"""

DECODE_TOKENS_SQL = """
SELECT text, count(*) AS known, unhex(string_agg(hex, '' ORDER BY place)) AS decoded
FROM ids JOIN tokens USING (id) GROUP BY text ORDER BY text
"""


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by pre-tokenizing the full text and encoding each pre-token with the trained ``ranks``.

    Special token strings are treated as ordinary text. Null or empty text has no ids. When two pairs have equal rank,
    the leftmost is merged first. Duplicate rows get identical ids, and empty input produces empty output.
    """
    encoder = _make_encoder(docs.sparkSession, ranks)
    return with_arrow_columns(
        docs, lambda texts: zip(encoder(texts)), utf8_bytes(text), IDS
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens in the ``ids`` array. It may not be valid UTF-8.

    A null or empty array decodes to empty bytes. The result is null if any id is null or missing from ``ranks``.
    """
    decoder = _make_decoder(df.sparkSession, ranks)
    token_ids = coalesce(col(ids), array()).cast("array<int>")
    return with_arrow_columns(
        df,
        lambda batches: ([decoded] for _, decoded in decoder(batches)),
        token_ids,
        DECODED,
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` block by block in one Python worker, which halves memory usage."""
    encoder = _make_encoder(docs.sparkSession, ranks)
    decoder = _make_decoder(docs.sparkSession, ranks)
    return with_arrow_columns(
        docs,
        lambda texts: decoder(encoder(texts)),
        utf8_bytes(text),
        f"{IDS}, {DECODED}",
    )


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs that concatenate to another token, with the merged token's ``rank``."""
    pairs = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(pairs, np.int32).reshape(-1, 3).T), ["id", "next_id", "rank"]
    )


def _max_token_length_by_byte_pair(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return the length of the longest token containing each adjacent byte pair, or 0 if there is none."""
    max_lengths = np.zeros((256, 256), np.int32)
    for pair, length in {
        pair: len(token) for token in sorted(ranks, key=len) for pair in pairwise(token)
    }.items():
        max_lengths[pair] = length
    return max_lengths


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Build a partition function that maps batches of texts to batches of token ids."""
    missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
    if missing:
        raise ValueError(
            f"A byte-level vocabulary needs a token for every byte, and this lacks {missing[0]}"
        )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    max_lengths = _max_token_length_by_byte_pair(ranks)
    merges, classes = map(
        spark.sparkContext.broadcast, (build_merge_table(ranks), character_classes())
    )

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenize = partial(split_by_class, classes=classes.value)
        with _connect_duckdb(merges=merges.value) as conn:
            for words, blocks in deduplicate_pre_tokens(
                batches, pre_tokenize, DEDUP_BUFFER_BYTES
            ):
                parts, part_offsets = _split_long_words(words, max_lengths)
                ids, id_offsets = _encode_words(conn, parts, byte_ids, max_lengths)
                id_offsets = id_offsets[part_offsets]
                id_counts = np.diff(id_offsets)
                for word_indices, text_offsets in blocks:
                    ordered_ids = ids[
                        concat_ranges(id_offsets[word_indices], id_counts[word_indices])
                    ]
                    yield pa.ListArray.from_arrays(
                        lengths_to_offsets(id_counts[word_indices])[text_offsets],
                        ordered_ids,
                    )

    return encode_partition


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[Iterator[pa.Array]], Iterator[tuple]]:
    """Build a partition function that yields each batch of token ids together with its decoded bytes."""
    vocabulary = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "hex": [token.hex() for token in ranks],
        }
    )
    tokens = spark.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        with _connect_duckdb(tokens=tokens.value) as conn:
            for batch in batches:
                yield batch, _decode_batch(conn, batch)

    return decode_partition


@contextmanager
def _connect_duckdb(**tables: pa.Table) -> Iterator[duckdb.DuckDBPyConnection]:
    """Open an in-memory DuckDB database containing ``tables``, single-threaded because a task has one core."""
    with duckdb.connect(config={"threads": 1}) as conn:
        for name, table in tables.items():
            conn.from_arrow(table).create(name)
        yield conn


def _split_long_words(
    words: pa.Array, max_lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split long words between bytes that are never adjacent in a token, since no merge can cross there.

    Returns the parts and the index of each word's first part.
    """
    data, offsets = flat(words)
    sizes = np.diff(offsets)
    candidates = concat_ranges(
        offsets[:-1][sizes > LONG_WORD_BYTES] + 1, sizes[sizes > LONG_WORD_BYTES] - 1
    )
    boundaries = np.sort(
        np.r_[
            offsets,
            candidates[max_lengths[data[candidates - 1], data[candidates]] == 0],
        ]
    )
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_words(
    conn: duckdb.DuckDBPyConnection,
    words: pa.Array,
    byte_ids: np.ndarray,
    max_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and each word's offset into them."""
    data, offsets = flat(words)
    sizes = np.diff(offsets)
    is_long = sizes > LONG_WORD_BYTES
    chunk_ids = offsets[:-1] // ROWS_PER_QUERY
    results = [np.empty((3, 0), np.int32)]
    for query, mask in (
        (MERGE_LEFTMOST_PAIRS_SQL, ~is_long),
        (MERGE_INDEPENDENT_PAIRS_SQL, is_long),
    ):
        for chunk_id in np.unique(chunk_ids[mask]):
            selected = np.flatnonzero(mask & (chunk_ids == chunk_id)).astype(np.int32)
            word_indices = np.repeat(selected, sizes[selected])
            byte_pos = concat_ranges(offsets[selected], sizes[selected])
            ids = byte_ids[data[byte_pos]]
            next_ids = np.where(
                byte_pos + 1 < offsets[word_indices + 1], np.roll(ids, -1), -1
            )
            token_pos = (byte_pos - offsets[word_indices]).astype(np.int32)
            conn.register(
                "letters",
                pa.table(
                    {
                        "word": word_indices,
                        "place": token_pos,
                        "id": ids,
                        "next_id": next_ids,
                    }
                ),
            )
            max_token_length = max_lengths[data[byte_pos[:-1]], data[byte_pos[1:]]].max(
                initial=1
            )
            results.append(
                np.array(
                    list(
                        conn.execute(query.format(reach=max_token_length))
                        .fetchnumpy()
                        .values()
                    )
                )
            )
    word_indices, token_pos, ids = np.concatenate(results, axis=1)
    id_offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
    ordered_ids = np.empty_like(ids)
    ordered_ids[id_offsets[word_indices] + token_pos] = ids
    return ordered_ids, id_offsets


def _decode_batch(
    conn: duckdb.DuckDBPyConnection, batch: pa.ListArray
) -> pa.BinaryArray:
    """Decode a batch with at most ``ROWS_PER_QUERY`` ids per query. A text may span multiple queries."""
    ids = batch.flatten()
    lengths = batch.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    match_counts = np.zeros(len(batch), np.int64)
    sizes = np.zeros(len(batch), np.int64)
    parts = [np.empty(0, np.uint8)]
    for start in range(0, len(ids), ROWS_PER_QUERY):
        text_indices = run_indices(np.diff(offsets.clip(start, start + ROWS_PER_QUERY)))
        token_pos = np.arange(len(text_indices), dtype=np.int32)
        conn.register(
            "ids",
            pa.table(
                {
                    "text": text_indices,
                    "place": token_pos,
                    "id": ids.slice(start, len(text_indices)),
                }
            ),
        )
        joined = conn.sql(DECODE_TOKENS_SQL).to_arrow_table()
        data, data_offsets = flat(joined["decoded"].combine_chunks())
        match_counts[joined["text"].to_numpy()] += joined["known"].to_numpy()
        sizes[joined["text"].to_numpy()] += np.diff(data_offsets)
        parts.append(data)
    decoded = to_binary_array(np.concatenate(parts), lengths_to_offsets(sizes)).cast(
        pa.binary()
    )
    return decoded.take(pa.array(np.arange(len(batch)), mask=match_counts < lengths))
