"""Repetition quality filters based on the fraction of a text covered by duplicate word n-grams and lines.

Each text is evaluated independently, so no shuffle is needed. The default thresholds are those published for the
MassiveText corpus (Rae et al., 2021).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, greatest, lit, size, when

from linkshed.llm.blocks import (
    HASH_BASE,
    to_binary_array,
    flat,
    iter_text_blocks,
    lengths_to_offsets,
    run_indices,
    mix64,
    sum_runs,
)
from linkshed.llm.columns import utf8_bytes, with_arrow_columns
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_BYTES = 256 * 1024
WHITESPACE_BYTES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Maximum fraction of a text's characters in duplicate n-grams, keyed by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A text exactly at a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_words: float = 0.30
    max_dup_line_chars: float = 0.20
    max_ngram_chars: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_rules(
    docs: DataFrame, text: str = "text", rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the :func:`measure_repetition` metrics and the rule results ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` flags texts that are too short or have too many words in repeated windows. ``failed_rules``
    lists failures of those two rules and of the duplicate line and n-gram rules. ``kept`` is true if none failed.
    Null and empty texts fail as too short. Duplicate rows get identical results, and empty input gives empty output.
    """
    base_checks = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": _exceeds_ratio(
            "n_repeat_words", "n_words", rules.max_repeat_words
        ),
    }
    coverage_checks = {
        "repeated_lines": _exceeds_ratio(
            "dup_line_chars", "word_chars", rules.max_dup_line_chars
        )
    } | {
        f"repeated_{length}grams": _exceeds_ratio(
            f"dup_{length}gram_chars", "word_chars", limit
        )
        for length, limit in rules.max_ngram_chars.items()
    }
    failed_rules = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in (base_checks | coverage_checks).items()
            ]
        )
    )
    return measure_repetition(
        docs, text, tuple(rules.max_ngram_chars), rules.repeat_window
    ).withColumns(
        {
            "base_failed": greatest(*base_checks.values()),
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
    )


def measure_repetition(
    docs: DataFrame,
    text: str = "text",
    ngram_lengths: tuple[int, ...] = tuple(NGRAM_LIMITS),
    window: int = 8,
) -> DataFrame:
    """Add per-text repetition metrics. Words are split on ASCII whitespace, and only their code points are counted.

    * ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, word characters and :data:`SYMBOLS` characters.
    * ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line, totalling ``dup_line_chars``.
    * ``n_repeat_words``: words in any repeated sequence of ``window`` words, including its first occurrence.
    * ``dup_<n>gram_chars`` for each n in ``ngram_lengths``: characters in repeated n-grams, counting overlaps once.

    All metrics are 0 for a null or empty text.
    """
    if min(*ngram_lengths, window, 1) < 1:
        raise ValueError("An n-gram has at least one word")
    metric_names = [
        *METRIC_COLUMNS,
        *[f"dup_{length}gram_chars" for length in ngram_lengths],
    ]

    def measure_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in iter_text_blocks(batches, BLOCK_BYTES):
            metrics = _measure_block(texts, ngram_lengths, window)
            yield [metrics[name] for name in metric_names]

    return with_arrow_columns(
        docs,
        measure_partition,
        utf8_bytes(text),
        ", ".join(f"{name} bigint" for name in metric_names),
    )


def _exceeds_ratio(numerator: str, denominator: str, max_ratio: float) -> Column:
    """Check whether the ratio exceeds ``max_ratio``, using decimals to avoid rounding errors at the threshold."""
    return col(numerator) > lit(max_ratio).cast("decimal(12, 9)") * col(denominator)


def _measure_block(
    texts: pa.Array, ngram_lengths: tuple[int, ...], window: int
) -> dict[str, np.ndarray]:
    data, offsets = flat(texts)
    # Append a newline to each text so that words and lines never cross text boundaries.
    data = np.insert(data, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    in_word = ~_byte_membership_mask(data, WHITESPACE_BYTES)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    text_word_offsets = np.searchsorted(starts, offsets)
    # UTF-8 continuation bytes (10xxxxxx) do not count as characters.
    continuation_word_indices = np.searchsorted(
        ends, np.flatnonzero(data >> 6 == 2), "right"
    )
    word_lengths = (
        ends - starts - np.bincount(continuation_word_indices, minlength=len(starts))
    )
    metrics = {
        "n_words": np.diff(text_word_offsets),
        "word_chars": sum_runs(word_lengths, text_word_offsets),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(_byte_membership_mask(data, SYMBOLS)), offsets
            )
        ),
    }

    line_offsets = np.r_[0, np.flatnonzero(data == ord("\n")) + 1]
    text_line_offsets = np.searchsorted(line_offsets, offsets)
    line_word_offsets = np.searchsorted(starts, line_offsets)
    has_word = np.diff(line_word_offsets) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            _factorize_per_text(data, line_offsets, text_line_offsets),
            return_index=True,
        )[1]
    ] = False
    metrics["n_lines"] = sum_runs(has_word, text_line_offsets)
    metrics["n_dup_lines"] = sum_runs(is_duplicate, text_line_offsets)
    metrics["dup_line_chars"] = sum_runs(
        sum_runs(word_lengths, line_word_offsets) * is_duplicate, text_line_offsets
    )

    word_ids = _factorize_per_text(
        data[in_word], lengths_to_offsets(ends - starts), text_word_offsets
    )
    for length, covered_positions in _repeated_ngrams(
        word_ids, text_word_offsets, sorted({*ngram_lengths, window})
    ):
        covered_offsets = np.searchsorted(covered_positions, text_word_offsets)
        metrics[f"dup_{length}gram_chars"] = sum_runs(
            word_lengths[covered_positions], covered_offsets
        )
        if length == window:
            metrics["n_repeat_words"] = np.diff(covered_offsets)
    return metrics


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def _factorize_per_text(
    data: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Encode the strings delimited by ``offsets`` as integer ids, one per distinct (text, string) pair."""
    string_ids = to_binary_array(data, offsets).dictionary_encode().indices.to_numpy()
    return run_indices(np.diff(text_offsets)).astype(np.uint64) << np.uint64(
        32
    ) | string_ids.astype(np.uint64)


def _repeated_ngrams(
    word_ids: np.ndarray, text_offsets: np.ndarray, ngram_lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the positions of the words covered by n-grams repeated within their text.

    ``ngram_lengths`` must be ascending, as each 64-bit rolling hash is extended one word at a time. An n-gram can
    only repeat if its prefix does, so few candidates remain to extend and sort after the shortest length.
    """
    word_hashes = mix64(word_ids)
    text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))
    positions = np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    for length in range(1, ngram_lengths[-1] + 1):
        in_bounds = positions + length <= text_ends[positions]
        positions = positions[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[positions + length - 1]
        if length in ngram_lengths:
            is_duplicate = _duplicate_mask(hashes)
            positions = positions[is_duplicate]
            hashes = hashes[is_duplicate]
            is_covered = np.zeros(len(word_ids), bool)
            for i in range(length):
                is_covered[positions + i] = True
            yield length, np.flatnonzero(is_covered)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    adjacent_matches = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return is_duplicate
