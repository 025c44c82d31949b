"""Group identical byte windows by minimizer and find duplicates with sparse suffix arrays.

A window's anchor (its minimizer) is its n-gram with the lowest hash, and that hash is its key. Identical windows have
the same anchor at the same offset, wherever they occur. A piece is a run of consecutive windows in a text that share a
key. Every window belongs to exactly one piece, and all its duplicates are in pieces with the same key.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linkshed.llm.blocks import flat, run_indices, concat_ranges
from linkshed.llm.suffix_sort import RollingHash, Suffixes, longest_matches
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

PIECES_SCHEMA = "array<struct<key bigint, offset int, size int, anchors int>>"


def find_pieces(texts: pa.Array, window_size: int, ngram_size: int) -> pa.ListArray:
    """Split each text into pieces, returned as :data:`PIECES_SCHEMA`.

    Texts must be at least ``window_size`` bytes long. All windows in a piece overlap.
    """
    data, offsets = flat(texts)
    ngram_hashes = RollingHash(data).grams(ngram_size)
    ngrams_per_window = window_size - ngram_size + 1
    keys = _sliding_minimum(ngram_hashes, ngrams_per_window)

    last_windows = offsets[1:] - window_size
    bounds = np.unique(
        np.concatenate(
            [1 + np.flatnonzero(keys[1:] != keys[:-1]), offsets[:-1], last_windows + 1]
        )
    )
    within_text = (
        bounds[:-1] <= last_windows[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][within_text]
    stops = bounds[1:][within_text]
    # A key spans more windows than one anchor covers only in periodic text. Even splits then yield identical pieces.
    split_counts = -((starts - stops) // ngrams_per_window)
    starts = np.repeat(starts, split_counts) + ngrams_per_window * concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    last_starts = (
        np.minimum(starts + ngrams_per_window, np.repeat(stops, split_counts)) - 1
    )

    leading_anchors = np.flatnonzero(ngram_hashes[: len(keys)] == keys)
    last_window_counts = (
        sliding_window_view(ngram_hashes, ngrams_per_window)[last_starts]
        == keys[last_starts, None]
    ).sum(axis=1)
    anchor_counts = (
        np.searchsorted(leading_anchors, last_starts)
        - np.searchsorted(leading_anchors, starts)
        + last_window_counts
    )
    list_offsets = np.searchsorted(starts, offsets)
    int_fields = (
        starts - np.repeat(offsets[:-1], np.diff(list_offsets)),
        last_starts + window_size - starts,
        anchor_counts,
    )
    fields = [keys[starts], *(field.astype(np.int32) for field in int_fields)]
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays(fields, ["key", "offset", "size", "anchors"]),
    )


def find_repeats(
    pieces: pa.Array, keys: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece indices, starts and ends of spans covering duplicate windows in pieces sorted by ``keys``.

    A first suffix array, over the reversed text before each anchor, finds how far matches extend to the left. These
    are the only positions where a maximal match can start. A second, over those positions, finds where each ends.
    """
    data, offsets = flat(pieces)
    rolling_hash = RollingHash(data)
    anchors = np.flatnonzero(
        rolling_hash.grams(ngram_size)
        == np.repeat(keys, np.diff(offsets))[: len(data) - ngram_size + 1]
    )
    anchor_pieces = np.searchsorted(offsets, anchors, "right") - 1
    within_piece = anchors + ngram_size <= offsets[anchor_pieces + 1]
    anchors = anchors[within_piece]
    anchor_pieces = anchor_pieces[within_piece]
    buckets = np.searchsorted(keys, keys[anchor_pieces])
    right_lengths = offsets[anchor_pieces + 1] - anchors

    # Assign a window with multiple anchors to its first anchor.
    left_lengths = np.minimum(
        anchors - offsets[anchor_pieces], np.diff(anchors, prepend=-1) - 1
    ).clip(max=window_size - ngram_size)
    order, lcp = Suffixes(
        RollingHash(data[::-1]), len(data) - anchors, left_lengths
    ).sort(buckets)
    extension_keys = np.unique((buckets * window_size + lcp)[lcp >= 0])
    range_starts = np.searchsorted(
        extension_keys,
        buckets * window_size + (window_size - right_lengths).clip(min=0),
    )
    counts = (
        np.searchsorted(
            extension_keys, buckets * window_size + longest_matches(order, lcp), "right"
        )
        - range_starts
    ).clip(min=0)

    extension_ids = concat_ranges(range_starts, counts)
    extension_order = np.argsort(extension_ids, kind="stable")
    extension_ids = extension_ids[extension_order]
    anchor_ids = run_indices(counts)[extension_order]
    left_extensions = extension_keys[extension_ids] % window_size
    match_lengths = longest_matches(
        *Suffixes(
            rolling_hash,
            anchors[anchor_ids] - left_extensions,
            left_extensions + right_lengths[anchor_ids],
        ).sort(extension_ids)
    )
    is_duplicate = match_lengths >= window_size
    piece_ids = anchor_pieces[anchor_ids[is_duplicate]]
    starts = anchors[anchor_ids[is_duplicate]] - left_extensions[is_duplicate]
    return _merge_spans_per_piece(
        piece_ids, starts, starts + match_lengths[is_duplicate], offsets
    )


def _merge_spans_per_piece(
    piece_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans into one per piece, relative to the piece start. Its windows all overlap, so there are no gaps."""
    min_starts = offsets[1:].copy()
    max_ends = offsets[:-1].copy()
    np.minimum.at(min_starts, piece_ids, starts)
    np.maximum.at(max_ends, piece_ids, ends)
    matched_ids = np.unique(piece_ids)
    return (
        matched_ids,
        min_starts[matched_ids] - offsets[matched_ids],
        max_ends[matched_ids] - offsets[matched_ids],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
