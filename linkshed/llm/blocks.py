"""Flat array utilities for operators that process blocks of texts within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Odd Fibonacci hashing multiplier: 2**64 divided by the golden ratio. Hashes wrap around modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.LargeBinaryArray]:
    """Split batches of non-null texts into evenly sized blocks of at most about ``block_bytes`` bytes.

    Order is preserved, and individual texts are never split.
    """
    for batch in batches:
        batch = batch.cast(pa.large_binary())
        offsets = flat(batch)[1]
        target_offsets = np.linspace(0, offsets[-1], offsets[-1] // block_bytes + 2)[
            :-1
        ]
        boundaries = np.unique(
            np.r_[np.searchsorted(offsets, target_offsets), len(batch)]
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch[start:stop]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flat`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to decorrelate related values."""
    values = values * HASH_BASE
    values ^= values >> np.uint64(32)
    values *= HASH_BASE
    return values
