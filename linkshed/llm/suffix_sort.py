"""Suffix array construction by merge sort, comparing suffixes using polynomial prefix hashes.

A binary search over the hashes finds the longest common prefix (LCP) of two suffixes in logarithmic time, and the
next byte determines their order. All merges at one level, and their binary searches, are vectorized.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkshed.llm.blocks import HASH_BASE, mix64
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

BYTES_PER_COMPARISON = 64

# Maps two arrays of suffix indices to the LCP length of each pair.
Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class RollingHash:
    """A byte array with precomputed prefix hashes modulo 2**64 for constant-time substring hashing."""

    def __init__(self, data: np.ndarray, base: int = int(HASH_BASE)) -> None:
        self.data = data
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data)) * data, out=self.prefixes[1:])
        self.unshift = _powers(pow(base, -1, 2**64), len(data) + 1)

    def grams(self, length: int) -> np.ndarray:
        """Return a well-mixed hash of every substring of ``length`` bytes."""
        hashes = self.prefixes[length:] - self.prefixes[:-length]
        hashes *= self.unshift[:-length]
        return mix64(hashes).view(np.int64)


class Suffixes:
    """Selected suffixes of a byte array, each defined by a start offset and a length."""

    def __init__(
        self, text: RollingHash, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._text = text
        self._starts = starts
        self._lengths = lengths

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes within each of the ascending ``groups`` and return the sort order and LCP array.

        Each LCP is with the previous entry, or -1 for the first entry of a group. Adjacent suffixes are compared
        byte by byte, which verifies the whole order. If a hash collision caused an incorrect order, the sort is
        retried with direct byte comparisons.
        """
        non_first = 1 + np.flatnonzero(groups[1:] == groups[:-1])
        lcp = np.full(len(groups), -1)
        for lcp_fn in (self._hashed_extension, self._direct_extension):
            order = self._merge_sort(groups, lcp_fn)
            lcp[non_first] = self._direct_extension(
                order[non_first], order[non_first - 1]
            )
            if not self._precedes(
                order[non_first], order[non_first - 1], lcp[non_first]
            ).any():
                break
        return order, lcp

    def _merge_sort(self, groups: np.ndarray, lcp_fn: Extension) -> np.ndarray:
        """Merge bottom-up: insert right-run suffixes by binary search, then fill the gaps with left-run suffixes."""
        order, width = np.arange(len(groups)), 1
        index_in_group = order - np.searchsorted(groups, groups)
        while len(right := np.flatnonzero(index_in_group & width)):
            index_in_run = index_in_group[right] % width
            low = right - index_in_run - width
            high = right - index_in_run
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                targets = order[right[active]]
                pivots = order[middle]
                precedes = self._precedes(targets, pivots, lcp_fn(targets, pivots))
                high[active[precedes]], low[active[~precedes]] = (
                    middle[precedes],
                    middle[~precedes] + 1,
                )
            # Non-decreasing insertion points keep this a permutation even if collisions make comparisons inconsistent.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + index_in_run] = True
            order[from_right], order[~from_right] = order[right], np.delete(
                order, right
            )
            width *= 2
        return order

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefixes = self._text.prefixes
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        starts = self._starts[np.stack([left, right])]
        start_hashes = prefixes[starts]
        inverse_powers = self._text.unshift[starts]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            hashes = (prefixes[starts + candidate_lcp] - start_hashes) * inverse_powers
            lcp = np.where(hashes[0] == hashes[1], candidate_lcp, lcp)
        return lcp

    def _direct_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chunks = sliding_window_view(
            np.pad(self._text.data, (0, BYTES_PER_COMPARISON)), BYTES_PER_COMPARISON
        )
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        active, offset = np.arange(len(lcp)), 0
        while len(active := active[lcp[active] > offset]):
            mismatches = (
                chunks[self._starts[left[active]] + offset]
                != chunks[self._starts[right[active]] + offset]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active[has_mismatch]] = np.minimum(
                lcp[active[has_mismatch]],
                offset + mismatches[has_mismatch].argmax(axis=1),
            )
            active = active[~has_mismatch]
            offset = offset + BYTES_PER_COMPARISON
        return lcp

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        return self._byte_after(left, lcp) < self._byte_after(right, lcp)

    def _byte_after(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        next_bytes = self._text.data.take(self._starts[suffixes] + offsets, mode="clip")
        return np.where(
            offsets < self._lengths[suffixes], next_bytes.astype(np.int16), -1
        )


def longest_matches(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP in its group, which is always with a neighbour in :meth:`Suffixes.sort` order."""
    max_lcp = np.empty_like(lcp)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
