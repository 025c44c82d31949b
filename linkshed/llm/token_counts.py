"""Count tokens under a unigram model without materializing them. No shuffle is required.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a trie of its distinct
pre-tokens, computes the Viterbi forward score once per node, and reads a pre-token's count from its terminal node.

A forward value is encoded as the complex number ``score - tokens * 1j``. NumPy compares the real part first, so the
maximum is the most probable segmentation, with ties broken by the fewest tokens.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from linkshed.llm.blocks import (
    flat,
    iter_text_blocks,
    lengths_to_offsets,
    run_indices,
    sum_runs,
)
from linkshed.llm.columns import text_or_empty, with_arrow_columns
from linkshed.llm.pre_tokens import deduplicate_pre_tokens, split_at_spaces
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Bytes of text buffered for deduplication. Each distinct pre-token is scored once per buffer.
DEDUP_BUFFER_BYTES = 32 * 1024**2
# Bytes of sorted pre-tokens per chunk. The trie is built and scored one chunk of adjacent branches at a time.
BRANCH_BYTES = 512 * 1024
CODE_POINT_BITS = 21
# Scores are fixed-point, in millionths of a nat, so that sums and ties between segmentations are exact.
SCORE_SCALE = 1_000_000
# Penalty in nats for an unknown character, relative to the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], text_col: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_probability`` of the text's most probable segmentation.

    ``scores`` maps each piece to its log probability. As in SentencePiece, a space is prepended to the text, a
    pre-token starts at every space, and an out-of-vocabulary character counts as one token per UTF-8 byte. Ties
    between segmentations are broken by the fewest tokens. Null or empty text yields zeros. Duplicate rows get
    identical counts, and empty input returns an empty DataFrame.
    """
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(vars(Pieces.of(scores)))

    def count_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        pieces = Pieces(**broadcast_pieces.value)
        for words, blocks in deduplicate_pre_tokens(
            batches, split_at_spaces, DEDUP_BUFFER_BYTES
        ):
            word_scores, token_counts = _score_words(words, pieces)
            for word_ids, offsets in blocks:
                totals = [
                    sum_runs(values[word_ids], offsets)
                    for values in (token_counts, word_scores)
                ]
                yield [np.diff(offsets), totals[0], totals[1] / SCORE_SCALE]

    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_arrow_columns(
        docs,
        count_partition,
        make_valid_utf8(text_or_empty(text_col)).cast("binary"),
        schema,
    )


@dataclass(frozen=True)
class Pieces:
    """A vocabulary automaton that matches pieces in reverse, from the last character. State 0 is the initial state."""

    moves: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "Pieces":
        """Build the automaton. States that do not match a complete piece have a NaN score."""
        if not log_probabilities or "" in log_probabilities:
            raise ValueError("A vocabulary needs pieces, none of them empty")
        transitions, final_states = {}, []
        for piece in log_probabilities:
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            final_states.append(state)
        scores = np.full(len(transitions) + 1, np.nan)
        scores[final_states] = [
            round(score * SCORE_SCALE) for score in log_probabilities.values()
        ]
        transition_keys, states = np.array(sorted(transitions.items())).T.copy()
        return cls(
            transition_keys,
            states,
            scores,
            np.nanmin(scores) - UNKNOWN_PENALTY * SCORE_SCALE,
        )

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning 0 where no piece has the resulting suffix."""
        transition_keys = states << CODE_POINT_BITS | characters
        indices = np.searchsorted(self.moves, transition_keys).clip(
            max=len(self.moves) - 1
        )
        return self.targets[indices] * (self.moves[indices] == transition_keys)


class Trie:
    """A trie of sorted, distinct, non-empty words. Nodes are numbered in level order, with the root as 0."""

    def __init__(self, words: pa.Array) -> None:
        self._characters = np.frombuffer(
            flat(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_ids = run_indices(lengths)
        positions = np.arange(len(self._characters))
        self._depths = positions - offsets[word_ids] + 1

        # Each word shares its common prefix with the previous word and adds nodes from the first mismatch onward.
        prev_lengths = np.r_[0, lengths][word_ids]
        mismatch_counts = lengths_to_offsets(
            (self._depths > prev_lengths)
            | (self._characters != self._characters[positions - prev_lengths])
        )
        is_new = mismatch_counts[1:] > mismatch_counts[offsets[word_ids]]
        level_order = np.argsort(
            self._depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self._node_at = np.empty_like(positions)
        self._node_at[level_order] = np.cumsum(is_new[level_order])
        self._added_at = level_order[is_new[level_order]]
        self.terminals = self._node_at[offsets[1:] - 1]

    def __len__(self) -> int:
        return len(self._added_at) + 1

    def forward_values(self, pieces: Pieces) -> np.ndarray:
        """Compute the Viterbi forward value of each node's prefix from its ancestors, one level at a time."""
        nodes, ancestors, piece_values = map(
            np.concatenate, zip(*self._last_pieces(pieces))
        )
        node_order = np.argsort(nodes, kind="stable")
        ancestors = ancestors[node_order]
        piece_values = piece_values[node_order]
        offsets = lengths_to_offsets(np.bincount(nodes))
        values = np.zeros(len(self), complex)
        level_offsets = (
            1 + np.cumsum(np.bincount(self._depths[self._added_at]))
        ).tolist()
        for start, stop in zip(level_offsets, level_offsets[1:]):
            level_slice = slice(offsets[start], offsets[stop])
            candidates = values[ancestors[level_slice]] + piece_values[level_slice]
            values[start:stop] = np.maximum.reduceat(
                candidates, offsets[start:stop] - level_slice.start
            )
        return values

    def _last_pieces(
        self, pieces: Pieces
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matching pieces of each length as arrays of (end node, ancestor before the piece, piece value)."""
        ends = self._added_at
        states = np.zeros(len(self._added_at), np.int64)
        length = 1
        while len(ends):
            characters = self._characters[ends - length + 1]
            has_more = self._depths[ends] > length
            states = pieces.step(states, characters)
            piece_values = pieces.scores[states] - 1j
            if length == 1:
                utf8_widths = 1 + np.searchsorted(
                    [0x80, 0x800, 0x10000], characters, "right"
                )
                piece_values = np.where(
                    np.isnan(piece_values),
                    pieces.unknown_score - utf8_widths * 1j,
                    piece_values,
                )
            is_match = ~np.isnan(piece_values)
            yield self._node_at[ends[is_match]], self._node_at[
                ends[is_match] - length
            ] * has_more[is_match], piece_values[is_match]
            can_extend = has_more & (states > 0)
            ends = ends[can_extend]
            states = states[can_extend]
            length = length + 1


def _score_words(words: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of each of the distinct ``words``."""
    order = pc.sort_indices(words).to_numpy()
    values = np.empty(len(words), complex)
    offset = 0
    for chunk in iter_text_blocks([words.take(order)], BRANCH_BYTES):
        trie = Trie(chunk)
        values[order[offset : offset + len(chunk)]] = trie.forward_values(pieces)[
            trie.terminals
        ]
        offset += len(chunk)
    return values.real.astype(np.int64), -values.imag.astype(np.int64)
