"""Vectorized pre-tokenization of text blocks and deduplication of the resulting pre-tokens."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

from linkshed.llm.blocks import (
    to_binary_array,
    flat,
    iter_text_blocks,
    lengths_to_offsets,
)
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Split texts in blocks small enough to fit in the CPU cache.
BLOCK_BYTES = 1024**2
# Pre-tokenization regex of the published 50k byte-level vocabularies, implemented by split_by_class.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
OTHER, LETTER, NUMBER, SPACE = range(4)

# A block's pre-tokens in input order, and the offset of each text in that array.
Split = tuple[pa.Array, np.ndarray]


def deduplicate_pre_tokens(
    batches: Iterable[pa.Array], split_fn: Callable[[pa.Array], Split], chunk_bytes: int
) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield the distinct pre-tokens and per-block (dictionary indices, text offsets) for each ~``chunk_bytes``."""
    for texts in iter_text_blocks(batches, chunk_bytes):
        pre_tokens, text_offsets = zip(
            *map(split_fn, iter_text_blocks([texts], BLOCK_BYTES))
        )
        block_offsets = lengths_to_offsets([len(block) for block in pre_tokens])
        pre_tokens = pa.chunked_array(pre_tokens).dictionary_encode().combine_chunks()
        yield pre_tokens.dictionary, list(
            zip(
                np.split(pre_tokens.indices.to_numpy(), block_offsets[1:-1]),
                text_offsets,
            )
        )


def split_at_spaces(texts: pa.Array) -> Split:
    """Prepend a space to each non-empty text and start a pre-token at every space."""
    data, offsets = flat(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    return _split_at_starts(data, offsets, np.flatnonzero(data == ord(" ")))


def character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class: letter, number, whitespace or other."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def split_by_class(texts: pa.Array, classes: np.ndarray) -> Split:
    """Split texts into :data:`SPLIT_PATTERN` matches using vectorized lookups in :func:`character_classes`."""
    data, offsets = flat(texts)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[offsets[offsets < len(data)]] = True
    is_first_byte = (data >> 6 != 2) | is_boundary
    first_bytes = data[is_first_byte]
    is_text_start = is_boundary[is_first_byte]
    char_classes = classes.take(first_bytes)
    char_classes[first_bytes >= 0xC0] = classes.take(
        _multibyte_code_points(data), mode="clip"
    )

    # A word is a run of one class. The last whitespace before a word is split off and, if a space, prefixes the word.
    is_token_start = is_text_start.copy()
    is_token_start[1:] |= char_classes[1:] != char_classes[:-1]
    before_word = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_token_start[:-1] |= before_word
    is_token_start[1:] &= ~(before_word & (first_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_start & (first_bytes == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(is_token_start)]
        for i in range(1, len(contraction)):
            matches = matches[
                (first_bytes[matches + i] == contraction[i])
                & ~is_text_start[matches + i]
            ]
        ends = matches + len(contraction)
        (
            is_token_start[matches + 1],
            is_token_start[ends[ends < len(is_token_start)]],
        ) = (False, True)
    is_boundary[is_first_byte] = is_token_start
    return _split_at_starts(data, offsets, np.flatnonzero(is_boundary))


def _multibyte_code_points(data: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences in ``data`` into code points."""
    positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[positions] >= 0xE0) + (data[positions] >= 0xF0)
    code_points = data[positions] & 0x7F >> widths
    for i in (1, 2, 3):
        code_points = np.where(
            i < widths,
            code_points << 6 | data.take(positions + i, mode="clip") & 0x3F,
            code_points,
        )
    return code_points


def _split_at_starts(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> Split:
    return to_binary_array(data, np.r_[starts, len(data)]).cast(
        pa.binary()
    ), np.searchsorted(starts, offsets)
