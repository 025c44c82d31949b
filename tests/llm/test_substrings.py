import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkshed.llm import queries, substrings
from linkshed.llm.anchors import find_pieces, find_repeats
from linkshed.llm.blocks import HASH_BASE
from linkshed.llm.suffix_sort import RollingHash, Suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    sha256,
    read_sample_rows,
)


def duplicate_byte_masks(bodies, window):
    """Yield a mask per text marking the bytes covered by a window that occurs more than once in the corpus."""
    windows = [
        [body[start : start + window] for start in range(len(body) - window + 1)]
        for body in bodies
    ]
    counts = Counter(substring for doc_windows in windows for substring in doc_windows)
    for body, doc_windows in zip(bodies, windows):
        mask = np.zeros(len(body), bool)
        for start in (
            start
            for start, substring in enumerate(doc_windows)
            if counts[substring] > 1
        ):
            mask[start : start + window] = True
        yield mask


def runs(mask):
    return [
        tuple(run)
        for run in np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
    ]


def assert_removal_matches_reference(spark, texts, window, **options):
    rows = collect_sorted(
        substrings.remove_repeated_substrings(
            documents(spark, texts), window=window, **options
        )
    )
    bodies = [(text or "").encode() for text in texts]
    for row, body, mask in zip(
        rows, bodies, duplicate_byte_masks(bodies, window), strict=True
    ):
        assert (row.removed_spans, row.kept_bytes) == (
            runs(mask),
            np.frombuffer(body, np.uint8)[~mask].tobytes(),
        )


@pytest.mark.parametrize("base", [int(HASH_BASE), 1])
def test_suffix_sort_handles_hash_collisions(base):
    # With base 1, all anagrams collide. Halves of the Thue-Morse sequence collide under any base.
    thue_morse = bytes(97 + i.bit_count() % 2 for i in range(4096))
    body = bytes(random.Random(1).choices(b"ab", k=300)) + thue_morse
    starts = np.r_[np.arange(300), 300 + np.arange(0, 4096, 64)]
    groups = (starts >= 100).astype(int)
    rolling_hash = RollingHash(np.frombuffer(body, np.uint8), base)
    order, lcp = Suffixes(rolling_hash, starts, len(body) - starts).sort(groups)
    suffixes = [(groups[i], body[starts[i] :]) for i in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(starts)))
    assert list(lcp[1:]) == [
        len(commonprefix([a, b])) if g == h else -1
        for (g, a), (h, b) in zip(suffixes, suffixes[1:])
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=9, max_size=60), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_piece_suffix_arrays_find_all_repeated_windows(texts, size_a, size_b):
    bodies, (gram, window) = [text.encode() for text in texts], sorted((size_a, size_b))
    pieces_by_doc = find_pieces(pa.array(bodies), window, gram).to_pylist()
    pieces = sorted(
        (p["key"], n, p["offset"], p["size"], p["anchors"])
        for n, doc_pieces in enumerate(pieces_by_doc)
        for p in doc_pieces
    )
    pieces = [
        piece
        for piece in pieces
        if sum(other[4] for other in pieces if other[0] == piece[0]) > 1
    ]
    masks = [np.zeros(len(body), bool) for body in bodies]
    if pieces:
        piece_bytes = pa.array(
            [
                bodies[doc_index][offset : offset + size]
                for _, doc_index, offset, size, _ in pieces
            ]
        )
        for piece_index, start, end in zip(
            *find_repeats(
                piece_bytes, np.array([piece[0] for piece in pieces]), window, gram
            )
        ):
            _, doc_index, offset, *_ = pieces[piece_index]
            masks[doc_index][offset + start : offset + end] = True
    assert list(map(runs, masks)) == list(
        map(runs, duplicate_byte_masks(bodies, window))
    )


def test_edge_case_texts_match_brute_force(spark):
    passage = generate_text(1, 150)
    long_text = generate_text(2, 12_000)
    ascii_text = passage.encode("ascii", "ignore").decode()
    texts = [
        f"1{ascii_text[:400]}2",
        f"3{ascii_text[:400]}4",
        f"5{ascii_text[410:809]}6",
        f"7{ascii_text[410:809]}8",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        "ab" * 40_000,
        "é" * 300 + "è",
        passage,
        passage,
        long_text,
        long_text[30_000:36_000],
        f"{generate_text(3, 90)}!" * 2,
    ]
    assert_removal_matches_reference(spark, [*EDGE_CASE_TEXTS, *texts], 400)


def test_splitting_skewed_keys_preserves_result(spark, monkeypatch):
    levels, original_repeats = [], substrings._repeats
    monkeypatch.setattr(
        substrings,
        "_repeats",
        lambda *args: levels.append(args[2]) or original_repeats(*args),
    )
    rng = random.Random(4)
    passage = generate_text(4, 16)
    texts = [
        f"{generate_text(n, 6)}{passage[rng.randint(0, 20) : rng.randint(60, 120)]}{generate_text(-n, 6)}"
        for n in range(80)
    ]
    assert_removal_matches_reference(spark, texts, 50, pieces_per_key=3)
    assert len(levels) == 3


def test_substring_dedup_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    bodies = [doc["text"].encode() for doc in docs]
    expected = [
        (
            doc["doc_id"],
            len(body),
            mask.sum(),
            len(runs(mask)),
            sha256(np.frombuffer(body, np.uint8)[~mask].tobytes()),
        )
        for doc, body, mask in zip(docs, bodies, duplicate_byte_masks(bodies, 400))
    ]
    assert collect_sorted(queries.substring_dedup_report(spark, sample_dir)) == expected
