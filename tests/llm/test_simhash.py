import random
import re

import numpy as np
import pytest
import xxhash

from linkshed.llm import queries
from linkshed.llm.gray_index import find_hamming_pairs, find_spanning_edges
from linkshed.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def all_close_pairs(codes, max_distance):
    bits = np.array(codes).view(np.uint64)
    return set(zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)))


def generate_clustered_hashes(seed):
    """Generate 64-bit hashes that form isolated points, long chains and one dense cluster in Hamming space."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for i in range(900):
        base_code = codes[3] if i % 3 == 0 else rng.choice(codes[-40:])
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return np.unique(np.array(codes, np.uint64)).view(np.int64)


def test_fingerprints_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "go go go go stop", generate_text(1, 40_000)]
    rows = collect_sorted(with_fingerprints(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == [
        fingerprint(text) for text in texts
    ]


def test_hamming_pairs_match_brute_force():
    codes = generate_clustered_hashes(1)
    assert {
        pair for batch in find_hamming_pairs(codes, codes, 2) for pair in zip(*batch)
    } == all_close_pairs(codes, 2)


@pytest.mark.parametrize("distance, page_codes", [(2, 3), (3, 50), (0, 4096)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, page_codes
):
    codes = generate_clustered_hashes(2).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(zip(codes), "code bigint"), distance, page_codes
    ).collect()
    expected = [
        (codes[left], codes[right]) for left, right in all_close_pairs(codes, distance)
    ]
    assert connected_components(codes, edges) == connected_components(codes, expected)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    long_text = generate_text(2, 5000)
    rows = [
        (7, long_text),
        (7, long_text),
        (9, long_text + " more"),
        (None, long_text),
        (7, "other"),
        (None, "alone"),
        (3, None),
        (2, " "),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    actual = [
        (row.doc_id, row.text, row.component_id)
        for row in near_duplicate_classes(docs_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((*r, c) for r, c in zip(rows, [7, 7, 7, 7, 7, None, 2, 2])), key=repr
    )
    expected_rows = [(7, long_text), (7, "other"), (None, "alone"), (2, " ")]
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=repr
    ) == sorted(expected_rows, key=repr)


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    codes = [fingerprint(doc["text"]) for doc in docs]
    components = connected_components(
        range(len(docs)), all_close_pairs(np.array(codes, np.uint64), 2)
    )
    expected = [
        (doc["doc_id"], f"{codes[i]:016x}", docs[components[i]]["doc_id"])
        for i, doc in enumerate(docs)
    ]
    assert collect_sorted(queries.simhash_classes(spark, sample_dir)) == expected
