import random
import re
from collections import defaultdict

import pytest

from linkshed.llm import queries
from linkshed.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    sha256,
    read_sample_rows,
)


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(texts, items, window_words=10):
    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window_words + 1, bool(item_words))):
            ngram_index[item_words[start : start + window_words]].add(item_id)
    for doc_words in map(words, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[doc_words[start : start + length]]
        yield len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_contamination_matches_reference(
    spark, texts, items, window_words=10, **options
):
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    rows = collect_sorted(
        find_contamination(
            documents(spark, texts), benchmark_df, window_words=window_words, **options
        )
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, brute_force_contamination(texts, items, window_words), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == hit_positions


def test_edge_case_items_and_documents_match_brute_force(spark):
    item = generate_text(1, 14)
    null_id_item = generate_text(2, 12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (30, "x " * 12),
    ]
    short_prefix = " ".join(item.split()[:9])
    texts = [
        item,
        item,
        short_prefix,
        item.replace(" ", "_,").replace("a", "A"),
        item.upper(),
        null_id_item,
        "x " * 3000,
        "x " * 9,
    ]
    assert_contamination_matches_reference(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "words Two", f"{generate_text(3, 40_000)} {item}"],
        items,
    )


@pytest.mark.parametrize("size, bitmap_rows", [(6, 2**20), (2, 1)])
def test_small_vocabulary_texts_match_brute_force(spark, size, bitmap_rows):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(4, 9))))
        for item_id in range(12)
    ]
    assert_contamination_matches_reference(
        spark, texts, items, size, bitmap_rows=bitmap_rows
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_contamination_matches_reference(spark, EDGE_CASE_TEXTS, [])


def test_query_matches_brute_force(spark, larger_sample_dir):
    docs = read_sample_rows(larger_sample_dir, "documents")
    items = read_sample_rows(larger_sample_dir, "benchmark")
    reference_results = brute_force_contamination(
        [doc["text"] for doc in docs], [item.values() for item in items]
    )
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(hit_positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(hit_positions),
        )
        for doc, (n_words, hit_positions, ids) in zip(docs, reference_results)
    ]
    assert (
        collect_sorted(queries.benchmark_overlap(spark, larger_sample_dir)) == expected
    )
    assert any(row[-1] for row in expected)
