import math

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from linkshed.llm import queries
from linkshed.llm.token_counts import SCORE_SCALE, UNKNOWN_PENALTY, Trie, count_tokens
from linkshed.llm.vocabularies import read_piece_scores, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(resolve_vocabulary_path(queries.PIECES_FILE))


def brute_force_token_counts(texts, scores):
    """Segment each pre-token without caching, trying every matching vocabulary piece."""
    int_scores = {piece: round(score * SCORE_SCALE) for piece, score in scores.items()}
    unknown_score = min(int_scores.values()) - UNKNOWN_PENALTY * SCORE_SCALE
    max_piece_len = max(map(len, int_scores))
    for text in texts:
        words, best = [" " + word for word in text.split(" ")] if text else [], [(0, 0)]
        for word in words:
            best = best[-1:]
            for end in range(1, len(word) + 1):
                starts = [
                    start
                    for start in range(max(0, end - max_piece_len), end)
                    if word[start:end] in int_scores
                ]
                candidates = [
                    (best[start][0] + int_scores[word[start:end]], best[start][1] - 1)
                    for start in starts
                ]
                if word[end - 1] not in int_scores:
                    candidates.append(
                        (
                            best[-1][0] + unknown_score,
                            best[-1][1] - len(word[end - 1].encode()),
                        )
                    )
                best.append(max(candidates))
        yield len(words), -best[-1][1], best[-1][0] / SCORE_SCALE


def collect_token_counts(spark, texts, scores):
    return [
        row[2:] for row in collect_sorted(count_tokens(documents(spark, texts), scores))
    ]


def test_counts_match_brute_force(spark, scores):
    texts = [
        *EDGE_CASE_TEXTS,
        "the then there therefore  the",
        "a" * 20_000,
        "\U00010400ༀ",
        generate_text(1, 8_000),
    ]
    assert collect_token_counts(spark, texts, scores) == list(
        brute_force_token_counts(texts, scores)
    )


def test_segmentation_maximises_score_and_breaks_ties_by_fewest_tokens(spark):
    scores = {" ": -1, "a": -1, "b": -1, "c": -9, "ab": -2, "bc": -1}
    assert collect_token_counts(spark, ["abc", "ab", "é"], scores) == [
        (1, 3, -3.0),
        (1, 2, -3.0),
        (1, 3, -20.0),
    ]


def test_counts_are_additive_across_blocks(spark, scores):
    parts = [generate_text(seed, 70_000) for seed in range(3)]
    *part_counts, total_counts = collect_token_counts(
        spark, [*parts, " ".join(parts)], scores
    )
    assert total_counts == pytest.approx(tuple(map(sum, zip(*part_counts))), rel=1e-12)


def test_trie_has_one_node_per_distinct_prefix():
    words = sorted(["tea", "ten", "tent", "to", "in", "inn", "é"])
    trie = Trie(pa.array(words, pa.large_binary()))
    assert len(trie) == len(
        {word[:end] for word in words for end in range(len(word) + 1)}
    )
    assert len(set(trie.terminals)) == len(words)


def test_unigram_token_counts_match_tokenizers_library(spark, sample_dir, scores):
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    byte_fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *byte_fallback, *scores.items()], 0, True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(" ", "merged_with_next")
    expected = [
        len(tokenizer.encode(" " + doc["text"]))
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert [
        row.n_tokens
        for row in collect_sorted(queries.unigram_token_counts(spark, sample_dir))
    ] == expected
