import random
import string

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkshed.llm import bpe, queries
from linkshed.llm.pre_tokens import SPLIT_PATTERN, character_classes, split_by_class
from linkshed.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    sha256,
    read_sample_rows,
)

CHARACTER_CLASSES = character_classes()
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\x1c\x85\xa0　'strevmld1٣.é東𐐀🙂"), max_size=14
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(max_size=8)
        | st.sampled_from(["'", "ll", "it's'll 've", "x're"]),
        min_size=1,
    )
)
def test_pre_tokenization_matches_regex(texts):
    words, offsets = split_by_class(pa.array(texts), CHARACTER_CLASSES)
    actual = [
        [word.decode() for word in words[start:stop].to_pylist()]
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(resolve_vocabulary_path(name))
    long_words = [
        "a" * 100_001,
        "=" * 257,
        "ab" * 500,
        "".join(random.Random(1).choices("etaoinsh", k=600)),
    ]
    long_words.append(
        "".join(random.Random(2).choices(string.ascii_letters + "éж東", k=200_000))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        "aaaaa aaa",
        "<|endoftext|> we'll   see\r\n\n it's 2024!  ",
        generate_text(1, 90_000),
    ]
    rows = collect_sorted(bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks))
    assert [row.token_ids for row in rows] == [
        make_tiktoken_encoder(ranks)(text or "") for text in texts
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_long_unsplittable_words_match_tiktoken(spark, name):
    ranks = read_ranks(resolve_vocabulary_path(name))
    rng = random.Random(3)
    lowercase_tokens = [
        token.decode() for token in ranks if token.isalpha() and token.islower()
    ]
    texts = ["".join(rng.choices(lowercase_tokens, k=6000))]
    for alphabet in ("ab", "aeo", "01", "-=", "-=_*.", " \n", "ÃÂ", "ое"):
        texts += [
            "".join(rng.choice(alphabet) * rng.randint(1, max_run) for _ in range(300))
            for max_run in (1, 4, 40)
        ]
    rows = collect_sorted(bpe.encode(documents(spark, texts), ranks))
    assert [row.token_ids for row in rows] == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_invalid_utf8_round_trips(spark):
    ranks = read_ranks(resolve_vocabulary_path(queries.RANKS_FILE))
    # Deliberately corrupted text.
    invalid_utf8 = [b"\x80a \xff\xfe", b"caf\xc3", b"\xa9 \xf0\x9f"]
    docs_df = spark.createDataFrame(
        enumerate(invalid_utf8), "doc_id bigint, text binary"
    ).coalesce(1)
    assert [
        bytes(row.decoded)
        for row in collect_sorted(bpe.decode(bpe.encode(docs_df, ranks), ranks))
    ] == invalid_utf8


def test_unknown_ids_decode_to_null(spark):
    tokens_df = spark.createDataFrame(
        enumerate([[1, 0], [0, 7], [None], [], None]),
        "doc_id int, token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in collect_sorted(
            bpe.decode(tokens_df.coalesce(1), {b"a": 0, b"\xff": 1})
        )
    ]
    assert decoded == [b"\xffa", None, None, b"", b""]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(documents(spark, ["a"]), {b"a": 0})


def test_query_returns_token_id_and_text_digests(spark, sample_dir):
    encode = make_tiktoken_encoder(
        read_ranks(resolve_vocabulary_path(queries.RANKS_FILE))
    )
    expected = [
        (
            doc["doc_id"],
            len(ids := encode(doc["text"])),
            sha256(" ".join(map(str, ids))),
            sha256(doc["text"]),
        )
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == expected
