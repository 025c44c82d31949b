import pytest

import corpus_pipeline
from linkshed.llm.queries import RANKS_FILE
from linkshed.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.llm.corpus import collect_sorted, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, n_words string"
FOOTER = "All rights reserved"
BENCHMARK_ITEM = generate_text(100, 12)
CLEAN_TEXTS = {
    0: generate_text(0, 3000),
    1: generate_text(1, 60),
    2: generate_text(2, 60),
    3: generate_text(3, 60),
}


def write_corpus(spark, output_dir, texts):
    rows = [
        (doc_id, text, None, "site", text and len(text) or 0, "mine", "mine")
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {doc_id: f"{text}\n{FOOTER}" for doc_id, text in CLEAN_TEXTS.items()}
    texts |= {
        4: None,
        5: "",
        6: "spam " * 50,
        7: CLEAN_TEXTS[1],
        8: CLEAN_TEXTS[0] + " more",
        9: f"{generate_text(9, 40)} {BENCHMARK_ITEM}",
    }
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*texts.items(), (2, texts[2])]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted(docs_df)])
    assert doc_ids_by_stage == [[0, 1, 2, 2, 3, 7, 8, 9]] * 2 + [
        [0, 1, 2, 3, 9],
        [0, 1, 2, 3],
    ]
    assert collect_sorted(docs_df) == [
        (doc_id, text, None, "site", len(text), "mine", "mine")
        for doc_id, text in CLEAN_TEXTS.items()
    ]


def test_pipeline_returns_tokenized_clean_texts(spark, corpus_dir):
    tokens_by_id = {
        rank: token
        for token, rank in read_ranks(resolve_vocabulary_path(RANKS_FILE)).items()
    }
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in rows
    } == CLEAN_TEXTS
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(None, None)])
    ).isEmpty()
