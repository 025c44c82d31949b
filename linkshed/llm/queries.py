"""Queries that run each operator on its full input table in a data directory. Long outputs are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from linkshed.llm import bpe, quality
from linkshed.llm.boilerplate import remove_boilerplate
from linkshed.llm.columns import utf8_bytes, digest, total_span_length
from linkshed.llm.decontamination import find_contamination
from linkshed.llm.sharding import assign_shards, record_size
from linkshed.llm.simhash import near_duplicate_classes
from linkshed.llm.substrings import remove_repeated_substrings
from linkshed.llm.token_counts import count_tokens
from linkshed.llm.vocabularies import (
    read_piece_scores,
    read_ranks,
    resolve_vocabulary_path,
)
from linkshed.sources.tables import Tables

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
SHARDS = 24


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_vocabulary_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode_and_decode(
        Tables(spark, data_dir).raw("documents"), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repetition_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, quality filter result and failed rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    coverage_cols = [
        "dup_line_chars",
        *[f"dup_{length}gram_chars" for length in quality.NGRAM_LIMITS],
    ]
    evaluated = quality.apply_rules(Tables(spark, data_dir).raw("documents"))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", *coverage_cols, "failed_rules"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    doc_metadata = (
        Tables(spark, data_dir)
        .raw("documents")
        .select(
            "doc_id",
            record_size("text").alias("size"),
            crc32(utf8_bytes("text")).alias("text_crc32"),
            lit("bytes").alias("law"),
            digest(utf8_bytes("text")).alias("content"),
        )
    )
    sharded = assign_shards(
        doc_metadata, shards, col("size"), col("content"), col("doc_id")
    )
    return sharded.drop("content").withColumn("grown_shard", lit(None).cast("int"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with per-site boilerplate lines removed, using ``source`` to identify the site."""
    cleaned = remove_boilerplate(
        Tables(spark, data_dir).raw("documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(Tables(spark, data_dir).raw("documents"))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for corpus-wide substring deduplication and a digest of the remaining bytes."""
    return remove_repeated_substrings(Tables(spark, data_dir).raw("documents")).select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    tables = Tables(spark, data_dir)
    return find_contamination(tables.raw("documents"), tables.raw("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's language, source and token counts for its most probable unigram segmentation."""
    scores = read_piece_scores(resolve_vocabulary_path(PIECES_FILE, tokenizer_dir))
    token_counts = count_tokens(Tables(spark, data_dir).raw("documents"), scores)
    return token_counts.select(
        "doc_id", "lang", "source", "n_pre_tokens", "n_tokens", "log_probability"
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
