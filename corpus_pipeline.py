"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last return the columns of ``documents``, passing extra columns through unchanged
regardless of name. Ids may be null or duplicated, and a null source is treated as a separate site. Duplicate rows are
handled identically until deduplication. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from linkshed.llm import bpe
from linkshed.llm.boilerplate import remove_boilerplate
from linkshed.llm.columns import utf8_bytes, digest
from linkshed.llm.decontamination import find_contamination
from linkshed.llm.quality import apply_rules
from linkshed.llm.queries import RANKS_FILE
from linkshed.llm.simhash import drop_near_duplicates
from linkshed.llm.vocabularies import read_ranks, resolve_vocabulary_path
from linkshed.sources.tables import Tables
from linkshed.toolkit.workspace import discarding_stashes, keeping_stashes, stash

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 1024**2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the repetition rules, including those with null or empty text."""
    _set_default_arrow_batch_size(spark)
    return apply_rules(_nest_row_as_struct(docs)).filter("kept").select("doc.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars``. No documents are dropped."""
    cleaned = remove_boilerplate(_nest_row_as_struct(docs), host="doc.source")
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_doc = (
        col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_doc.alias("doc")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near duplicates and repeated rows, keeping one row with the lowest id per cluster."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    flagged = find_contamination(
        _nest_row_as_struct(docs), Tables(spark, sf_dir).raw("benchmark")
    )
    return flagged.filter("NOT contaminated").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (no tokens for null text) and flag whether it round-trips exactly."""
    _set_default_arrow_batch_size(spark)
    ranks = read_ranks(resolve_vocabulary_path(RANKS_FILE))
    return bpe.encode_and_decode(
        docs.withColumn("original", digest(utf8_bytes("text"))), ranks
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (digest("decoded") == col("original")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Only the final output is retained after the run.
    """
    docs = Tables(spark, sf_dir).raw("documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with discarding_stashes():
        for stage in filter_stages:
            docs = stash(stage(spark, docs, sf_dir))
        with keeping_stashes():
            return stash(final_stage(spark, docs, sf_dir))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already configures a size. This does not affect results.

    Several copies of a batch are held off-heap, where earlier stages leave executors little free memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _nest_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a ``doc`` struct, so operators cannot overwrite the input columns."""
    return docs.select(struct("*").alias("doc"), "text")
