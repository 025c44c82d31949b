"""Compute checksums from formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, length, lit, size, transform
from pyspark.sql.pandas.types import to_arrow_schema

from linkshed.llm.chat import extract_loss_text, parse_turns
from linkshed.toolkit.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

ROWS_PER_BATCH = 1000


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans.
    """
    turns = parse_turns("formatted")
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "whole",
        size(turns).cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    digests = parts.where("whole").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    multipart = parts.where("NOT whole")
    if multipart.isEmpty():
        return digests
    # Hashing is order-dependent and Spark's sha2 needs its entire input at once, so hash the sorted parts incrementally.
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = to_arrow_schema(digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            _digest_parts(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return digests.unionByName(
        sorted_parts.mapInArrow(digest_partition, digests.schema)
    )


def _digest_parts(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        part["loss_chars"] = len(part["loss"])
        counts = {name: count + part[name] for name, count in counts.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
