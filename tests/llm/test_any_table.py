"""Contract tests for all text operators: passthrough columns, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from linkshed.llm import bpe
from linkshed.llm.boilerplate import remove_boilerplate
from linkshed.llm.decontamination import find_contamination
from linkshed.llm.quality import apply_rules
from linkshed.llm.sharding import assign_shards, record_size
from linkshed.llm.simhash import near_duplicate_classes
from linkshed.llm.substrings import remove_repeated_substrings
from linkshed.llm.token_counts import count_tokens
from linkshed.llm.url_lists import apply_url_rules
from tests.llm.corpus import documents, collect_sorted, generate_text

RANKS = {bytes([byte]): byte for byte in range(256)}
URL_ENTRIES_SQL = "SELECT 'a.test' AS pattern, 'block' AS action, NULL AS effective_at, NULL AS expires_at"
BENCHMARK_ITEMS_SQL = "SELECT 1 AS item_id, 'a test' AS text"
# Each operator is keyed by the name of a column that it adds.
OPERATORS = {
    "decoded": lambda df: bpe.decode(bpe.encode(df, RANKS), RANKS),
    "kept": apply_rules,
    "action": lambda df: apply_url_rules(
        df, df.sparkSession.sql(URL_ENTRIES_SQL), "text", "doc_id"
    ),
    "slot": lambda df: assign_shards(
        df, 2, record_size("text"), col("text"), col("doc_id")
    ),
    "n_lines": lambda df: remove_boilerplate(df, "host"),
    "component_id": near_duplicate_classes,
    "kept_bytes": remove_repeated_substrings,
    "contaminated": lambda df: find_contamination(
        df, df.sparkSession.sql(BENCHMARK_ITEMS_SQL)
    ),
    "n_tokens": lambda df: count_tokens(df, {"a": -1.0}),
}
PASSTHROUGH_COLUMNS = "id key row tag size place words lines body spans member host start end capture col count a.b c`d".split()


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_other_columns_and_handles_empty_input(spark, added):
    extra_cols = [*PASSTHROUGH_COLUMNS, added.upper()]
    docs_df = documents(spark, ["a.test", None, generate_text(1, 80)]).select(
        "*", *[lit("mine").alias(name) for name in extra_cols]
    )
    result_df = OPERATORS[added](docs_df)
    empty_df = OPERATORS[added](docs_df.filter("doc_id < 0"))
    rows = collect_sorted(result_df)
    assert [[row[name] for name in PASSTHROUGH_COLUMNS] for row in rows] == [
        ["mine"] * len(PASSTHROUGH_COLUMNS)
    ] * 3
    assert [name.lower() for name in result_df.columns].count(added) == 1 and rows[0][
        added
    ] not in ("mine", None)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
