"""Small synthetic text datasets for tests."""

import hashlib
import random

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne ru sta ven ol é ßi To Ar".split()
# Covers nulls, blank strings, whitespace variants, multibyte characters and a duplicate text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "a\tb\vc\fd\re\x1cf\x85g\xa0h i　 j\x00k",
    "naïve CAFÉ Straße İı ΟΔΟΣ 東京タワー 🙂🙂 é ٣٤½",
    "same text as the next",
    "same text as the next",
]


def generate_text(seed, num_words, words_per_line=12):
    """Generate text from random synthetic words, without long repeated n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def documents(spark, texts):
    """Create a documents DataFrame with zero-based IDs and at most three partitions."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_sample_rows(data_dir, table_name):
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
