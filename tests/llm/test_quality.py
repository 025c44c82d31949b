import re
from collections import Counter

from linkshed.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def covered_words(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }
    return [words[position] for position in positions]


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    line_counts = Counter(
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    )
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            len("".join(WORD_PATTERN.findall(line))) * (count - 1)
            for line, count in line_counts.items()
        ),
        "n_repeat_words": len(covered_words(words, 8)),
    } | {
        f"dup_{length}gram_chars": len("".join(covered_words(words, length)))
        for length in quality.NGRAM_LIMITS
    }


def assert_metrics_match_reference(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force_metrics(text)
        assert {name: row[name] for name in expected} == expected


def test_metrics_match_brute_force(spark):
    phrase = generate_text(2, 9)
    repetitive_texts = [
        "ha " * 7,
        "é " * 9,
        f"{phrase} x {phrase}\n{phrase}",
        "a\n \na\r\na\n \n#*$%&|<>",
        phrase,
        phrase,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(3, 60_000) + "\n" + generate_text(3, 500),
    ]
    assert_metrics_match_reference(
        collect_sorted(quality.measure_repetition(documents(spark, texts))), texts
    )


def test_reports_failed_rules(spark):
    five_gram = generate_text(4, 5)
    line = "Subscribe-to-the-newsletter-today"
    texts = [
        None,
        generate_text(5, 19),
        generate_text(5, 20),
        "spam " * 40,
        f"{five_gram} {generate_text(6, 20)} {five_gram}",
    ]
    rows = collect_sorted(
        quality.apply_rules(
            documents(
                spark, [*texts, "\n".join([line, generate_text(7, 20), line, line])]
            )
        )
    )
    assert [row.base_failed for row in rows] == [True, True, False, True, False, False]
    assert [row.kept for row in rows] == [False, False, True, False, False, False]
    assert [row.failed_rules for row in rows[-2:]] == [
        ["repeated_5grams"],
        ["repeated_lines"],
    ]


def test_text_exactly_at_threshold_passes(spark):
    texts = [
        f"{generate_text(8, 15)} {generate_text(9, num_filler_words)} {generate_text(8, 15)}"
        for num_filler_words in (70, 69)
    ]
    assert [
        row.base_failed
        for row in collect_sorted(quality.apply_rules(documents(spark, texts)))
    ] == [False, True]


def test_filtering_on_kept_evaluates_udf_once(spark):
    filtered_df = quality.apply_rules(documents(spark, ["a"])).filter("kept")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_query_retains_documents_labelled_high_quality(spark, larger_sample_dir):
    rows = collect_sorted(queries.repetition_quality_report(spark, larger_sample_dir))
    assert_metrics_match_reference(
        rows, [doc["text"] for doc in read_sample_rows(larger_sample_dir, "documents")]
    )
    high_quality_ids = {
        label["doc_id"]
        for label in read_sample_rows(larger_sample_dir, "labels")
        if label["quality"]
    }
    kept_flags = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.95 * len(kept_flags) > 0
