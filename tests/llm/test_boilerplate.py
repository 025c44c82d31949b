from importlib.resources import files

from linkshed.llm import queries
from linkshed.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = files("linkshed.llm").joinpath("without_boilerplate.sql").read_text()


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )


def test_removes_line_only_from_hosts_where_it_is_frequent(spark):
    host_a_pages = [
        ("a", "Menu\none\n\nMenu\none"),
        ("a", " Menu\r\n\ntwo\nhalf"),
        ("a", "Menu"),
        ("a", "half\n\nfour"),
    ]
    other_pages = [
        ("b", "Menu\nx"),
        ("b", "y"),
        ("b", "z"),
        ("tiny", "Menu"),
        ("b", None),
    ]
    rows = collect_sorted(
        remove_boilerplate(
            make_pages_df(spark, host_a_pages + other_pages),
            "source",
            max_ratio=0.5,
            min_pages=2,
        )
    )
    assert [row.text for row in rows] == [
        "one\n\none",
        "\ntwo\nhalf",
        "",
        "half\n\nfour",
        *[t for _, t in other_pages],
    ]
    assert [
        (row.n_lines, row.n_lines_removed) for row in (rows[0], rows[2], rows[-1])
    ] == [(5, 2), (1, 1), (0, 0)]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [(None, "first\nsecond")] * 30 + [(None, "third")]
    assert [
        row.text
        for row in collect_sorted(
            remove_boilerplate(make_pages_df(spark, rows), "source")
        )
    ] == [t for _, t in rows]


def test_preserves_page_specific_lines_in_large_boilerplate_heavy_pages(spark):
    boilerplate = "\n".join(f"entry {i}" for i in range(150_000))
    rows = collect_sorted(
        remove_boilerplate(
            make_pages_df(
                spark, [("a", f"{line}\n{boilerplate}\n{line}") for line in "xyz"]
            ),
            "source",
        )
    )
    assert [(row.text, row.n_lines_removed) for row in rows] == [
        (f"{line}\n{line}", 150_000) for line in "xyz"
    ]


def test_edge_cases_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{text}\nFooter " for text in EDGE_CASE_TEXTS],
        generate_text(1, 30_000) + "\nFooter",
    ]
    pages_df = make_pages_df(
        spark, [(source, text) for source in (None, "", "a") for text in texts]
    )
    pages_df.union(pages_df.filter("doc_id < 15")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        queries.without_boilerplate(spark, str(tmp_path)), REFERENCE_SQL, tmp_path
    )


def test_query_matches_reference_sql(spark, larger_sample_dir):
    cleaned_df = queries.without_boilerplate(spark, larger_sample_dir)
    assert_matches_sql(cleaned_df, REFERENCE_SQL, larger_sample_dir)
    assert not cleaned_df.filter("n_lines_removed > 0").isEmpty()
