"""Remove lines repeated across a host's pages, such as menus and footers, using only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkshed.llm.columns import (
    digest,
    binary_search_floor,
    evaluate_once,
    text_or_empty,
    temp_column_name,
    join_lookup,
)
from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.workspace import stash

MAX_RATIO = 0.05
MIN_PAGES = 3
TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    pages: DataFrame,
    host: str,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the host's boilerplate lines from each page and add ``n_lines`` and ``n_lines_removed``.

    Boilerplate is detected by :func:`find_boilerplate_lines`. All other lines are preserved in order. Null text stays
    null and has no lines, and a page containing only boilerplate becomes empty. Duplicate rows get identical results,
    and empty input produces empty output.
    """
    # A host's list has at most 1 / max_ratio times as many lines as its average page, regardless of its page count.
    lines_by_host = find_boilerplate_lines(
        pages, host, text, max_ratio, min_pages
    ).groupBy("host")
    lookup_col = temp_column_name()
    cleaned_col = temp_column_name()

    def clean_lines(lines: Column) -> Column:
        content_lines = _exclude_lines_by_hash(
            lines, coalesce(col(lookup_col).lines, array())
        )
        return struct(
            content_lines.alias("kept"),
            coalesce(array_size(lines), lit(0)).cast("bigint").alias("total"),
        )

    content_lines = col(cleaned_col).kept
    n_lines = col(cleaned_col).total
    return (
        join_lookup(
            pages,
            col(host),
            stash(lines_by_host.agg(collect_list("line_hash").alias("lines"))),
            lookup_col,
        )
        .withColumn(
            cleaned_col, explode(array(evaluate_once(split(text, "\n"), clean_lines)))
        )
        .withColumns({text: array_join(content_lines, "\n"), "n_lines": n_lines})
        .withColumn(
            "n_lines_removed", n_lines - coalesce(array_size(content_lines), lit(0))
        )
        .drop(lookup_col, cleaned_col)
    )


def find_boilerplate_lines(
    pages: DataFrame,
    host: str,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages.

    Returns ``host``, ``line_hash``, ``n_pages`` and ``ratio``. A line must also appear on at least ``min_pages``
    pages, so that small sites do not lose all their content. Pages are deduplicated by host and text, so copies do not
    turn their own content into boilerplate. Lines are trimmed before comparison, and blank lines are ignored. Rows
    with a null host are treated as one site.
    """
    hashes = array_remove(
        transform(split(text_or_empty(text), "\n"), _line_hash), _line_hash(lit(""))
    )
    hashed = pages.select(
        col(host), digest(text_or_empty(text)), array_distinct(hashes)
    ).toDF("host", "page", "lines")
    distinct_pages = stash(hashed.dropDuplicates(["host", "page"]).drop("page"))
    host_totals = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    lines = distinct_pages.select("host", explode("lines").alias("line_hash"))
    line_counts = lines.groupBy("host", "line_hash").agg(count("*").alias("n_pages"))
    return (
        join_null_safe(
            line_counts.filter(col("n_pages") >= min_pages), host_totals, ["host"]
        )
        .selectExpr("host", "line_hash", "n_pages", "n_pages / host_pages AS ratio")
        .filter(col("ratio") > max_ratio)
    )


def _exclude_lines_by_hash(lines: Column, excluded_hashes: Column) -> Column:
    """Return the lines whose hash is not in ``excluded_hashes``.

    Binary search keeps this fast even for a very large page that is mostly boilerplate.
    """

    def drop_matches(hashes: Column, matches: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: ~get(
                matches, binary_search_floor(matches, hashes[i])
            ).eqNullSafe(hashes[i]),
        )

    def filter_lines(hashes: Column) -> Column:
        matches = sort_array(array_intersect(hashes, excluded_hashes))
        return evaluate_once(
            matches,
            lambda matches: when(
                size(matches) > 0, drop_matches(hashes, matches)
            ).otherwise(lines),
        )

    return evaluate_once(transform(lines, _line_hash), filter_lines)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(TRIM_CHARS)))
