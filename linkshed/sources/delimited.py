"""Read CSV files with headers in parallel, and write them with string values preserved exactly."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    lit,
    min_by,
    nullif,
    octet_length,
)

from linkshed.sources.csv_syntax import ends_in_quotes, split_fields_sql
from linkshed.sources.schemas import cast_columns, apply_schema
from linkshed.toolkit.files import literal_pattern
from linkshed.toolkit.ordered import OrderedGroups, nearest_non_null, total
from linkshed.toolkit.workspace import keeping_stashes, stash

# Override Spark's defaults: escape quotes by doubling rather than with a backslash, and don't trim on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_RECORD_BYTES = 128 * 1024**2
FIELDS_EXPR = split_fields_sql("value")
NOT_BLANK_CONDITION = r"value NOT IN ('', '\r')"


def read_csv(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns. Empty fields become null.

    Files are always split into lines in parallel. If a quick scan finds quoted line breaks, the multiline records
    are reassembled. Raises ValueError if a quoted field is unclosed or a multiline record exceeds ``max_record_bytes``.
    """
    metadata_cols = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    raw_df = spark.read.text(literal_pattern(path), lineSep="\n")
    lines = raw_df.selectExpr(
        "value", *metadata_cols, "monotonically_increasing_id() AS line"
    )
    header = (
        lines.filter(f"block = 0 AND {NOT_BLANK_CONDITION}")
        .withColumn("names", expr(FIELDS_EXPR))
        .first()
    )
    if header and _has_one_record_per_line(lines, header.value):
        names, records = header.names, raw_df.filter(NOT_BLANK_CONDITION).filter(
            col("value") != header.value
        )
    else:
        names, records = _split_headers(
            _merge_multiline_records(stash(lines), path, max_record_bytes), path
        )
    fields = [
        nullif(get("fields", index), lit("")).alias(name.strip())
        for index, name in enumerate(names)
    ]
    # Use explode, as Spark would inline a plain projection into every downstream filter and split the record again.
    return records.selectExpr(f"explode(array({FIELDS_EXPR})) AS fields").select(
        *fields
    )


def _has_one_record_per_line(lines: DataFrame, header: str) -> bool:
    """Return True if no field spans lines and each file has the header on its first line only."""
    is_header = col("value") == header
    block_stats = (
        lines.filter(NOT_BLANK_CONDITION)
        .groupBy("file", "block")
        .agg(
            bool_or(ends_in_quotes(col("value"), False)).alias("spans_lines"),
            count_if(is_header).alias("headers"),
            min_by(is_header, "line").alias("header_first"),
        )
    )
    return block_stats.filter(
        "spans_lines OR headers != int(block = 0) OR header_first != (block = 0)"
    ).isEmpty()


def _merge_multiline_records(
    lines: DataFrame, path: str, max_record_bytes: int
) -> DataFrame:
    """Return one row per record with the position of its first line. Only multiline records are shuffled."""
    line_to_record = stash(_find_multiline_record_lines(lines))
    grouped = lines.join(line_to_record, "line").groupBy("file", "record")
    stats = grouped.agg(
        bool_and("left_open").alias("unclosed"),
        F.sum(octet_length("value") + 1).alias("bytes"),
    )
    if not stats.filter(col("unclosed") | (col("bytes") > max_record_bytes)).isEmpty():
        raise ValueError(
            f"A quoted field in {path} is never closed, or not within {max_record_bytes} bytes"
        )
    record_text = array_join(
        expr("sort_array(collect_list(struct(block, line, value))).value"), "\n"
    )
    multiline_records = grouped.agg(record_text.alias("value")).select(
        "value", "file", "record.*"
    )
    return (
        lines.join(line_to_record, "line", "left_anti")
        .filter(NOT_BLANK_CONDITION)
        .unionByName(multiline_records)
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to its ``record``, with ``left_open`` set if it ends inside quotes.

    Each line's ending quote state is computed for both starting states, inside and outside quotes. A line therefore
    either resets, toggles or preserves the state. The state at any line follows from the last reset and the number
    of toggles since, which running aggregates provide without a sequential scan of the file.
    """
    end_states = {
        "opens": ends_in_quotes(col("value"), False),
        "stays_open": ends_in_quotes(col("value"), True),
    }
    toggle_count = "coalesce(swaps, 0)"
    starts_in_quotes = f"(coalesce(settled, 0) + {toggle_count}) % 2 = 1"
    return (
        OrderedGroups.of(
            lines.withColumns(end_states).drop("value"), ["file"], ["block", "line"]
        )
        .before(swaps=total("int(opens AND NOT stays_open)"))
        .before(
            settled=nearest_non_null(
                f"if(opens = stays_open, int(opens) + {toggle_count}, NULL)"
            )
        )
        .before(
            started=nearest_non_null(
                f"if({starts_in_quotes}, NULL, struct(block, line))"
            )
        )
        .rows()
        .filter(f"opens OR {starts_in_quotes}")
        .selectExpr(
            "line",
            f"if({starts_in_quotes}, started, struct(block, line)) AS record",
            f"if({starts_in_quotes}, stays_open, opens) AS left_open",
        )
    )


def _split_headers(records: DataFrame, path: str) -> tuple[list[str], DataFrame]:
    """Return the column names and the data records. Raises ValueError if the files have different headers."""
    header_lines = stash(
        records.groupBy("file")
        .agg(expr("min(struct(block, line)).line AS line"))
        .drop("file")
    )
    headers = (
        records.join(header_lines, "line").selectExpr(FIELDS_EXPR).distinct().take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"The files in {path} have different headers")
    return headers[0][0] if headers else [], records.join(
        header_lines, "line", "left_anti"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a connection summary. Codes and names are never null, so empty ones are read as empty strings."""
    return apply_schema(read_csv(spark, path), "published_links").fillna("")


def write_summary_csv(summary: DataFrame, path: str) -> DataFrame:
    """Write a connection summary as CSV and return it read back from ``path``.

    An observation on the write detects line breaks in string columns. If there are none, the multiline scan is skipped.
    """
    string_values = concat_ws(
        "", *[name for name, dtype in summary.dtypes if dtype == "string"]
    )
    observation = Observation()
    write_csv(
        summary.observe(
            observation, bool_or(string_values.rlike("[\r\n]")).alias("has_breaks")
        ),
        path,
    )
    if observation.get["has_breaks"]:
        with keeping_stashes():
            return cast_columns(
                read_csv(summary.sparkSession, path), dict(summary.dtypes)
            ).fillna("")
    return (
        summary.sparkSession.read.schema(summary.schema)
        .options(**CSV_OPTIONS)
        .csv(literal_pattern(path))
        .fillna("")
    )
