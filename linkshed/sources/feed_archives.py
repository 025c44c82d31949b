"""Read zipped GTFS feeds. Python only decompresses them and finds record boundaries; Spark SQL does the rest.

An archive can only be decompressed by a single task, so that task just splits its files into chunks of complete
records. The chunks are materialized, then parsed and cast in parallel regardless of the archive's size.
"""

import io
import re
import zipfile
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, filterfalse, islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from linkshed.sources.csv_syntax import RECORD_PATTERN, split_fields_sql
from linkshed.sources.downloads import ZIP_ERRORS, flat_map_rows, open_zip
from linkshed.sources.schemas import FEED_SCHEMAS, apply_schema
from linkshed.toolkit.workspace import (
    save_with_metrics,
    run_concurrently,
    pickle_module_by_value,
    stash,
)

OK = "ok"
UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"
REQUIRED_TABLES = ("stops", "routes", "trips", "calendar", "stop_times")
KNOWN_TABLES = tuple(FEED_SCHEMAS)
TABLE_EXTENSION = ".txt"
# Values of the ``section`` column, in addition to one per known table.
MANIFEST = "manifest"
OTHER_TABLES = "other_tables"

SOURCE_SCHEMA = "archive_id bigint, feed_id string, table_name string"
UNPACKED_SCHEMA = (
    f"{SOURCE_SCHEMA}, status string, row_count bigint, zip_bytes binary, "
    "header string, records array<string>, section string"
)
# Spark reads Parquet in batches of a few thousand rows, so chunks must stay small.
RECORDS_PER_CHUNK = 250
CHUNKS_PER_BATCH = 256
READ_SIZE = 1024**2
BLANK_LINES = frozenset({"\n", "\r\n", "\r", ""})

pickle_module_by_value(__name__)


def with_status(archives: DataFrame) -> DataFrame:
    """Add each archive's ``status``: ``ok``, ``unreadable``, or ``incomplete`` if a required table is missing."""

    @arrow_udf("string")
    def get_status(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_get_archive_status(open_zip(content.as_py())) for content in contents],
            pa.string(),
        )

    return archives.withColumn("status", get_status("zip_bytes"))


def unpack_archives(
    archives: DataFrame, tables: Collection[str] | None = None
) -> DataFrame:
    """Extract the given tables (all by default) from every valid archive to working storage, along with a manifest.

    Query the result with :func:`manifest`, :func:`rejected`, :func:`feed_table` and :func:`other_tables`.
    Each archive is decompressed once, with checksums verified in the same pass. If an archive fails partway through,
    any chunks already written for it are excluded from the result.
    """
    downloads = archives.select("archive_id", "feed_id", "zip_bytes")
    extracted = flat_map_rows(
        downloads, partial(_unpack_archive, tables), UNPACKED_SCHEMA, CHUNKS_PER_BATCH
    )
    is_partial = f"status = '{UNREADABLE}' AND row_count > 0"
    unpacked, any_partial = save_with_metrics(
        lambda df: stash(df, "section"), extracted, f"bool_or({is_partial})"
    )
    if not any_partial:
        return unpacked
    chunks = unpacked.filter(col("section") != MANIFEST).join(
        unpacked.filter(is_partial), "archive_id", "left_anti"
    )
    return chunks.unionByName(_filter_section(unpacked, MANIFEST))


def manifest(unpacked: DataFrame) -> DataFrame:
    """Return one row per extracted file with its ``row_count``, plus one with no table name per rejected archive."""
    row_count = when(col("status") == OK, col("row_count")).alias("row_count")
    return _filter_section(unpacked, MANIFEST).select(
        "archive_id", "feed_id", "status", "table_name", row_count
    )


def rejected(unpacked: DataFrame) -> DataFrame:
    """Return ``archive_id``, ``zip_bytes`` and ``status`` for rejected archives without rereading the valid ones."""
    return (
        _filter_section(unpacked, MANIFEST)
        .filter(col("status") != OK)
        .select("archive_id", "zip_bytes", "status")
    )


def feed_table(unpacked: DataFrame, table: str) -> DataFrame:
    """Parse a known table from all archives and apply its schema. Unknown columns go in ``extra_columns``."""
    schema = FEED_SCHEMAS[table]
    raw_df = _parse_records(
        _filter_section(unpacked, table), list(schema.types), schema.aliases
    )
    return apply_schema(raw_df.drop("table_name"), table)


def feed_tables(
    unpacked: DataFrame, names: Sequence[str] = KNOWN_TABLES
) -> dict[str, DataFrame]:
    """Return :func:`feed_table` results keyed by table name, building their query plans concurrently."""
    return dict(
        zip(
            names,
            run_concurrently(
                unpacked.sparkSession,
                *[partial(feed_table, unpacked, n) for n in names],
            ),
        )
    )


def other_tables(unpacked: DataFrame) -> DataFrame:
    """Return the records of unknown tables, each with a ``fields`` map from column name to string value."""
    return _parse_records(
        _filter_section(unpacked, OTHER_TABLES), [], {}
    ).withColumnRenamed("extra_columns", "fields")


def _filter_section(unpacked: DataFrame, section: str) -> DataFrame:
    return unpacked.filter(col("section") == section)


def _parse_records(
    chunks: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Parse chunks into one row per record, with its source, ``columns`` as strings and a map of any extra columns."""
    source_cols = ("archive_id", "feed_id", "table_name")
    alias_pairs = ", ".join(f"'{alias}', '{name}'" for alias, name in aliases.items())
    rename_sql = (
        f"decode(trim(name), {alias_pairs}, trim(name))" if aliases else "trim(name)"
    )
    names_sql = f"transform({split_fields_sql('header')}, name -> {rename_sql})"
    known_cols_sql = f"array({', '.join(map(repr, columns))})"
    positions_sql = f"transform(concat({known_cols_sql}, extra), name -> int(array_position(names, name)) - 1)"

    def get_field(index: int | str) -> str:
        return f"nullif(get(fields, places[{index}]), '')"

    # Resolve column names once per chunk, then access each record's fields by position. Exploding a single-element
    # array prevents Spark from splitting the record again in every downstream filter.
    return (
        chunks.selectExpr(*source_cols, "records", f"{names_sql} AS names")
        .selectExpr("*", f"array_except(names, {known_cols_sql}) AS extra")
        .selectExpr("*", f"{positions_sql} AS places")
        .selectExpr(*source_cols, "extra", "places", "explode(records) AS record")
        .selectExpr(
            *source_cols,
            "extra",
            "places",
            f"explode(array({split_fields_sql('record')})) AS fields",
        )
        .selectExpr(
            *source_cols,
            *[f"{get_field(index)} AS {name}" for index, name in enumerate(columns)],
            f"map_from_arrays(extra, transform(extra, (name, n) -> {get_field(f'{len(columns)} + n')})) AS extra_columns",
        )
    )


def _list_table_names(archive: zipfile.ZipFile) -> set[str]:
    return {
        name.removesuffix(TABLE_EXTENSION)
        for name in archive.namelist()
        if name.endswith(TABLE_EXTENSION) and "/" not in name
    }


def _get_archive_status(archive: zipfile.ZipFile | None) -> str:
    if archive is None:
        return UNREADABLE
    return OK if _list_table_names(archive).issuperset(REQUIRED_TABLES) else INCOMPLETE


def _unpack_archive(
    tables: Collection[str] | None, archive_id: int, feed_id: str, content: bytes | None
) -> Iterator[dict]:
    archive = open_zip(content, verify=False)
    status = _get_archive_status(archive)
    archive_keys = {"archive_id": archive_id, "feed_id": feed_id}
    row_counts = {}
    names = _list_table_names(archive) if status == OK else ()
    to_extract = {
        archive.getinfo(name + TABLE_EXTENSION): name
        for name in names
        if tables is None or name in tables
    }
    try:
        for member in archive.infolist() if archive else ():
            with archive.open(member) as stream:
                if member in to_extract:
                    table, records = to_extract[member], chain.from_iterable(
                        _read_records(stream)
                    )
                    section, row_counts[table] = (
                        table if table in KNOWN_TABLES else OTHER_TABLES
                    ), 0
                    metadata = {
                        **archive_keys,
                        "table_name": table,
                        "section": section,
                        "header": next(records, None),
                    }
                    while chunk := list(islice(records, RECORDS_PER_CHUNK)):
                        row_counts[table] += len(chunk)
                        yield {**metadata, "records": chunk}
                else:
                    # Read the member to EOF to verify its checksum.
                    while stream.read(READ_SIZE):
                        continue
    except ZIP_ERRORS:
        status = UNREADABLE
    manifest_entry = {**archive_keys, "section": MANIFEST, "status": status}
    if status == OK:
        yield from (
            {**manifest_entry, "table_name": table, "row_count": count}
            for table, count in row_counts.items()
        )
    else:
        yield {
            **manifest_entry,
            "row_count": sum(row_counts.values()),
            "zip_bytes": content,
        }


def _read_records(stream: IO[bytes]) -> Iterator[Iterator[str]]:
    """Yield batches of raw CSV records. The last match of each read is carried over, as it may be incomplete."""
    reader = io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
    remainder = ""
    while text := reader.read(READ_SIZE + len(remainder)):
        *complete_records, remainder = re.findall(RECORD_PATTERN, remainder + text)
        yield filterfalse(BLANK_LINES.__contains__, complete_records)
    yield filterfalse(BLANK_LINES.__contains__, [remainder])
