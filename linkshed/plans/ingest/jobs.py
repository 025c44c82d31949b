"""Jobs that ingest raw downloads and CSV folders into typed tables. Each job overwrites its previous output."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from linkshed.defaults import AS_OF
from linkshed.operators.connections import rollup
from linkshed.operators.spatial.geometry import describe_geometry
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable import service
from linkshed.operators.timetable.feeds import (
    enrich_calls,
    feed_status,
    with_global_ids,
)
from linkshed.operators.timetable.quality import with_unreadable_count
from linkshed.plans.common import resolve_output_folder
from linkshed.sources import feed_archives, shapefiles
from linkshed.sources.delimited import write_summary_csv
from linkshed.sources.schemas import FEED_SCHEMAS
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.joins import union_all
from linkshed.toolkit.workspace import (
    discarding_stashes,
    run_concurrently,
    spread,
    stash,
)

log = logging.getLogger(__name__)


def _write_outputs(
    spark: SparkSession, folder: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(replace_table, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(spark, *write_tasks)))


@discarding_stashes()
def feed_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all feed archives into typed tables tagged by archive, and return a manifest of their contents.

    Writes the seven GTFS tables, unknown tables as strings to ``other_tables``, rejected archives with their status
    to ``quarantine``, and finally ``manifest``. IDs are only unique within an archive, so
    use :func:`merged_feed` to prepare input for downstream jobs.
    """
    archives = Tables(spark, data_dir)["feed_archives"]
    folder = resolve_output_folder(spark, output_dir, "feed_archive_ingest")
    unpacked = feed_archives.unpack_archives(spread(archives))
    outputs = feed_archives.feed_tables(unpacked)
    outputs["other_tables"] = feed_archives.other_tables(unpacked)
    outputs["quarantine"] = archives.drop("zip_bytes").join(
        feed_archives.rejected(unpacked), "archive_id"
    )
    _write_outputs(spark, folder, outputs)
    return replace_table(feed_archives.manifest(unpacked), f"{folder}/manifest")


@discarding_stashes()
def boundary_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    aligned_datums: bool = False,
) -> DataFrame:
    """Ingest zipped shapefiles into one longitude/latitude ``boundaries`` table and return geometry statistics.

    Rejected archives are written to ``quarantine`` with the reason. Only WGS 84 coordinate systems are accepted by
    default; ``aligned_datums`` also allows national datums within about two metres of it, such as GDA2020 and ETRS89.
    """
    archives = Tables(spark, data_dir)["boundary_archives"]
    decoded = shapefiles.with_feature_ids(shapefiles.decode_archives(spread(archives)))
    if aligned_datums:
        decoded = shapefiles.accept_aligned_datums(decoded)
    outputs = {
        "boundaries": shapefiles.boundaries(decoded),
        "quarantine": archives.join(
            stash(shapefiles.get_rejected_archives(decoded)), "archive_id"
        ),
    }
    written_tables = _write_outputs(
        spark, resolve_output_folder(spark, output_dir, "boundary_ingest"), outputs
    )
    return describe_geometry(written_tables["boundaries"].drop("feature_id", "council"))


@discarding_stashes()
def archives_to_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build connection summaries directly from raw downloads, using each feed's latest valid archive.

    Writes ``feed_summaries.csv`` and lists rejected timetable and boundary archives in ``skipped_archives``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "archives_to_summary")
    (feed, statuses), (localities, rejected_boundaries) = run_concurrently(
        spark,
        partial(_load_current_feeds, tables["feed_archives"]),
        partial(_load_boundaries, tables["boundary_archives"]),
    )

    def write_skipped_archives() -> None:
        rejected_by_kind = {
            "timetable": _get_rejected_downloads(statuses),
            "boundaries": rejected_boundaries,
        }
        skipped = union_all(
            df.withColumn("kind", lit(kind)) for kind, df in rejected_by_kind.items()
        )
        log.info(
            "Skipped %d unusable archives",
            replace_table(skipped, f"{folder}/skipped_archives").count(),
        )

    def write_summaries() -> DataFrame:
        zoning = Zoning.of(feed["stops"], localities)
        materialize_tasks = [
            partial(stash, feed[name].drop("extra_columns"))
            for name in ("routes", "trips", "calendar")
        ]
        routes, trips, calendar = run_concurrently(spark, *materialize_tasks)
        trips = service.active_trips(trips, service.active_services(calendar, as_of))
        trips = trips.join(
            routes.select("feed_id", "route_id", *rollup.ROUTE_COLUMNS), "route_id"
        )
        totals = rollup.pattern_totals(
            feed["stop_times"], trips, zoning, by=["feed_id"]
        )
        return write_summary_csv(
            rollup.summarize(totals, routes, by=["feed_id"]),
            f"{folder}/feed_summaries.csv",
        )

    return run_concurrently(spark, write_summaries, write_skipped_archives)[0]


@discarding_stashes()
def merged_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each feed's latest valid archive into one timetable and return its stop times joined to related tables.

    IDs and route names are prefixed with the feed ID, so the output folder can be used as ``data_dir`` for any other
    query. ``feed_sources`` records each feed's source archive, and ``skipped_archives`` lists rejected archives.
    """
    feed, statuses = _load_current_feeds(
        Tables(spark, data_dir)["feed_archives"], list(FEED_SCHEMAS)
    )
    feed["routes"] = with_global_ids(feed["routes"], ["route_short_name"])
    outputs = {name: df.drop("archive_id") for name, df in feed.items()}
    outputs["feed_sources"] = (
        feed_status(statuses)
        .filter("current IS NOT NULL")
        .select("feed_id", "current.*")
    )
    outputs["skipped_archives"] = _get_rejected_downloads(statuses)
    written_tables = _write_outputs(
        spark, resolve_output_folder(spark, output_dir, "merged_feed"), outputs
    )
    log.info("Skipped %d unusable archives", written_tables["skipped_archives"].count())
    return enrich_calls(written_tables)


def _load_current_feeds(
    archives: DataFrame, names: Sequence[str] = feed_archives.REQUIRED_TABLES
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the named tables from each feed's current archive (with globally unique IDs) and all archive statuses."""
    statuses = feed_archives.with_status(spread(archives)).select(
        "archive_id", "feed_id", "fetched_at", "status"
    )
    statuses = stash(statuses)
    current_archives = spread(archives).join(
        feed_status(statuses).select("current.archive_id"), "archive_id", "left_semi"
    )
    tables = feed_archives.feed_tables(
        feed_archives.unpack_archives(current_archives, names), names
    )
    return {name: with_global_ids(df) for name, df in tables.items()}, statuses


def _get_rejected_downloads(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("status") != feed_archives.OK).selectExpr(
        "archive_id", "status AS reason"
    )


def _load_boundaries(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode boundary archives and return a tuple of (localities from valid archives, rejected archives)."""
    decoded = shapefiles.with_feature_ids(shapefiles.decode_archives(spread(archives)))
    return stash(shapefiles.boundaries(decoded)), shapefiles.get_rejected_archives(
        decoded
    )


def feed_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert an extracted feed (a folder of CSV files) to typed Parquet tables and return load statistics.

    Unknown tables and extra columns are kept as strings. Each row of a known table includes a count of its
    unparseable times and dates. The output folder can be used as ``data_dir`` for any other query.
    """
    tables = Tables(spark, data_dir)
    names = tables.csv_names()
    if not names:
        raise FileNotFoundError(f"No CSV tables in {data_dir}")
    outputs = {
        name: (
            with_unreadable_count(tables.raw(name), name)
            if name in FEED_SCHEMAS
            else df
        )
        for name, df in tables.open_all(names).items()
    }
    written_tables = _write_outputs(
        spark, resolve_output_folder(spark, output_dir, "feed_folder_load"), outputs
    )
    return union_all(
        _summarize_loaded_table(name, df) for name, df in written_tables.items()
    )


def _summarize_loaded_table(name: str, df: DataFrame) -> DataFrame:
    schema = FEED_SCHEMAS.get(name)
    id_col = df[schema.identifier if schema else 0]
    parse_error_count = col("unreadable_values") if schema else lit(0)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(id_col).alias("distinct_ids"),
        coalesce(F.sum(parse_error_count), lit(0)).alias("unreadable_values"),
    )
