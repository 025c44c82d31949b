"""Queries that inspect raw downloads without publishing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from linkshed.operators.timetable.feeds import (
    with_previous_download,
    diff_feed_versions,
)
from linkshed.sources import shapefiles
from linkshed.sources.feed_archives import (
    KNOWN_TABLES,
    feed_table,
    manifest,
    other_tables,
    unpack_archives,
)
from linkshed.sources.tables import Tables
from linkshed.toolkit.workspace import spread


def feed_archive_scan(
    spark: SparkSession, data_dir: str, table: str = "stop_times"
) -> DataFrame:
    """Read one typed GTFS table from all valid archives, regardless of each file's column order and quoting.

    Columns with no known type, including all columns of an unknown table, are strings in the ``extra_columns`` JSON.
    """
    unpacked = unpack_archives(
        spread(Tables(spark, data_dir)["feed_archives"]), [table]
    )
    if table in KNOWN_TABLES:
        return feed_table(unpacked, table).withColumn(
            "extra_columns", to_json("extra_columns")
        )
    return other_tables(unpacked).select(
        "archive_id", "feed_id", to_json("fields").alias("extra_columns")
    )


def archive_stops_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stops from all valid archives, with their names, coordinates and parent stations."""
    stop_cols = (
        "stop_id",
        "stop_code",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "zone_id",
        "location_type",
        "parent_station",
    )
    return feed_archive_scan(spark, data_dir, "stops").select(
        "archive_id", "feed_id", *stop_cols
    )


def feed_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or changed in each valid archive relative to the feed's previous one."""
    archives = Tables(spark, data_dir)["feed_archives"]
    unpacked = unpack_archives(spread(archives), ["trips", "stop_times"])
    trips_manifest = manifest(unpacked).filter("table_name = 'trips'")
    valid_archives = archives.select("archive_id", "feed_id", "fetched_at").join(
        trips_manifest, "archive_id", "left_semi"
    )
    return diff_feed_versions(
        with_previous_download(valid_archives),
        feed_table(unpacked, "trips"),
        feed_table(unpacked, "stop_times"),
    )


def boundary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of every readable zipped shapefile, with the name of its coordinate system."""
    decoded = shapefiles.decode_archives(
        spread(Tables(spark, data_dir)["boundary_archives"])
    )
    records = decoded.filter("record_number IS NOT NULL").drop("problem", "field_names")
    return records.withColumn("other_fields", to_json("other_fields"))


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records of every valid zipped shapefile and reproject them to longitude and latitude."""
    return shapefiles.boundaries(boundary_scan(spark, data_dir))
