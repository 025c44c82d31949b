"""Download monitoring, enrichment and version diffs for feeds from multiple transit operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr

from linkshed.operators.timetable.calls import TIMED_CALL_ORDER
from linkshed.sources.feed_archives import INCOMPLETE, OK, UNREADABLE
from linkshed.toolkit.ordered import OrderedGroups, nearest_non_null

FEED_ID_COLUMNS = (
    "stop_id",
    "parent_station",
    "route_id",
    "trip_id",
    "service_id",
    "block_id",
    "shape_id",
)


def feed_status(downloads: DataFrame) -> DataFrame:
    """Return each feed's ``downloads`` and ``rejected`` counts and its latest valid download (``current``), if any."""
    return downloads.groupBy("feed_id").agg(
        expr("count(*) AS downloads"),
        expr(f"count_if(status != '{OK}') AS rejected"),
        expr(
            f"max(if(status = '{OK}', struct(fetched_at, archive_id), NULL)) AS current"
        ),
    )


def download_health(downloads: DataFrame) -> DataFrame:
    """Count downloads, distinct feeds, failures and bytes per date. Supports streaming input.

    Streaming does not support distinct aggregations, so deduplicated (date, feed) rows are unioned in and counted.
    """
    dated_downloads = downloads.withColumn("fetch_date", col("fetched_at").cast("date"))
    return (
        dated_downloads.selectExpr(
            "fetch_date", "status", "octet_length(zip_bytes) AS bytes"
        )
        .unionByName(
            dated_downloads.select("fetch_date", "feed_id").dropDuplicates(),
            allowMissingColumns=True,
        )
        .groupBy("fetch_date")
        .agg(
            expr("count(status) AS downloads"),
            expr("count(feed_id) AS feeds"),
            expr(f"count_if(status = '{UNREADABLE}') AS unreadable"),
            expr(f"count_if(status = '{INCOMPLETE}') AS incomplete"),
            expr("sum(coalesce(bytes, 0)) AS total_bytes"),
        )
    )


def with_global_ids(
    df: DataFrame, id_columns: Sequence[str] = FEED_ID_COLUMNS
) -> DataFrame:
    """Make feed-scoped IDs globally unique by prefixing ``<feed_id>:``. Colons in the feed ID are percent-encoded."""
    prefix = expr("replace(replace(feed_id, '%', '%25'), ':', '%3A') || ':'")
    return df.withColumns(
        {name: concat(prefix, name) for name in id_columns if name in df.columns}
    )


def enrich_calls(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Left join route, service and stop coordinates onto every call. Unmatched references yield nulls."""
    call_columns = (
        "feed_id",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time_secs",
        "departure_time_secs",
    )
    lookups = {
        "trips": ("trip_id", "route_id", "service_id"),
        "routes": ("route_id", "route_short_name", "route_type"),
        "calendar": ("service_id", "end_date"),
        "stops": ("stop_id", "stop_lat", "stop_lon"),
    }
    trips, routes, calendar, stops = (
        feed[table].select(*columns) for table, columns in lookups.items()
    )
    trips = trips.join(routes, "route_id", "left").join(calendar, "service_id", "left")
    calls = (
        feed["stop_times"]
        .select(*call_columns)
        .join(stops, "stop_id", "left")
        .join(trips, "trip_id", "left")
    )
    return calls.select(
        *call_columns,
        *[name for _, *value_columns in lookups.values() for name in value_columns],
    )


def with_previous_download(valid_downloads: DataFrame) -> DataFrame:
    """Return each valid download with its ``previous_archive_id``, excluding each feed's first download."""
    history = OrderedGroups.of(
        valid_downloads, ["feed_id"], ["fetched_at", "archive_id"]
    )
    with_previous = history.before(
        previous_archive_id=nearest_non_null("archive_id")
    ).rows()
    return with_previous.filter("previous_archive_id IS NOT NULL").select(
        "archive_id", "feed_id", "previous_archive_id"
    )


def diff_feed_versions(
    version_pairs: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count added, removed, changed and unchanged trips for each version pair from :func:`with_previous_download`.

    Trips are compared record by record, with one record for the route and service and one per call. The comparison
    is exact and avoids both hashing and collecting a trip's calls in one partition.
    """
    records = trips.selectExpr(
        "archive_id", "trip_id", "true AS listed", "route_id", "service_id"
    ).unionByName(
        stop_times.select("archive_id", "trip_id", *TIMED_CALL_ORDER),
        allowMissingColumns=True,
    )
    versions = version_pairs.selectExpr(
        "archive_id AS newer_id",
        "stack(2, archive_id, true, previous_archive_id, false) AS (archive_id, is_newer)",
    )
    counts = (
        records.join(versions, "archive_id")
        .groupBy("newer_id", *records.columns[1:])
        .agg(
            expr("bool_or(is_newer) AS in_newer"),
            expr("bool_or(NOT is_newer) AS in_older"),
        )
        .groupBy("newer_id", "trip_id")
        .agg(
            expr("count_if(listed AND in_newer) > 0 AS in_newer"),
            expr("count_if(listed AND in_older) > 0 AS in_older"),
            expr("bool_and(in_newer = in_older) AS same"),
        )
        .groupBy(col("newer_id").alias("archive_id"))
        .agg(
            expr("count_if(in_newer AND NOT in_older) AS trips_added"),
            expr("count_if(in_older AND NOT in_newer) AS trips_removed"),
            expr("count_if(in_newer AND in_older AND NOT same) AS trips_changed"),
            expr("count_if(in_newer AND in_older AND same) AS trips_unchanged"),
        )
    )
    return version_pairs.join(counts, "archive_id", "left").fillna(0)
