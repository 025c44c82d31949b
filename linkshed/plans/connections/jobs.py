"""Jobs that publish the connection summary and keep stored copies of it up to date."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from linkshed.defaults import AS_OF, HUB
from linkshed.functions.days import service_week
from linkshed.functions.labels import MODES
from linkshed.operators.access.hub import accessibility_quadrants, inbound_links
from linkshed.operators.connections import changes, rollup
from linkshed.operators.spatial.geometry import normalize_boundaries
from linkshed.operators.spatial.zoning import Zoning
from linkshed.operators.timetable import service
from linkshed.operators.timetable.quality import table_row_counts
from linkshed.plans.common import resolve_output_folder, get_week_trips
from linkshed.plans.connections.queries import week_summary
from linkshed.sources.delimited import write_summary_csv
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.schemas import SUMMARY_SCHEMA
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import (
    list_committed_folders,
    literal_pattern,
    replace_table,
)
from linkshed.toolkit.joins import union_all
from linkshed.toolkit.workspace import discarding_stashes, run_concurrently, stash

log = logging.getLogger(__name__)

SUMMARY_INPUTS = ("calendar", "trips", "routes", "stop_times", "stops", "localities")
WEEK = timedelta(weeks=1)


@discarding_stashes()
def transit_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    boundaries: str | None = None,
    trips: str | None = None,
    stop_times: str | None = None,
) -> DataFrame:
    """Summarize the coming week's direct connections between localities, with routes, trips and travel times.

    This is the main job. The timetable may be Parquet or a folder of GTFS text files. ``boundaries``, ``trips`` and
    ``stop_times`` are paths that override the tables in ``data_dir``. Writes ``transit_summary.csv``, the cleaned
    ``boundaries`` and a ``run_report`` with the week and input row counts, overwriting any previous output.
    """
    tables = Tables(
        spark, data_dir, localities=boundaries, trips=trips, stop_times=stop_times
    )
    # Open all inputs first to fail fast on a missing table or column, before any output is overwritten.
    inputs = tables.open_all(SUMMARY_INPUTS)
    folder = resolve_output_folder(spark, output_dir, "transit_summary")
    summary, *_ = run_concurrently(
        spark,
        lambda: write_summary_csv(
            week_summary(tables, as_of), f"{folder}/transit_summary.csv"
        ),
        lambda: replace_table(
            normalize_boundaries(inputs["localities"]), f"{folder}/boundaries"
        ),
        lambda: _log_run_summary(inputs, as_of, f"{folder}/run_report"),
    )
    return summary


def _log_run_summary(inputs: dict[str, DataFrame], as_of: date, path: str) -> None:
    monday, sunday = service_week(as_of)
    report = table_row_counts(inputs).withColumns(
        {"week_start": lit(monday), "week_end": lit(sunday)}
    )
    row_counts = {
        row.table_name: row.row_count
        for row in replace_table(report, path).take(len(inputs))
    }
    log.info("Week %s to %s; input rows: %s", monday, sunday, row_counts)
    active_services = service.active_services(inputs["calendar"], as_of).filter(
        "weekday = 1 OR weekend = 1"
    )
    if service.active_trips(inputs["trips"], active_services).isEmpty():
        log.warning("The timetable has no service in the week %s to %s", monday, sunday)


def summary_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``published_links`` as ``transit_summary.csv`` for tools that cannot read Parquet."""
    summary = Tables(spark, data_dir)["published_links"]
    return write_summary_csv(
        summary,
        f"{resolve_output_folder(spark, output_dir, 'summary_csv_sink')}/transit_summary.csv",
    )


def feed_to_hub_quadrants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
    boundaries: str | None = None,
) -> DataFrame:
    """Run :func:`transit_summary`, then classify each locality's access to the hub from the resulting CSV."""
    summary = transit_summary(spark, data_dir, output_dir, as_of, boundaries)
    return accessibility_quadrants(inbound_links(summary, hub, mode_names)).drop("hub")


@discarding_stashes()
def weekly_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: date = AS_OF - WEEK,
    last_week: date = AS_OF + 2 * WEEK,
    boundaries: str | None = None,
) -> DataFrame:
    """Backfill ``weekly_summary`` for a range of weeks, with one partition per week.

    Both bounds are as-of dates. Committed partitions are skipped, so an interrupted run can be resumed. Stop
    times are aggregated per service once for all pending weeks; each week then sums its active services.
    """
    first_monday = service_week(first_week)[0]
    last_monday = service_week(last_week)[0]
    if first_monday > last_monday:
        raise ValueError(
            f"The first week, {first_monday}, is after the last, {last_monday}"
        )
    path = f"{resolve_output_folder(spark, output_dir, 'weekly_summary_backfill')}/weekly_summary"
    partitions = {
        f"week_start={first_monday + n * WEEK}": first_monday + n * WEEK
        for n in range((last_monday - first_monday) // WEEK + 1)
    }

    if pending_partitions := sorted(
        set(partitions) - set(list_committed_folders(spark, path))
    ):
        tables = Tables(spark, data_dir, localities=boundaries)
        services_by_partition = {
            partition: service.active_services(
                tables["calendar"], partitions[partition]
            )
            for partition in pending_partitions
        }
        all_services = (
            union_all(services_by_partition.values())
            .drop("week_start", "week_end")
            .distinct()
        )
        trips = service.route_trips(
            service.active_trips(tables["trips"], all_services), tables["routes"]
        )
        zoning = Zoning.of(tables["stops"], tables["localities"])
        service_totals = rollup.pattern_totals(
            tables["stop_times"], trips, zoning, by=["service_id"]
        )
        totals = stash(rollup.filter_inter_locality(service_totals))

        def write_partition(partition: str) -> None:
            week_totals = totals.join(
                services_by_partition[partition], "service_id", "left_semi"
            )
            replace_table(
                rollup.summarize(week_totals, tables["routes"], combine=rollup.add_up),
                f"{path}/{partition}",
            )

        run_concurrently(
            spark,
            *[partial(write_partition, partition) for partition in pending_partitions],
        )

    reader = spark.read.schema(f"{SUMMARY_SCHEMA.ddl}, week_start date").option(
        "basePath", path
    )
    weekly_summaries = reader.parquet(
        *[literal_pattern(f"{path}/{partition}") for partition in partitions]
    )
    return weekly_summaries.select("week_start", *SUMMARY_SCHEMA.types)


@discarding_stashes()
def summary_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Merge the coming week's summary into the keyed table ``links`` and report each link's change type.

    The table is initialized from ``published_links``. Only changed rows are written, and they are committed
    atomically. The report is also written to ``merge_report``.
    """
    tables = Tables(spark, data_dir, localities=boundaries)
    folder = resolve_output_folder(spark, output_dir, "summary_merge")
    target = KeyedTable(
        spark, f"{folder}/links", rollup.SUMMARY_KEY, SUMMARY_SCHEMA.ddl
    )
    target.overwrite(0, tables["published_links"])

    comparison = stash(
        changes.compare_summaries(target.read(), week_summary(tables, as_of))
    )
    report = comparison.selectExpr(
        *rollup.SUMMARY_KEY,
        "change",
        "old.number_of_trips_per_day AS old_trips",
        "new.number_of_trips_per_day AS new_trips",
        "old.travel_time_median AS old_minutes",
        "new.travel_time_median AS new_minutes",
    )
    report = replace_table(report, f"{folder}/merge_report")
    changed_links = comparison.filter("change != 'unchanged'")
    if not changed_links.isEmpty():
        upserts = changed_links.filter("change != 'deleted'").select(
            *rollup.SUMMARY_KEY, "new.*"
        )
        target.upsert(
            target.versions()[-1] + 1,
            upserts,
            cleared=changed_links.filter("change = 'deleted'"),
        )
    return report


def incremental_route_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    boundaries: str | None = None,
) -> DataFrame:
    """Refresh the keyed table ``od_by_route``, rebuilding only routes that changed since the previous week.

    Each week is one table version, so the job can run weekly on the same timetable and be retried after an
    interruption. If the previous week's version is missing, it is built first. Returns each route's outcome.
    """
    tables = Tables(spark, data_dir, localities=boundaries)
    new_week = service_week(as_of)[0]
    old_version = (new_week - WEEK).toordinal()
    new_version = new_week.toordinal()
    old_trips = get_week_trips(tables, new_week - WEEK)
    new_trips = get_week_trips(tables, new_week)
    zoning = Zoning.of(tables["stops"], tables["localities"])

    def aggregate_by_route(calls: DataFrame, trips: DataFrame) -> DataFrame:
        return rollup.od_by_route(
            rollup.od_by_day_pattern(rollup.pattern_totals(calls, trips, zoning))
        )

    stop_times = tables["stop_times"]
    outcomes = stash(changes.route_changes(stop_times, old_trips, new_trips))
    changed_routes = outcomes.filter("outcome != 'kept'")
    rebuilt_routes = aggregate_by_route(
        stop_times, new_trips.join(changed_routes, "route_short_name", "left_semi")
    )

    path = f"{resolve_output_folder(spark, output_dir, 'incremental_route_refresh')}/od_by_route"
    table = KeyedTable(spark, path, ["route_short_name"], rebuilt_routes.schema)
    if old_version not in table.versions():
        table.overwrite(old_version, aggregate_by_route(stop_times, old_trips))
    table.upsert(new_version, rebuilt_routes, cleared=changed_routes)

    aggregations = count("*").alias("stored_rows"), F.sum("number_of_trips").alias(
        "stored_trips"
    )
    stored_counts = (
        table.read(new_version).groupBy("route_short_name").agg(*aggregations)
    )
    return outcomes.join(stored_counts, "route_short_name", "left").fillna(0)
