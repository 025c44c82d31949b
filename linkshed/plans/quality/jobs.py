"""Jobs that count a timetable's data quality failures and quarantine invalid rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from linkshed.operators.timetable import quality
from linkshed.plans.common import resolve_output_folder
from linkshed.sources.schemas import FEED_SCHEMAS
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.joins import union_all
from linkshed.toolkit.workspace import run_concurrently


def feed_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that fail each integrity check and write them to ``failures/<table>`` with the check name."""
    tables = Tables(spark, data_dir)
    feed = tables.open_all(FEED_SCHEMAS)
    # Casting turns invalid dates into nulls, so keep the raw values needed to fix those rows.
    feed["calendar"] = quality.cast_with_raw_dates(tables.raw("calendar"), "calendar")
    folder = resolve_output_folder(spark, output_dir, "feed_integrity_report")

    def run_checks(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        failures = quality.explode_failed_checks(df, checks).select(
            "check_name", *feed[table].columns
        )
        return quality.count_failures(
            replace_table(failures, f"{folder}/failures/{table}"), feed[table], checks
        )

    check_tasks = [
        partial(run_checks, table, *args)
        for table, args in quality.build_integrity_checks(feed).items()
    ]
    return union_all(run_concurrently(spark, *check_tasks))


def trip_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find trips with duplicate, unparseable or out-of-order stop times, and quarantine those trips' stop times.

    Writes and returns ``faulty_trips``. Every stop time is written unchanged to either ``quarantine`` or ``clean``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "trip_quarantine")
    invalid_trips = replace_table(
        quality.faulty_trips(tables["stop_times"]), f"{folder}/faulty_trips"
    )
    raw_stop_times = tables.raw("stop_times")
    run_concurrently(
        spark,
        partial(
            replace_table,
            raw_stop_times.join(invalid_trips, "trip_id", "left_semi"),
            f"{folder}/quarantine",
        ),
        partial(
            replace_table,
            raw_stop_times.join(invalid_trips, "trip_id", "left_anti"),
            f"{folder}/clean",
        ),
    )
    return invalid_trips
