"""Input and output helpers shared across plans."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkshed.operators.timetable import service
from linkshed.sources.tables import Tables
from linkshed.toolkit.workspace import new_working_path


def get_scheduled_trips(
    tables: Tables | Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return trips whose service is active in the coming week, with the service's day flags."""
    return service.active_trips(
        tables["trips"], service.active_services(tables["calendar"], as_of)
    )


def get_week_trips(tables: Tables, as_of: date) -> DataFrame:
    """Return the trips from :func:`get_scheduled_trips` that match a route, with the route name and type."""
    inputs = tables.open_all(("calendar", "trips", "routes"))
    return service.route_trips(get_scheduled_trips(inputs, as_of), inputs["routes"])


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path in shared working storage."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_working_path(spark, job_name)
    )
