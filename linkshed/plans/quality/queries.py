"""Lightweight, read-only data quality checks for a timetable."""

from pyspark.sql import DataFrame, SparkSession

from linkshed.operators.timetable import fleet, quality, service
from linkshed.sources.schemas import FEED_SCHEMAS
from linkshed.sources.tables import Tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven GTFS tables."""
    return quality.table_row_counts(Tables(spark, data_dir).open_all(FEED_SCHEMAS))


def block_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that start while another trip in the same vehicle block is still running."""
    tables = Tables(spark, data_dir)
    dates = service.service_dates(tables["calendar"], tables["calendar_dates"])
    return fleet.block_conflicts(tables["stop_times"], tables["trips"], dates)
