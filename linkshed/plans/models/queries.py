"""Duration queries over all trips, regardless of service calendar."""

from pyspark.sql import DataFrame, SparkSession

from linkshed.operators.models import durations
from linkshed.operators.timetable.service import route_trips
from linkshed.sources.tables import Tables
from linkshed.toolkit.sizing import KeyLoad


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the duration model's input: each trip's route type, stop count, length, start time and duration."""
    tables = Tables(spark, data_dir)
    trips = route_trips(
        tables["trips"], tables["routes"], KeyLoad.of(tables["trips"], "route_id")
    )
    return durations.trip_features(tables["stop_times"], trips, tables["stops"])


def unusual_trips(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each trip against the typical duration for its route and hour to detect timetable errors."""
    return durations.unusual_trips(trip_features(spark, data_dir), threshold)
