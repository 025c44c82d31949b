"""Change detection between two weeks, for jobs that update stored connections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, struct, when

from linkshed.operators.connections.rollup import SUMMARY_KEY, SUMMARY_MEASURES
from linkshed.operators.timetable import service


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` measure structs and the ``change`` type for each key in either summary."""
    old, new = (
        summary.select(*SUMMARY_KEY, struct(*SUMMARY_MEASURES).alias(side))
        for side, summary in (("old", old), ("new", new))
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(expr("old = new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, list(SUMMARY_KEY), "full").withColumn("change", change_type)


def route_changes(
    stop_times: DataFrame, old_trips: DataFrame, new_trips: DataFrame
) -> DataFrame:
    """Compare two weeks' trips and return an ``outcome`` per route name. Trips without stop times are ignored."""
    old, new = (
        service.filter_named_route_trips(trips).selectExpr(
            "trip_id", "route_short_name", f"true AS {side}"
        )
        for side, trips in (("old", old_trips), ("new", new_trips))
    )
    outcome = (
        when(count("old") == 0, "added")
        .when(count("new") == 0, "removed")
        .when(expr("bool_and(old <=> new)"), "kept")
        .otherwise("rebuilt")
    )
    return (
        old.join(new, ["trip_id", "route_short_name"], "full")
        .join(stop_times.select("trip_id").distinct(), "trip_id", "left_semi")
        .groupBy("route_short_name")
        .agg(outcome.alias("outcome"))
    )
