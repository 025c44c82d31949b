"""Trips that repeat at a fixed headway, written out as single runs so that every one of them counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_count, when

from linkshed.functions.parsing import adjust_midnight_rollover, format_service_time
from linkshed.operators.timetable.calls import group_calls_by_trip
from linkshed.toolkit.joins import skew_safe_lookup_join, salted_join
from linkshed.toolkit.ordered import least
from linkshed.toolkit.workspace import keeping_stashes, save_with_metrics, stash

TIME_COLUMNS = ("arrival_time", "departure_time")
RUN_ID_SEPARATOR = "@"


@dataclass(frozen=True)
class ExpandedTimetable:
    """A timetable's ``trips`` and ``stop_times`` with runs in place of their templates.

    Rows of a run also have ``template_trip_id`` and ``run_start_secs``, and its calls a ``call_number``.
    ``unused`` holds the rows of ``frequencies`` that give no run, with the ``reason``.
    """

    trips: DataFrame
    stop_times: DataFrame
    unused: DataFrame


def expand_frequencies(
    frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> ExpandedTimetable:
    """Start a run at each window's start and every headway after, before its end. Windows may overlap or repeat.

    A run has its template's calls, shifted so that the first timed departure falls on the run's start.
    """
    anchored = (
        group_calls_by_trip(stop_times.join(frequencies, "trip_id", "left_semi"))
        .numbered("call_number")
        .overall(
            anchor=least(
                "if(departure_time_secs IS NULL, NULL, struct(call_number, departure_time_secs))"
            )
        )
        .rows()
        .filter("anchor IS NOT NULL")
    )
    calls, calls_per_run = save_with_metrics(
        stash, anchored, "count(*) / greatest(count_if(call_number = 1), 1)"
    )
    windows = stash(_with_rejection_reason(frequencies, trips, calls))
    starts = "explode(sequence(start_time_secs, end_time_secs - 1, headway_secs)) AS run_start_secs"
    usable = windows.filter("reason IS NULL")
    runs, run_count = save_with_metrics(
        stash, usable.selectExpr("trip_id", starts).distinct(), "count(*)"
    )
    templates = stash(usable.select("trip_id").distinct())
    run_id = concat(
        "trip_id", lit(_find_unused_separator(trips, stop_times)), "run_start_secs"
    )

    def replace_templates(rows: DataFrame, of_runs: DataFrame) -> DataFrame:
        renamed = of_runs.withColumn("template_trip_id", col("trip_id")).withColumn(
            "trip_id", run_id
        )
        return rows.join(templates, "trip_id", "left_anti").unionByName(
            renamed, allowMissingColumns=True
        )

    anchor = col("anchor.departure_time_secs")
    shifted = {"call_number": col("call_number").cast("int")}
    for clock in TIME_COLUMNS:
        secs = (
            adjust_midnight_rollover(col(f"{clock}_secs"), anchor)
            + col("run_start_secs")
            - anchor
        )
        shifted[f"{clock}_secs"] = when(secs >= 0, secs)
    texts = {clock: format_service_time(col(f"{clock}_secs")) for clock in TIME_COLUMNS}
    # Both sides are small beside the calls they give, so the tasks are counted from the output.
    repeated = salted_join(
        runs, calls, ["trip_id"], "run_start_secs", int(run_count * calls_per_run)
    )
    columns = [*calls.drop("anchor").columns, "run_start_secs"]
    return ExpandedTimetable(
        replace_templates(trips, trips.join(runs.hint("merge"), "trip_id")),
        replace_templates(
            stop_times,
            repeated.withColumns(shifted).withColumns(texts).select(*columns),
        ),
        windows.filter("reason IS NOT NULL"),
    )


def get_frequency_run_calls(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """From an :class:`Expansion`, the calls of the runs under their template's id, with its route and service.

    All runs of a template share those, so the calls are joined to its first run alone, stored to show its real size.
    """
    runs = trips.filter("run_start_secs IS NOT NULL")
    first = runs.groupBy("template_trip_id").agg(
        F.min("run_start_secs").alias("run_start_secs")
    )
    with keeping_stashes():
        templates = stash(
            skew_safe_lookup_join(runs, first, first.columns).select(
                "template_trip_id", "route_id", "service_id"
            )
        )
    return (
        stop_times.filter("run_start_secs IS NOT NULL")
        .join(templates, "template_trip_id")
        .selectExpr(
            "template_trip_id AS trip_id",
            "run_start_secs",
            "call_number",
            "route_id",
            "service_id",
            "stop_id",
            *[f"{clock}_secs" for clock in TIME_COLUMNS],
        )
    )


def _with_rejection_reason(
    frequencies: DataFrame, trips: DataFrame, calls: DataFrame
) -> DataFrame:
    """Add why a window gives no run, or null."""
    reason = """CASE
        WHEN start_time_secs IS NULL OR end_time_secs IS NULL THEN 'unreadable time'
        WHEN (headway_secs > 0) IS NOT TRUE THEN 'no positive headway'
        WHEN end_time_secs <= start_time_secs THEN 'empty window'
        WHEN known IS NULL THEN 'unknown trip'
        WHEN timed IS NULL THEN 'no timed departure'
    END AS reason"""
    return (
        frequencies.join(
            trips.selectExpr("trip_id", "true AS known"), "trip_id", "left"
        )
        .join(
            calls.filter("call_number = 1").selectExpr("trip_id", "true AS timed"),
            "trip_id",
            "left",
        )
        .selectExpr("* EXCEPT (known, timed)", reason)
    )


def _find_unused_separator(trips: DataFrame, stop_times: DataFrame) -> str:
    """More marks in a row than any trip id holds, so that no run can get the id of another trip."""
    ids = (
        trips.select("trip_id")
        .union(stop_times.select("trip_id"))
        .filter(col("trip_id").contains(RUN_ID_SEPARATOR))
    )
    most = ids.agg(F.max(regexp_count("trip_id", lit(RUN_ID_SEPARATOR)))).first()[0]
    return RUN_ID_SEPARATOR * ((most or 0) + 1)
