"""Scheduled weekly pipeline that builds all hub analyses from a timetable and separately published boundaries."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import AS_OF, HUB, RELEASE_COMPARED_MODES, RELEASE_MODES
from linkshed.operators.access.hub import scorecard
from linkshed.plans.common import resolve_output_folder
from linkshed.plans.connections.jobs import transit_summary
from linkshed.plans.hub.jobs import hub_access_report
from linkshed.toolkit.files import literal_pattern, replace_table

SCORED_ANALYSES = (
    "locality_mode_combo",
    "weekend_service_drop",
    "accessibility_quadrants",
    "shared_mode_gap",
)


def publish_release(
    spark: SparkSession,
    timetable: str,
    boundaries: str | None,
    hub: str,
    mode_names: Mapping[int, str],
    compared: Sequence[str],
    output_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Write the transit summary and hub report to ``output_dir`` for the week starting ``as_of`` (default: today).

    Route types with the same name in ``mode_names`` are grouped into one mode; ``compared`` names the bus and rail
    modes. In addition to both jobs' outputs, writes and returns ``scorecard``, with one row per locality name.
    """
    transit_summary(spark, timetable, output_dir, as_of or date.today(), boundaries)
    input_paths = {
        "summary": f"{output_dir}/transit_summary.csv",
        "boundaries": f"{output_dir}/boundaries",
    }
    hub_access_report(
        spark,
        output_dir,
        output_dir,
        hub,
        mode_names=mode_names,
        compared=compared,
        **input_paths,
    )
    tables = [
        spark.read.parquet(literal_pattern(f"{output_dir}/tables/analysis={name}"))
        for name in SCORED_ANALYSES
    ]
    return replace_table(scorecard(*tables), f"{output_dir}/scorecard")


def weekly_access_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = AS_OF,
    boundaries: str | None = None,
    hub: str = HUB,
    mode_names: Mapping[int, str] = RELEASE_MODES,
    compared: Sequence[str] = RELEASE_COMPARED_MODES,
) -> DataFrame:
    """Publish the weekly summary, all hub analyses using the given mode names, and a per-locality scorecard."""
    folder = resolve_output_folder(spark, output_dir, "weekly_access_release")
    return publish_release(
        spark, data_dir, boundaries, hub, mode_names, compared, folder, as_of
    )
