"""Hub accessibility queries over the ``published_links`` summary. The hub is a locality name, matched exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import HUB, TIME_BUDGET_MINUTES
from linkshed.functions.labels import COMPARED_MODES, MODES, WEEKDAY
from linkshed.operators.access import maps
from linkshed.operators.access import hub as analyses
from linkshed.sources.tables import Tables
from linkshed.toolkit.statistics import rank_descending


def _load_inbound_links(
    spark: SparkSession,
    data_dir: str,
    hub: str | None,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    return analyses.inbound_links(
        Tables(spark, data_dir)["published_links"], hub, mode_names
    )


def hub_view(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return links to or from the hub, labelled with mode, day type and the locality at the other end."""
    return analyses.hub_view(
        Tables(spark, data_dir)["published_links"], hub, mode_names
    )


def inbound_slice(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    day: str = WEEKDAY,
    modes: Sequence[str] | None = None,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return the hub's labelled inbound links, filtered by day type and optionally by mode."""
    return analyses.filter_links(
        _load_inbound_links(spark, data_dir, hub, mode_names), day, modes
    ).drop("hub")


def distinct_localities(
    spark: SparkSession, data_dir: str, hub: str = HUB
) -> DataFrame:
    """Return the distinct names of localities with a direct link to the hub."""
    return _load_inbound_links(spark, data_dir, hub).select("locality").distinct()


def served_by_both_modes(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    modes: Sequence[str] = COMPARED_MODES,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return weekday links to the hub from localities served by all of the given modes."""
    return analyses.filter_origins_with_all_modes(
        inbound_slice(spark, data_dir, hub, mode_names=mode_names), modes
    )


def direct_connections(spark: SparkSession, data_dir: str, hub: str = HUB) -> DataFrame:
    """Return localities with a direct weekday connection to the hub, with their route counts."""
    return analyses.direct_connections(_load_inbound_links(spark, data_dir, hub))


def ranked_connections(spark: SparkSession, data_dir: str, hub: str = HUB) -> DataFrame:
    """Rank and sort directly connected localities by descending route count."""
    ranked = rank_descending(
        direct_connections(spark, data_dir, hub), "number_of_routes", "route_rank"
    )
    return ranked.orderBy("route_rank", "locality", "locality_code")


def connections_by_mode(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count localities connected to the hub overall, by mode, by day type and by both."""
    return analyses.connections_by_mode(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def locality_mode_combo(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return the combination of modes that connects each locality to the hub."""
    return analyses.mode_combo(_load_inbound_links(spark, data_dir, hub, mode_names))


def mode_combo_counts(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count connected localities by mode combination."""
    return analyses.mode_combo_counts(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def combo_weekend_change(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count localities that lose their hub connection at weekends, by mode combination."""
    return analyses.combo_weekend_change(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def mode_weekend_change(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count localities that lose their hub connection at weekends, by mode."""
    return analyses.mode_weekend_change(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def travel_time_ecdf(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Compute the empirical cumulative distribution of weekday travel times to the hub for each mode."""
    return analyses.travel_time_ecdf(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def travel_time_histogram(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    band_minutes: int = 5,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count weekday links to the hub by mode and travel time bin."""
    return analyses.travel_time_histogram(
        _load_inbound_links(spark, data_dir, hub, mode_names), band_minutes
    )


def weekend_service_drop(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Compare weekday and weekend trips to the hub for each locality, by mode and overall."""
    return analyses.weekend_service_drop(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    )


def shared_mode_gap(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Compare bus and rail travel times to the hub for localities served by both on weekdays."""
    return analyses.shared_mode_gap(
        _load_inbound_links(spark, data_dir, hub, mode_names), compared
    )


def shared_mode_cumulative(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Rank localities served by both bus and rail by how much longer the bus takes."""
    return analyses.shared_mode_cumulative(
        _load_inbound_links(spark, data_dir, hub, mode_names), compared
    )


def faster_mode(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Label each locality served by both bus and rail with its faster mode to the hub."""
    return analyses.faster_mode(
        _load_inbound_links(spark, data_dir, hub, mode_names), compared
    )


def reachability_curve(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count localities that can reach the hub within each time budget up to an hour, by mode."""
    return analyses.reachability_curve(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    ).drop("hub")


def reachability_share(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    minutes: int = TIME_BUDGET_MINUTES,
) -> DataFrame:
    """Return the count and share of connected localities that can reach the hub within ``minutes`` on weekdays."""
    return analyses.reachability_share(
        _load_inbound_links(spark, data_dir, hub), minutes
    )


def reachable_split(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    minutes: int = TIME_BUDGET_MINUTES,
    modes: Sequence[str] = COMPARED_MODES,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Classify weekday links to the hub for the given modes as within or over the time budget."""
    return analyses.reachable_split(
        _load_inbound_links(spark, data_dir, hub, mode_names), minutes, modes
    )


def locality_mode_stats(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return trip counts and median minutes to the hub by locality, mode and day type."""
    return analyses.locality_mode_stats(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    ).drop("hub")


def weekday_access(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Return one row per locality name with total weekday trips to the hub and the fastest mode's travel time."""
    return analyses.weekday_access(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    ).drop("hub")


def access_thresholds(
    spark: SparkSession, data_dir: str, mode_names: Mapping[int, str] = MODES
) -> DataFrame:
    """Compute each hub's accessibility quadrant thresholds: the median travel time and trip count of its origins."""
    return analyses.access_thresholds(
        analyses.weekday_access(_load_inbound_links(spark, data_dir, None, mode_names))
    )


def accessibility_quadrants(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Classify each locality's weekday access to the hub as fast or slow and frequent or infrequent."""
    return analyses.accessibility_quadrants(
        _load_inbound_links(spark, data_dir, hub, mode_names)
    ).drop("hub")


def quadrant_share(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Count localities in each accessibility quadrant."""
    return analyses.quadrant_share(
        accessibility_quadrants(spark, data_dir, hub, mode_names)
    )


def quadrant_by_mode_combo(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
) -> DataFrame:
    """Cross-tabulate localities by accessibility quadrant and weekday mode combination."""
    links = _load_inbound_links(spark, data_dir, hub, mode_names)
    return analyses.quadrant_by_mode_combo(
        analyses.accessibility_quadrants(links), links
    )


def all_hubs_quadrants(
    spark: SparkSession, data_dir: str, mode_names: Mapping[int, str] = MODES
) -> DataFrame:
    """Compute accessibility quadrants in one pass, treating every destination as a hub."""
    return analyses.accessibility_quadrants(
        _load_inbound_links(spark, data_dir, None, mode_names)
    )


def all_hubs_reachability(
    spark: SparkSession, data_dir: str, mode_names: Mapping[int, str] = MODES
) -> DataFrame:
    """Compute reachability curves in one pass, treating every destination as a hub."""
    return analyses.reachability_curve(
        _load_inbound_links(spark, data_dir, None, mode_names)
    )


def quadrant_boundaries(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    mode_names: Mapping[int, str] = MODES,
    boundaries: str | None = None,
) -> DataFrame:
    """Join accessibility quadrants to locality boundaries for mapping."""
    quadrants = accessibility_quadrants(spark, data_dir, hub, mode_names)
    return maps.attach_geometry(
        quadrants, Tables(spark, data_dir, localities=boundaries)["localities"]
    )


def hub_geometry(
    spark: SparkSession, data_dir: str, hub: str = HUB, boundaries: str | None = None
) -> DataFrame:
    """Return the hub's boundary and centre for marking it on maps."""
    return maps.hub_geometry(
        Tables(spark, data_dir, localities=boundaries)["localities"], hub
    )


def map_centres(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB,
    minutes: int = TIME_BUDGET_MINUTES,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
    boundaries: str | None = None,
) -> DataFrame:
    """Compute centre points for the bus vs. rail comparison map and each mode's reachability map."""
    links = _load_inbound_links(spark, data_dir, hub, mode_names)
    gaps = analyses.bus_rail_gap(links, compared=compared)
    reachability = analyses.reachable_split(links, minutes, compared)
    return maps.map_centres(
        gaps,
        reachability,
        Tables(spark, data_dir, localities=boundaries)["localities"],
        compared,
    )
