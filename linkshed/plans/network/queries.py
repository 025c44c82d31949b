"""Network-wide queries over ``published_links``, with localities keyed by code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkshed.defaults import HUB
from linkshed.functions.labels import COMPARED_MODES, MODES
from linkshed.graphs.communities import TOLERANCE
from linkshed.graphs.pagerank import pagerank
from linkshed.graphs.reach import neighbourhood_sizes
from linkshed.operators.access import network
from linkshed.sources.tables import Tables


def _load_published_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["published_links"]


def network_weekend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank localities by the number of direct destinations they lose at weekends."""
    return network.weekend_gaps(_load_published_links(spark, data_dir))


def network_mode_gap(
    spark: SparkSession,
    data_dir: str,
    mode_names: Mapping[int, str] = MODES,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Compare bus and rail for each locality pair served by both, relative to the network-wide distribution."""
    return network.mode_gap(
        _load_published_links(spark, data_dir), mode_names, compared
    )


def top_destinations(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each locality's best-served direct destinations on weekdays."""
    return network.top_destinations(_load_published_links(spark, data_dir), top_n)


def link_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both directions of each weekday connection to identify one-way and asymmetric service."""
    return network.link_asymmetry(_load_published_links(spark, data_dir))


def council_links(
    spark: SparkSession, data_dir: str, boundaries: str | None = None
) -> DataFrame:
    """Aggregate weekday connections by council pair for cross-boundary planning."""
    tables = Tables(spark, data_dir, localities=boundaries)
    return network.council_links(tables["published_links"], tables["localities"])


def link_speeds(
    spark: SparkSession, data_dir: str, boundaries: str | None = None
) -> DataFrame:
    """Compute each weekday connection's straight-line speed to distinguish slow links from long ones."""
    tables = Tables(spark, data_dir, localities=boundaries)
    return network.link_speeds(tables["published_links"], tables["localities"])


def fewest_rides_to_hub(
    spark: SparkSession, data_dir: str, hub: str = HUB
) -> DataFrame:
    """Compute the minimum number of weekday rides from each locality to the hub."""
    return network.fewest_rides_to_hub(_load_published_links(spark, data_dir), hub)


def fastest_path_to_hub(
    spark: SparkSession, data_dir: str, hub: str = HUB, transfer_minutes: int = 5
) -> DataFrame:
    """Compute the shortest weekday travel time from each locality to the hub, allowing transfers."""
    return network.fastest_path_to_hub(
        _load_published_links(spark, data_dir), hub, transfer_minutes
    )


def network_components(spark: SparkSession, data_dir: str, hub: str = HUB) -> DataFrame:
    """Group localities into connected components to identify those disconnected from the hub."""
    return network.separate_networks(_load_published_links(spark, data_dir), hub)


def locality_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each locality's trip-weighted PageRank in the weekday network to find candidate hubs."""
    links = _load_published_links(spark, data_dir)
    scores = pagerank(
        network.locality_nodes(links), network.weekday_edges(links), damping
    )
    return scores.withColumnRenamed("node", "loc_code")


def locality_communities(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect travel regions: communities of localities with many more internal than external direct trips."""
    return network.travel_regions(_load_published_links(spark, data_dir), tolerance)


def approx_network_reach(
    spark: SparkSession, data_dir: str, max_rides: int = 3
) -> DataFrame:
    """Estimate how many localities are reachable from each locality on weekdays, for each number of rides."""
    links = _load_published_links(spark, data_dir)
    sizes = neighbourhood_sizes(
        network.locality_nodes(links), network.weekday_edges(links), max_rides
    )
    return sizes.toDF("loc_code", "max_rides", "reachable_localities")
