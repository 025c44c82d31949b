"""Hub accessibility analyses of a connection summary.

The analyses start from :func:`inbound_links`. Some group localities by name, merging those that share one, and
others by code; each docstring says which. A link that runs on both day types is labelled Weekday only, so
seven-day services are excluded from the weekend metrics here. The network analyses count them under both day types.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    median,
    pmod,
    rank,
    try_divide,
    when,
)

from linkshed.functions.labels import (
    COMPARED_MODES,
    MODES,
    WEEKDAY,
    WEEKEND,
    day_label,
    faster_mode_text,
    mode_combo_label,
    mode_label,
    quadrant_label,
)
from linkshed.functions.measures import (
    minmax_scale,
    clip_at_zero,
    percent_drop,
    rounded_percent_drop,
)
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.ordered import number_rows
from linkshed.toolkit.statistics import (
    with_category_codes,
    pivot_measure,
    with_group_aggregates,
)
from linkshed.toolkit.workspace import checkpoint

ORIGIN_COLUMNS = ("locality", "locality_code")
TIME_BUDGETS = tuple(range(0, 61, 5))
ALL = "All"


def filter_hub_links(summary: DataFrame, hub: str) -> DataFrame:
    """Return the rows whose origin or destination name matches the hub."""
    return summary.filter((col("from_locality") == hub) | (col("to_locality") == hub))


def label_links(
    summary: DataFrame, hub: Column, modes: Mapping[int, str] = MODES
) -> DataFrame:
    """Replace the route type with ``mode``, and add ``day`` and the name and code of the non-hub endpoint."""
    is_outbound = col("from_locality") == hub
    labels = {
        "mode": mode_label(col("route_type"), modes),
        "day": day_label(col("weekday")),
        "locality": when(is_outbound, col("to_locality")).otherwise(
            col("from_locality")
        ),
        "locality_code": when(is_outbound, col("to_loc_code")).otherwise(
            col("from_loc_code")
        ),
    }
    return summary.withColumns(labels).drop("route_type")


def hub_view(
    summary: DataFrame, hub: str, modes: Mapping[int, str] = MODES
) -> DataFrame:
    """Return the labelled links to and from the hub."""
    return label_links(filter_hub_links(summary, hub), lit(hub), modes)


def inbound_links(
    summary: DataFrame, hub: str | None, modes: Mapping[int, str] = MODES
) -> DataFrame:
    """Return the labelled links into a hub, with a ``hub`` column. Pass None to treat every destination as a hub."""
    destination = col("to_locality")
    links = summary if hub is None else summary.filter(destination == hub)
    return label_links(links, destination, modes).withColumn("hub", destination)


def filter_weekday_links(links: DataFrame) -> DataFrame:
    """Return the links labelled Weekday."""
    return links.filter("weekday = 1")


def filter_known_modes(links: DataFrame) -> DataFrame:
    """Return the links whose route type maps to a known mode."""
    return links.filter("mode IS NOT NULL")


def filter_links(
    links: DataFrame, day: str | None = None, modes: Sequence[str] | None = None
) -> DataFrame:
    """Filter links by day label and modes. Pass None to skip either filter."""
    links = links if day is None else links.filter(col("day") == day)
    return links if modes is None else links.filter(col("mode").isin(*modes))


def filter_origins_with_all_modes(links: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Return the links of the given modes, keeping only origin names served by all of those modes."""
    filtered = filter_links(links, modes=modes)
    mode_counts = filtered.groupBy("locality").agg(
        count_distinct("mode").alias("modes")
    )
    return skew_safe_lookup_join(
        filtered,
        mode_counts.filter(col("modes") == len(set(modes))).drop("modes"),
        ["locality"],
    )


def direct_connections(links: DataFrame) -> DataFrame:
    """Count weekday routes per origin code and name. A route with two kinds of weekday service counts twice."""
    route_count = F.sum("number_of_routes").alias("number_of_routes")
    return (
        filter_weekday_links(links)
        .groupBy("locality_code", "locality")
        .agg(route_count)
    )


def connections_by_mode(links: DataFrame) -> DataFrame:
    """Count distinct origin names overall, by mode, by day and by both, ranked within each grouping set."""
    # An all-null row does not affect the counts, but ensures a grand total row when the input is empty.
    null_row = links.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "NULL", "NULL"
    )
    rank_window = Window.partitionBy("kind").orderBy(desc("locality_count"))
    return (
        links.select("mode", "day", "locality")
        .union(null_row)
        .cube("mode", "day")
        .agg(
            count_distinct("locality").alias("locality_count"),
            grouping_id().alias("kind"),
            expr(
                "(mode IS NOT NULL OR grouping(mode) = 1) AND (day IS NOT NULL OR grouping(day) = 1) AS labelled"
            ),
        )
        .filter("labelled")
        .select(
            "mode",
            "day",
            "locality_count",
            rank().over(rank_window).alias("count_rank"),
        )
        .fillna(ALL)
    )


def mode_combo(links: DataFrame, keys: Sequence[str] = ("locality",)) -> DataFrame:
    """Label each origin with the combination of modes that serve it. Links with a null mode are ignored."""
    return (
        filter_known_modes(links)
        .groupBy(*keys)
        .agg(mode_combo_label(collect_set("mode")).alias("mode_combo"))
    )


def attach_mode_combo(links: DataFrame) -> DataFrame:
    """Join each link to its origin name's :func:`mode_combo` across all days, dropping unmatched links."""
    return skew_safe_lookup_join(links, mode_combo(links), ["locality"])


def _label_shares(df: DataFrame, label_col: str) -> DataFrame:
    """Compute each label's row count and share. The unpartitioned window covers only a few rows, one per label."""
    counts = df.groupBy(label_col).agg(count("*").alias("locality_count"))
    return counts.withColumn(
        "share", expr("locality_count / sum(locality_count) OVER ()")
    )


def mode_combo_counts(links: DataFrame) -> DataFrame:
    """Count origin names per mode combination, with each combination's share and rank."""
    shares = _label_shares(mode_combo(links), "mode_combo")
    return shares.withColumn(
        "count_rank", rank().over(Window.orderBy(desc("locality_count")))
    )


def count_origins_by_day_type(links: DataFrame, group_col: str) -> DataFrame:
    """Count distinct weekday and weekend origin names per ``group_col``; null, not 0, if there are none."""
    columns = {WEEKDAY: "weekday_localities", WEEKEND: "weekend_localities"}
    return pivot_measure(links, [group_col], "day", columns, count_distinct("locality"))


def combo_weekend_change(links: DataFrame) -> DataFrame:
    """Compute the weekend percentage drop in connected origin names per mode combination, to one decimal place."""
    pct_drop = rounded_percent_drop(
        col("weekday_localities"), col("weekend_localities")
    )
    return count_origins_by_day_type(attach_mode_combo(links), "mode_combo").withColumn(
        "pct_diff", pct_drop
    )


def mode_weekend_change(links: DataFrame) -> DataFrame:
    """Compute the weekend percentage drop in connected origin names per mode."""
    pct_drop = percent_drop(col("weekday_localities"), col("weekend_localities"))
    return count_origins_by_day_type(filter_known_modes(links), "mode").withColumn(
        "pct_drop", pct_drop
    )


def travel_time_ecdf(links: DataFrame) -> DataFrame:
    """Compute the empirical CDF of weekday travel times per mode, with the link count at each time."""
    counts = (
        filter_weekday_links(filter_known_modes(links))
        .groupBy("mode", "travel_time_median")
        .agg(count("*").alias("link_count"))
    )
    # Window partitions stay small: one row per distinct whole minute.
    mode_window = Window.partitionBy("mode")
    running_total = F.sum("link_count").over(mode_window.orderBy("travel_time_median"))
    return counts.withColumn(
        "proportion", running_total / F.sum("link_count").over(mode_window)
    )


def travel_time_histogram(links: DataFrame, band_minutes: int = 5) -> DataFrame:
    """Count weekday links per mode and travel time bin. Empty bins are omitted."""
    minutes = col("travel_time_median")
    bin_start = (minutes - pmod(minutes, band_minutes)).alias("bin_start")
    return (
        filter_weekday_links(filter_known_modes(links))
        .groupBy("mode", bin_start)
        .agg(count("*").alias("link_count"))
    )


def weekend_service_drop(links: DataFrame) -> DataFrame:
    """Compare weekday and weekend trips per origin and mode, alongside the totals for each origin name."""

    def sum_trips(day: str) -> Column:
        return F.sum(
            when(col("day") == day, col("number_of_trips_per_day")).otherwise(0)
        )

    def build_metrics(prefix: str, drop_col: str) -> list[Column]:
        weekday = col(f"{prefix}weekday_trips")
        weekend = col(f"{prefix}weekend_trips")
        pct_drop = clip_at_zero(rounded_percent_drop(weekday, weekend))
        return [
            weekday,
            weekend,
            (weekday - weekend).alias(drop_col),
            pct_drop.alias(f"{prefix}pct_drop"),
        ]

    by_mode = (
        filter_known_modes(links)
        .groupBy(*ORIGIN_COLUMNS, "mode")
        .agg(
            sum_trips(WEEKDAY).alias("mode_weekday_trips"),
            sum_trips(WEEKEND).alias("mode_weekend_trips"),
        )
    )
    return with_group_aggregates(
        by_mode,
        ["locality"],
        weekday_trips=F.sum("mode_weekday_trips"),
        weekend_trips=F.sum("mode_weekend_trips"),
    ).select(
        *ORIGIN_COLUMNS,
        "mode",
        *build_metrics("mode_", "mode_drop"),
        *build_metrics("", "total_drop"),
    )


def bus_rail_gap(
    links: DataFrame,
    keys: Sequence[str] = ORIGIN_COLUMNS,
    compared: Sequence[str] = COMPARED_MODES,
) -> DataFrame:
    """Compute median weekday bus and rail minutes and their difference, for groups with both ``compared`` modes."""
    bus, rail = compared

    def median_minutes(mode: str) -> Column:
        return median(when(col("mode") == mode, col("travel_time_median")))

    return (
        filter_links(filter_weekday_links(links), modes=compared)
        .groupBy(*keys)
        .agg(
            median_minutes(bus).alias("bus_minutes"),
            median_minutes(rail).alias("rail_minutes"),
        )
        .withColumn("bus_minus_rail", expr("bus_minutes - rail_minutes"))
        .filter("bus_minus_rail IS NOT NULL")
    )


def cumulative_rank(gaps: DataFrame, keys: Sequence[str] = ORIGIN_COLUMNS) -> DataFrame:
    """Add the row number, ordered by gap and then ``keys``, as ``cum_count`` and as a percentage of all rows."""
    ranked = number_rows(
        with_group_aggregates(gaps, [], all_rows=count("*")),
        ["bus_minus_rail", *keys],
        "cum_count",
    )
    return ranked.withColumn("cum_percent", expr("100 * cum_count / all_rows")).drop(
        "all_rows"
    )


def shared_mode_gap(
    links: DataFrame, compared: Sequence[str] = COMPARED_MODES
) -> DataFrame:
    """Compute :func:`bus_rail_gap` per origin name and code, with the gap min-max scaled as ``gap_score``."""
    gaps = bus_rail_gap(links, ORIGIN_COLUMNS, compared)
    gaps_with_bounds = with_group_aggregates(
        gaps, [], low=F.min("bus_minus_rail"), high=F.max("bus_minus_rail")
    )
    score = minmax_scale(col("bus_minus_rail"), col("low"), col("high"))
    return gaps_with_bounds.withColumn("gap_score", score).drop("low", "high")


def shared_mode_cumulative(
    links: DataFrame, compared: Sequence[str] = COMPARED_MODES
) -> DataFrame:
    """Rank origins served by both bus and rail, from the largest bus advantage to the largest rail advantage."""
    return cumulative_rank(
        bus_rail_gap(links, ORIGIN_COLUMNS, compared).select(
            *ORIGIN_COLUMNS, "bus_minus_rail"
        )
    )


def faster_mode(
    links: DataFrame, compared: Sequence[str] = COMPARED_MODES
) -> DataFrame:
    """Compute :func:`bus_rail_gap` per origin name and code, with a text description of the gap."""
    return bus_rail_gap(links, ORIGIN_COLUMNS, compared).withColumn(
        "faster_text", faster_mode_text(col("bus_minus_rail"))
    )


def reachability_curve(
    links: DataFrame, budgets: Sequence[int] = TIME_BUDGETS
) -> DataFrame:
    """Compute the count and percentage of origin names with a weekday link within each time budget, per hub and mode.

    Each name is first aggregated to its minimum time, so the budgets become conditional counts in a single
    aggregation and the links are not replicated per budget.
    """
    count_exprs = ", ".join(
        f"struct({budget:d}, count_if(best <= {budget:d}))" for budget in budgets
    )
    return (
        filter_weekday_links(filter_known_modes(links))
        .groupBy("hub", "mode", "locality")
        .agg(F.min("travel_time_median").alias("best"))
        .groupBy("hub", "mode")
        .agg(count("*").alias("names"), expr(f"array({count_exprs}) AS curve"))
        .selectExpr(
            "hub", "mode", "names", "inline(curve) AS (minutes, localities_within)"
        )
        .selectExpr("* EXCEPT (names)", "100 * localities_within / names AS percentage")
    )


def reachability_share(links: DataFrame, minutes: int) -> DataFrame:
    """Return one row with the count and share of weekday origin codes within ``minutes`` by any route type."""
    return (
        filter_weekday_links(links)
        .groupBy("locality_code")
        .agg(F.min("travel_time_median").alias("best"))
        .agg(
            count_if(col("best") <= minutes).alias("localities_within"),
            count("*").alias("localities_total"),
        )
        .withColumn("share", try_divide("localities_within", "localities_total"))
    )


def reachable_split(
    links: DataFrame, minutes: int, modes: Sequence[str] = COMPARED_MODES
) -> DataFrame:
    """Return the weekday links of the given modes, flagged ``reachable`` if they take at most ``minutes``."""
    is_reachable = (col("travel_time_median") <= minutes).alias("reachable")
    filtered = filter_links(filter_weekday_links(links), modes=modes)
    return filtered.select(
        "mode", *ORIGIN_COLUMNS, "weekend", "travel_time_median", is_reachable
    )


def locality_mode_stats(links: DataFrame) -> DataFrame:
    """Compute total ``trips`` and median ``minutes`` per hub, origin name and code, mode and day label."""
    return (
        filter_known_modes(links)
        .groupBy("hub", *ORIGIN_COLUMNS, "mode", "day")
        .agg(
            F.sum("number_of_trips_per_day").alias("trips"),
            median("travel_time_median").alias("minutes"),
        )
    )


def weekday_access(links: DataFrame) -> DataFrame:
    """Compute the lowest code, total weekday trips and fastest mode's median time per hub and origin name."""
    return (
        locality_mode_stats(filter_weekday_links(links))
        .groupBy("hub", "locality")
        .agg(
            F.min("locality_code").alias("locality_code"),
            F.sum("trips").alias("total_weekday_trips"),
            F.min("minutes").alias("fastest_travel_time"),
        )
    )


def access_thresholds(access: DataFrame) -> DataFrame:
    """Compute the median travel time and trip count per hub from the output of :func:`weekday_access`."""
    return access.groupBy("hub").agg(
        median("fastest_travel_time").alias("time_threshold"),
        median("total_weekday_trips").alias("trips_threshold"),
    )


def accessibility_quadrants(links: DataFrame) -> DataFrame:
    """Classify each origin name as fast or slow and frequent or infrequent, relative to its hub's medians."""
    access = weekday_access(links)
    measures = (
        "fastest_travel_time",
        "total_weekday_trips",
        "time_threshold",
        "trips_threshold",
    )
    quadrant = quadrant_label(*map(col, measures))
    classified = skew_safe_lookup_join(
        access, access_thresholds(access), ["hub"]
    ).withColumn("quadrant", quadrant)
    return with_category_codes(
        checkpoint(classified), ["hub"], "quadrant", "quadrant_code"
    )


def quadrant_share(quadrants: DataFrame) -> DataFrame:
    """Count origin names per quadrant for a single hub, with each quadrant's share."""
    return _label_shares(quadrants, "quadrant")


def quadrant_by_mode_combo(quadrants: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct origin codes per quadrant and weekday mode combination for a single hub."""
    return (
        quadrants.select("locality_code", "quadrant")
        .distinct()
        .join(mode_combo(filter_weekday_links(links), ORIGIN_COLUMNS), "locality_code")
        .groupBy("mode_combo", "quadrant")
        .agg(count_distinct("locality_code").alias("locality_count"))
    )


def scorecard(
    combos: DataFrame, service_drops: DataFrame, quadrants: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Join each origin name's mode combination to its weekend, quadrant and gap metrics. Missing metrics are null."""
    weekend_metrics = service_drops.select(
        "locality", "weekday_trips", "weekend_trips", "pct_drop"
    ).distinct()
    return (
        combos.join(weekend_metrics, "locality", "left")
        .join(
            quadrants.select("locality", "fastest_travel_time", "quadrant"),
            "locality",
            "left",
        )
        .join(
            gaps.groupBy("locality").agg(
                F.min("bus_minus_rail").alias("bus_minus_rail")
            ),
            "locality",
            "left",
        )
    )
