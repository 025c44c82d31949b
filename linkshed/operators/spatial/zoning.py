"""Assign stops to the localities that contain them."""

from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkshed.operators.spatial.containment import points_in_features
from linkshed.operators.spatial.geometry import normalize_boundaries, stop_points
from linkshed.toolkit.joins import skew_safe_lookup_join, prefix_columns
from linkshed.toolkit.sizing import KeyLoad
from linkshed.toolkit.workspace import submit_in_background, stash


def stops_in_localities(stops: DataFrame, localities: DataFrame) -> DataFrame:
    """Return one row per stop and feature that strictly contains it; an unmatched stop gets one row of nulls."""
    matches = _match_stops_to_features(stops, localities).join(
        normalize_boundaries(localities).drop("geom"), "feature_id"
    )
    return stops.select("stop_id").join(matches, "stop_id", "left")


def _match_stops_to_features(stops: DataFrame, features: DataFrame) -> DataFrame:
    """Run a point-in-polygon test per distinct stop position; duplicate rows would double-count edge crossings."""
    return points_in_features(
        stop_points(stops).distinct(), features, ["stop_id", "lon", "lat"]
    ).drop("lon", "lat")


@dataclass(frozen=True)
class Zoning:
    """Assignment of stops to zones, so that calls carry a numeric zone id instead of a code and a name.

    ``stops`` has ``stop_id`` and ``zones``: each zone that the stop lies in, with the number of that zone's
    features that contain it (``matches``). ``labels`` has ``zone`` and the columns that define a zone.
    """

    placing: Future
    labels: DataFrame

    @classmethod
    def of(
        cls,
        stops: DataFrame,
        localities: DataFrame,
        by: Sequence[str] = ("loc_code", "locality"),
    ) -> "Zoning":
        """Group features into zones on the ``by`` columns, excluding features without a code.

        The stop assignments are materialised, so the join to the calls is planned from their actual size. They are
        computed in the background, and accessing ``stops`` blocks until they are ready.
        """
        features = normalize_boundaries(localities).filter("loc_code IS NOT NULL")
        labels = features.groupBy(*by).agg(F.min("feature_id").alias("zone"))

        def assign_stops_to_zones() -> DataFrame:
            return stash(
                _match_stops_to_features(stops, features)
                .join(
                    skew_safe_lookup_join(features, labels, by).select(
                        "feature_id", "zone"
                    ),
                    "feature_id",
                )
                .groupBy("stop_id", "zone")
                .agg(count("*").alias("matches"))
                .groupBy("stop_id")
                .agg(expr("sort_array(collect_list(struct(zone, matches))) AS zones"))
            )

        return cls(
            submit_in_background(stops.sparkSession, assign_stops_to_zones), labels
        )

    @property
    def stops(self) -> DataFrame:
        return self.placing.result()

    def label_ends(self, df: DataFrame, many: bool = False) -> DataFrame:
        """Replace ``from_zone`` and ``to_zone`` with their label columns, prefixed ``from_`` and ``to_``.

        Set ``many`` if ``df`` may be too large for one task: it is materialised and measured, and hot keys are split.
        """
        df, labels = (stash(df), stash(self.labels)) if many else (df, self.labels)
        labelled = df
        for prefix in ("from_", "to_"):
            key_load = (
                KeyLoad.of(df, f"{prefix}zone") if many else KeyLoad(f"{prefix}zone", 0)
            )
            labelled = key_load.join(labelled, prefix_columns(labels, prefix)).drop(
                f"{prefix}zone"
            )
        return labelled
