"""Pair each row of an ordered group with the rows after it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct

from linkshed.toolkit.joins import join_null_safe
from linkshed.toolkit.ordered import OrderedGroups, get_group_limit, number_rows
from linkshed.toolkit.statistics import with_group_aggregates

# Group size limit for pairing, so that one packed group yields at most half a million pairs.
MAX_PAIRED_ROWS = 1000
TILE_ROWS = 256


def ordered_pairs(
    groups: OrderedGroups,
    fields: Sequence[str],
    details_df: DataFrame | None = None,
    transform_packed: Callable[[DataFrame], DataFrame] | None = None,
    packed_df: DataFrame | None = None,
) -> DataFrame:
    """Pair each row (``origin``) with every later row (``destination``) in its group.

    The result contains the group keys and a struct of ``fields`` for each side of the pair. ``details_df`` has one
    row per group to include, and its columns are added to the result.

    Regular groups are packed into one array each and exploded in generated code, so their pairs are never shuffled.
    ``transform_packed`` can repartition or merge the packed groups before they are exploded. Oversized groups are
    split into tiles that are distributed across the cluster. Pass ``packed_df`` to reuse already packed groups.
    """
    packed_df = groups.packed(fields, details_df) if packed_df is None else packed_df
    pairs_df = (
        (transform_packed(packed_df) if transform_packed else packed_df)
        .selectExpr("*", "posexplode(members) AS (earlier, origin)")
        # Filtering out the earlier members is cheaper than slicing the later ones into a new array.
        .selectExpr("*", "posexplode(members) AS (later, destination)")
        .filter("earlier < later")
        .withColumns(
            {
                side: struct(*[f"{side}.{name}" for name in fields])
                for side in ("origin", "destination")
            }
        )
        .drop("members", "earlier", "later")
    )
    if groups.oversized is None:
        return pairs_df
    return pairs_df.unionByName(
        _pairs_by_tile(groups, fields, details_df), allowMissingColumns=True
    )


def _pairs_by_tile(
    groups: OrderedGroups, fields: Sequence[str], details_df: DataFrame | None
) -> DataFrame:
    """Generate pairs for oversized groups by splitting each group's triangular self-join into square tiles."""
    keys = list(groups.keys)
    oversized_df = (
        groups.oversized
        if details_df is None
        else groups.oversized.join(details_df, keys)
    )
    tiled_df = number_rows(
        oversized_df, groups.order, "number", keys, tied=True
    ).select(
        *(keys if details_df is None else details_df.columns),
        "number",
        struct(*fields).alias("member"),
        floor(col("number") / min(TILE_ROWS, get_group_limit(oversized_df))).alias(
            "tile"
        ),
    )
    origins_df = (
        with_group_aggregates(tiled_df, keys, last_tile=F.max("tile"))
        .withColumn("to_tile", explode(sequence("tile", "last_tile")))
        .withColumnsRenamed(
            {"number": "earlier", "member": "origin", "tile": "from_tile"}
        )
    )
    destinations_df = tiled_df.selectExpr(
        *keys,
        "number AS later",
        "member AS destination",
        "tile AS to_tile",
        "explode(sequence(0, tile)) AS from_tile",
    )
    return (
        join_null_safe(
            origins_df, destinations_df.hint("merge"), [*keys, "from_tile", "to_tile"]
        )
        .filter("earlier < later")
        .drop("earlier", "later", "from_tile", "to_tile", "last_tile")
    )
