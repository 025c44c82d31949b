"""Douglas-Peucker simplification of boundary rings.

The algorithm is iterative within a ring and cannot be written as a column expression, so it runs as a vectorised
Arrow UDF over all rings of a batch at once. Features are independent, so there is no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from linkshed.sources.schemas import GEOMETRY_TYPE
from linkshed.toolkit.workspace import pickle_module_by_value

MIN_RING_VERTICES = 4
VERTEX_COUNT_EXPR = "size(flatten(flatten(geom)))"

pickle_module_by_value(__name__)


def simplify_boundaries(localities: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ring so that every dropped vertex is within ``tolerance`` degrees of the result."""

    @arrow_udf(GEOMETRY_TYPE)
    def simplify(geometries: pa.Array) -> pa.Array:
        return _simplify_batch(geometries, tolerance)

    return (
        localities.filter("geom IS NOT NULL")
        .select(
            "feature_id",
            expr(f"{VERTEX_COUNT_EXPR} AS vertices_before"),
            simplify("geom").alias("geom"),
        )
        .selectExpr(
            "feature_id",
            "vertices_before",
            f"{VERTEX_COUNT_EXPR} AS vertices_after",
            "geom",
        )
    )


def _simplify_batch(geometries: pa.ListArray, tolerance: float) -> pa.ListArray:
    polygons = geometries.flatten()
    rings = polygons.flatten()
    vertices = rings.flatten()
    ring_offsets = _zero_based_offsets(rings)
    keep_mask = _vertices_to_keep(
        vertices.flatten().to_numpy().reshape(-1, 2), ring_offsets, tolerance
    )
    simplified = vertices.filter(pa.array(keep_mask))
    for offsets in (
        np.append(0, np.cumsum(keep_mask))[ring_offsets],
        _zero_based_offsets(polygons),
        _zero_based_offsets(geometries),
    ):
        simplified = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), simplified)
    return simplified


def _zero_based_offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def _vertices_to_keep(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the vertices to keep.

    Starting from each ring's endpoints, every pass splits spans at their farthest vertex where needed.
    """
    ring_ids = np.repeat(np.arange(len(ring_offsets) - 1), np.diff(ring_offsets))
    keep_mask = np.zeros(len(points), bool)
    keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        kept_idx = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(kept_idx, pending)
        distances = _distance_to_segment(
            points[pending], points[kept_idx[span_ids - 1]], points[kept_idx[span_ids]]
        )
        splits = _argmax_by_group(distances, span_ids)
        splits = splits[distances[splits] > tolerance]

        too_few_vertices = (np.bincount(ring_ids[kept_idx]) < MIN_RING_VERTICES)[
            ring_ids[pending]
        ]
        farthest_per_ring = _argmax_by_group(distances, ring_ids[pending])
        keep_mask[pending[splits]] = keep_mask[
            pending[farthest_per_ring[too_few_vertices[farthest_per_ring]]]
        ] = True
        pending = pending[
            (np.isin(span_ids, span_ids[splits]) | too_few_vertices)
            & ~keep_mask[pending]
        ]
    return keep_mask


def _argmax_by_group(distances: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the maximum distance in each group; ``group_ids`` must be sorted."""
    return np.lexsort((-distances, group_ids))[np.diff(group_ids, prepend=-1) != 0]


def _distance_to_segment(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    direction, offset = ends - starts, points - starts
    squared_length = np.maximum((direction**2).sum(axis=1), np.finfo(float).tiny)
    fraction = np.clip((offset * direction).sum(axis=1) / squared_length, 0, 1)
    return np.linalg.norm(offset - fraction[:, None] * direction, axis=1)
