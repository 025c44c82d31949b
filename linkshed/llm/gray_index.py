"""Link 64-bit codes within a small Hamming distance using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node covers a range of codes and stores their
common bits as two masks, ``ones`` and ``zeros``. Wherever the masks of two nodes conflict, every code in one differs
from every code in the other, giving a lower bound on their Hamming distance. The bound tightens at each level, and a
node pair is pruned along with its subtrees once the bound exceeds the threshold (Tang et al., 2015).

Spark handles the upper levels, down to fixed-size pages of codes, so dense clusters of similar codes are partitioned
as evenly as any others. Each task traverses the levels within a pair of pages.

Codes that differ in d bits match on at least one of any d + 1 disjoint bit fields. There are therefore d + 1 indexes,
each rotating a different field into a prefix that must match exactly. This leaves few candidate pairs per page.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, col, explode, expr, lit, shiftright

from linkshed.toolkit.ordered import number_rows
from linkshed.toolkit.workspace import save_with_metrics, pickle_module_by_value, stash

pickle_module_by_value(__name__)

CODES_PER_PAGE = 4096
# Children per node: 2**4 above the page level, where each level costs two joins, and 4 within a page.
UPPER_FAN_OUT_BITS = 4
FAN_OUT = 4
PAIRS_PER_STEP = 8192


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = CODES_PER_PAGE
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``max_distance`` bits.

    ``codes`` must hold distinct values of ``code``. Each page pair emits a spanning forest instead of all its matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    field_bits = 64 // (max_distance + 1)
    prefix_mask = -1 << min(64 - field_bits, 63)
    rotations = [field * field_bits for field in range(max_distance + 1)]
    pages, last_page = save_with_metrics(
        stash, _build_pages(codes, rotations, page_size), "coalesce(max(node), 0)"
    )

    pairs = _candidate_page_pairs(pages, last_page, prefix_mask, max_distance)
    for side in ("a", "b"):
        pairs = pairs.join(
            pages.selectExpr("turn", f"node AS {side}", f"codes AS {side}_codes"),
            ["turn", side],
        )
    pair_codes = pairs.selectExpr(
        "turn", "a_codes", "if(a = b, NULL, b_codes) AS b_codes"
    )
    edges = pair_codes.mapInArrow(
        partial(_link_pages, prefix_mask, max_distance),
        "turn int, src bigint, dst bigint",
    )
    return edges.select(
        *[
            _rotate_left(endpoint, "64 - turn").alias(endpoint)
            for endpoint in ("src", "dst")
        ]
    )


def _rotate_left(code: str, bits: str) -> Column:
    return expr(
        f"shiftleft({code}, {bits}) | shiftrightunsigned({code}, 64 - ({bits}))"
    )


def _build_pages(codes: DataFrame, rotations: list[int], page_size: int) -> DataFrame:
    """Split the codes into Gray-ordered pages for each rotation (``turn``), with each page's common bit masks."""
    rotated = codes.withColumn("turn", explode(lit(rotations))).withColumn(
        "code", _rotate_left("code", "turn")
    )
    ranked = rotated.withColumn("rank", col("code"))
    # The Gray rank is the prefix XOR of the code's bits, starting from the most significant.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return (
        number_rows(ranked, ["rank"], "number", ["turn"])
        .groupBy("turn", expr(f"(number - 1) div {page_size} AS node"))
        .agg(
            expr("bit_and(code) AS ones"),
            expr("bit_and(~code) AS zeros"),
            expr("sort_array(collect_list(struct(rank, code))).code AS codes"),
        )
    )


def _candidate_page_pairs(
    pages: DataFrame, last_page: int, front: int, max_distance: int
) -> DataFrame:
    """Traverse each index top-down to find page pairs ``a <= b`` that may contain codes within ``max_distance``."""
    pairs = pages.filter("node = 0").selectExpr("turn", "node AS a", "node AS b")
    diff_bits = "(a_ones & b_zeros | a_zeros & b_ones)"
    for shift in reversed(range(0, last_page.bit_length(), UPPER_FAN_OUT_BITS)):
        for side in ("a", "b"):
            nodes = pages.groupBy("turn", shiftright("node", shift).alias("child")).agg(
                bit_and("ones").alias(f"{side}_ones"),
                bit_and("zeros").alias(f"{side}_zeros"),
            )
            children = nodes.withColumn(side, shiftright("child", UPPER_FAN_OUT_BITS))
            pairs = (
                pairs.join(children, ["turn", side])
                .drop(side)
                .withColumnRenamed("child", side)
            )
        is_candidate = f"a <= b AND {diff_bits} & {front}L = 0 AND bit_count({diff_bits}) <= {max_distance}"
        pairs = pairs.filter(is_candidate).select("turn", "a", "b")
    return pairs


def _link_pages(
    front: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *pages in zip(*batch.columns):
            pages = [page.values.to_numpy() for page in pages if page.is_valid]
            codes = np.concatenate(pages)
            roots = np.arange(len(codes))
            for left, right in find_hamming_pairs(
                pages[0], pages[-1], max_distance, front
            ):
                roots = _union_roots(roots, left, right + len(codes) - len(pages[-1]))
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            rotations = np.full(len(non_roots), rotation.as_py(), np.int32)
            yield pa.record_batch(
                [rotations, codes[non_roots], codes[roots[non_roots]]],
                ["turn", "src", "dst"],
            )


def find_hamming_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray, max_distance: int, front: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose codes match on the bit mask ``front`` and are within ``max_distance`` bits."""
    height = 1
    while FAN_OUT**height < max(len(left_codes), len(right_codes)):
        height += 1
    left_levels = _build_tree_levels(left_codes, height)
    right_levels = _build_tree_levels(right_codes, height)
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, left, right = stack.pop()
        left_ones, left_zeros = left_levels[depth][:, left, :, None]
        right_ones, right_zeros = right_levels[depth][:, right, None, :]
        diff_bits = left_ones & right_zeros | left_zeros & right_ones
        is_candidate = (diff_bits & front == 0) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        pair, left_child, right_child = np.nonzero(is_candidate)
        left = left[pair] * FAN_OUT + left_child
        right = right[pair] * FAN_OUT + right_child
        codes_per_node = FAN_OUT ** (height - depth - 1)
        in_bounds = (left * codes_per_node < len(left_codes)) & (
            right * codes_per_node < len(right_codes)
        )
        left, right = left[in_bounds], right[in_bounds]
        if codes_per_node == 1:
            yield left, right
            continue
        for start in range(0, len(left), PAIRS_PER_STEP):
            stack.append(
                (
                    depth + 1,
                    left[start : start + PAIRS_PER_STEP],
                    right[start : start + PAIRS_PER_STEP],
                )
            )


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Return each level's ones and zeros masks, top-down, indexed by parent and child. Pads with the last code."""
    padded = np.pad(codes, (0, FAN_OUT**height - len(codes)), "edge")
    levels = [np.stack([padded, ~padded]).reshape(2, -1, FAN_OUT)]
    while len(levels) < height:
        levels.append(np.bitwise_and.reduce(levels[-1], axis=2).reshape(2, -1, FAN_OUT))
    return levels[::-1]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees connected by each edge. Paths in ``roots`` are fully compressed on entry and exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
