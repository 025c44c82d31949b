"""Tests comparing approximate aggregations over stop pairs with exact values."""

from collections import defaultdict

import numpy as np
import pytest

from linkshed.plans.timetable import queries
from tests.support.compare import get_reference_rows


@pytest.fixture(params=["whole trips", "split trips"])
def pairs(request, messy_dir):
    if request.param == "split trips":
        request.getfixturevalue("tiny_groups")
    return get_reference_rows("stop_pairs", messy_dir)


def test_quantile_rank_error_is_bounded_even_in_small_groups(spark, messy_dir, pairs):
    times_by_group = defaultdict(list)
    for pair in pairs:
        if pair["travel_time"] is not None:
            times_by_group[pair["route_type"], pair["weekday"], pair["weekend"]].append(
                pair["travel_time"]
            )

    rows = queries.approx_travel_time_quantiles(spark, messy_dir).collect()
    assert {row[:3]: row.pair_count for row in rows} == {
        group: len(values) for group, values in times_by_group.items()
    }
    for row in rows:
        values = np.array(times_by_group[row[:3]])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_stop_reach_has_exact_pair_counts_and_approx_distinct_stop_counts(
    spark, messy_dir, pairs
):
    destinations = defaultdict(list)
    for pair in pairs:
        if len({pair["from_stop_id"], pair["to_stop_id"], None}) == 3:
            destinations[pair["from_stop_id"]].append(pair["to_stop_id"])

    rows = queries.approx_stop_reach(spark, messy_dir).collect()
    assert {row.from_stop_id: row.pair_count for row in rows} == {
        origin: len(stop_ids) for origin, stop_ids in destinations.items()
    }
    assert all(
        row.reachable_stops
        == pytest.approx(len(set(destinations[row.from_stop_id])), rel=0.05)
        for row in rows
    )
