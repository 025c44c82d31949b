"""Test graph algorithms against exact solutions and synthetic graphs with known structure."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from linkshed.defaults import HUB
from linkshed.graphs import pagerank
from linkshed.plans.network import queries
from tests.support.compare import assert_same_rows
from tests.support.tables import make_link, read_rows, write_tables


def distinct_locality_codes(links):
    return sorted(
        {row[column] for row in links for column in ("from_loc_code", "to_loc_code")}
    )


def assert_pagerank_solves_the_linear_system(spark, data_dir):
    links = read_rows(data_dir, "published_links")
    codes = distinct_locality_codes(links)
    weights = np.zeros((len(codes), len(codes)))
    for row in links:
        edge_index = codes.index(row["from_loc_code"]), codes.index(row["to_loc_code"])
        weights[edge_index] += row["weekday"] * row["number_of_trips_per_day"]
    weights[weights.sum(axis=1) == 0] = 1
    damped_transition = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(codes)) - damped_transition, np.full(len(codes), 0.15 / len(codes))
    )
    scores = dict(queries.locality_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(dict(zip(codes, expected)), rel=1e-8)


def test_pagerank_handles_disconnected_components_and_dangling_nodes(
    either_session, messy_dir
):
    assert_pagerank_solves_the_linear_system(either_session, messy_dir)


def test_pagerank_converges_on_directed_cycle(spark, tmp_path):
    links = [make_link(src, dst) for src, dst in ("ab", "bc", "cd", "da", "xa", "ya")]
    assert_pagerank_solves_the_linear_system(
        spark, write_tables(tmp_path, published_links=links)
    )


def test_pagerank_raises_when_residuals_stop_decreasing(spark, monkeypatch):
    monkeypatch.setattr(
        pagerank,
        "_step",
        lambda _, state, __: state.selectExpr("node", "previous", "1D AS residual"),
    )
    edges_df = spark.createDataFrame([("a", "b", 1)], ["src", "dst", "weight"])
    with pytest.raises(ArithmeticError, match="stalled"):
        pagerank.pagerank(edges_df.selectExpr("src AS node"), edges_df)


def test_long_chain_forms_one_connected_component(spark, tmp_path):
    chain = [make_link(f"c{i:04d}", f"c{i + 1:04d}", weekday=i % 2) for i in range(999)]
    components_df = queries.network_components(
        spark, write_tables(tmp_path, published_links=chain + [make_link(HUB, "z")])
    )
    assert_same_rows(
        components_df.drop("loc_code").distinct(),
        [("c0000", 1000, False), (HUB, 2, True)],
    )


def test_fastest_path_breaks_ties_by_fewest_rides(spark, tmp_path):
    links = [
        make_link("a", "b", minutes=5),
        make_link("b", HUB, minutes=5),
        make_link("a", HUB, minutes=15),
        make_link(HUB, "end"),
    ]
    paths_df = queries.fastest_path_to_hub(
        spark, write_tables(tmp_path, published_links=links)
    )
    assert_same_rows(
        paths_df, [(HUB, 0, 0), ("b", 5, 1), ("a", 15, 1), ("end", None, None)]
    )


def test_approx_reach_is_within_tolerance_at_high_cardinality(either_session, tmp_path):
    rng = random.Random(11)
    edges = {(rng.randrange(3000), rng.randrange(3000)) for _ in range(9000)}
    edges |= {(0, node) for node in range(1, 3000, 3)} | {
        (node, 0) for node in range(1, 3000, 7)
    }
    links = [make_link(str(src), str(dst)) for src, dst in edges if src != dst] + [
        make_link("sunday", "0", weekday=0, weekend=1)
    ]
    successors = defaultdict(set)
    for src, dst in edges:
        successors[str(src)].add(str(dst))

    data_dir = write_tables(tmp_path, published_links=links)
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_network_reach(either_session, data_dir).collect()
    }
    codes = distinct_locality_codes(read_rows(data_dir, "published_links"))
    assert len(estimates) == 3 * len(codes)
    for code in codes:
        reachable = {code}
        for rides in (1, 2, 3):
            reachable = reachable.union(*[successors[node] for node in reachable])
            assert estimates[code, rides] == pytest.approx(
                len(reachable), rel=0.1, abs=1
            )
        assert 1 <= estimates[code, 1] <= estimates[code, 2] <= estimates[code, 3]


def test_detects_planted_communities_despite_shared_hub(either_session, tmp_path):
    rng = random.Random(12)
    regions = [[f"{region}{i}" for i in range(10)] for region in "abcde"]
    links = [
        make_link(src, dst, trips=rng.randint(10, 30))
        for region in regions
        for src, dst in permutations(region, 2)
    ]
    links += [make_link(code, HUB, trips=25) for region in regions for code in region]
    links += [
        make_link("a1", "b1"),
        make_link("c2", "d2"),
        make_link("isle1", "isle2", weekday=0, weekend=1),
    ]

    rows = queries.locality_communities(
        either_session, write_tables(tmp_path, published_links=links)
    ).collect()
    communities = defaultdict(list)
    for row in rows:
        communities[row.community].append(row.loc_code)
    assert sorted(
        sorted(set(members) - {HUB}) for members in communities.values()
    ) == regions + [["isle1", "isle2"]]
    assert {row.community: row.community_size for row in rows} == {
        min(codes): len(codes) for codes in communities.values()
    }
    assert all(row.internal_share > 0.8 for row in rows if row.loc_code != HUB)


def test_merging_communities_does_not_improve_modularity(spark, tmp_path):
    num_nodes = 240
    data_dir = write_tables(
        tmp_path,
        published_links=[
            make_link(str(i), str((i + 1) % num_nodes)) for i in range(num_nodes)
        ],
    )
    rows_by_node = {
        int(row.loc_code): row
        for row in queries.locality_communities(spark, data_dir).collect()
    }
    for src, dst in (
        (rows_by_node[i], rows_by_node[(i + 1) % num_nodes]) for i in range(num_nodes)
    ):
        modularity_gain = (
            1 / num_nodes - 2 * src.community_size * dst.community_size / num_nodes**2
        )
        assert src.community == dst.community or modularity_gain <= 1e-4
