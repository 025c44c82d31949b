"""Every query with a plain SQL definition must return exactly the same rows as that definition."""

import pytest

from linkshed.catalog import discover_queries
from linkshed.plans.definitions import list_definition_names
from tests.support.ahead import running_ahead
from tests.support.compare import assert_matches_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_definition_names()))
SKEW_HANDLING_QUERIES = [
    "block_conflicts",
    "boardable_summary",
    "daily_od_trips",
    "earliest_arrival",
    "fastest_path_to_hub",
    "fill_missing_times",
    "frequency_trips",
    "hub_service_span",
    "journey_time_matrix",
    "map_centres",
    "od_by_day_pattern",
    "od_by_hour",
    "one_transfer_to_hub",
    "overlapping_routes",
    "pair_localities",
    "route_pair_files",
    "segment_speeds",
    "stop_pairs",
    "stream_transit_summary",
    "trip_features",
    "trip_quarantine",
]


def compare_with_definitions(session, input_dir, query_names):
    return running_ahead(
        lambda name: assert_matches_definition(
            QUERIES[name](session, input_dir), name, input_dir
        ),
        query_names,
    )


@pytest.fixture(scope="module")
def compare_whole(spark, messy_dir):
    with compare_with_definitions(spark, messy_dir, QUERIES_WITH_SQL) as compare:
        yield compare


@pytest.fixture(scope="module")
def compare_split(tiny_group_session, messy_dir):
    with compare_with_definitions(
        tiny_group_session, messy_dir, SKEW_HANDLING_QUERIES
    ) as compare:
        yield compare


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_definition_on_messy_tables(compare_whole, name):
    compare_whole(name)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_matches_definition_when_large_groups_are_split(compare_split, name):
    compare_split(name)


@pytest.mark.parametrize(
    "name",
    [
        "transit_summary",
        "stops_in_localities",
        "locality_centroids",
        "all_hubs_quadrants",
    ],
)
def test_matches_definition_on_sample_region(spark, larger_sample_dir, name):
    assert_matches_definition(
        QUERIES[name](spark, larger_sample_dir), name, larger_sample_dir
    )
