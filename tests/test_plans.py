"""Test physical plan properties and behaviour common to all queries."""

import re

import pytest

from linkshed.catalog import discover_queries
from linkshed.operators.timetable.calls import CALL_COLUMNS, prepare_calls_for_pairing
from tests.support.ahead import running_ahead
from tests.support.tables import TABLE_SCHEMAS, write_tables

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "approx_network_reach": 0,
    "archives_to_summary": 0,
    "earliest_arrival": 1,
    "fastest_path_to_hub": 0,
    "feed_integrity_report": 11,
    "locality_communities": 0,
    "locality_pagerank": 0,
    "locality_service_clusters": 0,
    "map_centres": 3,
    "route_pair_files": 0,
    "service_by_date": 0,
    "stop_clusters": 0,
    "stream_current_feeds": 0,
    "stream_transit_summary": 0,
    "trip_duration_model": 0,
    "unusual_trips": 0,
    "walk_coverage": 0,
    "weekly_summary_backfill": 0,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["boardable_summary", "stop_pairs", "walk_transfers", "service_km_by_locality"],
)
def test_expensive_queries_use_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_of(name)
    )


def test_stop_pairs_shuffles_calls_once_and_never_shuffles_pairs(plan_of):
    shuffles = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)",
        plan_of("stop_pairs"),
    )
    assert [
        (set(re.findall(r"(\w+)#", columns)), key) for columns, key in shuffles
    ] == [(set(CALL_COLUMNS), "trip_id")]


@pytest.mark.parametrize(
    "name", ["stop_pairs", "od_by_hour", "segment_speeds", "hub_service_span"]
)
def test_large_tables_use_spillable_sort_merge_joins(spark, sample_dir, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    QUERIES[name](session, sample_dir).explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"SortMergeJoin"}


@pytest.mark.parametrize("name", ["stop_pairs", "od_by_hour"])
def test_calls_are_filtered_before_repartition_and_collect_list(
    spark, sample_dir, name
):
    plan = (
        QUERIES[name](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        plan.index("collect_list")
        < plan.index("RepartitionByExpression [trip_id")
        < plan.index("Join LeftSemi")
    )


def test_only_selected_trips_are_classified_as_oversized(tiny_group_session):
    rows = [
        (trip_id, seq)
        for trip_id, size in {"short": 6, "long": 7, "unwanted": 9}.items()
        for seq in range(size)
    ]
    calls_df = tiny_group_session.createDataFrame(
        rows, "trip_id string, stop_sequence int"
    )
    trips_df = calls_df.select("trip_id").distinct()
    groups, _ = prepare_calls_for_pairing(
        calls_df, trips_df.where("trip_id != 'unwanted'")
    )
    assert (groups.ordinary.count(), groups.oversized.count()) == (6, 7)
    assert (
        prepare_calls_for_pairing(calls_df, trips_df.where("trip_id = 'short'"))[
            0
        ].oversized
        is None
    )
    assert prepare_calls_for_pairing(calls_df, trips_df.limit(0))[0].rows().isEmpty()


def test_hub_query_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("direct_connections")
    assert "EqualTo(to_locality,Orvane City)" in plan and "EqualTo(weekday,1)" in plan
    assert "travel_time" not in re.search("ReadSchema: .*", plan)[0]


@pytest.fixture(scope="module")
def run_without_input(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    with running_ahead(
        lambda name: QUERIES[name](spark, data_dir).collect(), EMPTY_INPUT_ROW_COUNTS
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_queries_handle_empty_input_tables(run_without_input, name):
    assert len(run_without_input(name)) == EMPTY_INPUT_ROW_COUNTS[name]


def test_summary_builds_trip_arrays_once_and_avoids_window_sort(plan_of):
    plan = plan_of("od_by_day_pattern")
    assert "Window" not in plan
    assert not re.search("Condition : .*transform", plan)
