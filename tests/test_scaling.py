"""Scalability tests: large inputs must not overload the driver or a single task, or be shuffled repeatedly."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from linkshed.catalog import discover_queries
from linkshed.defaults import AS_OF
from linkshed.graphs.messages import Graph
from linkshed.operators.spatial.lines import service_km_by_locality
from linkshed.operators.timetable import best_times
from linkshed.operators.timetable.calls import trip_spans
from linkshed.operators.timetable.quality import build_integrity_checks
from linkshed.plans.definitions import list_definition_names
from linkshed.sources import route_files
from linkshed.sources.schemas import FEED_SCHEMAS
from linkshed.sources.tables import Tables
from linkshed.toolkit.ordered import GROUP_LIMIT_SETTING
from linkshed.toolkit.sizing import TASK_ROWS_SETTING, KeyLoad
from tests.support import small_town
from tests.support.compare import assert_matches_definition, assert_same_rows
from tests.support.tables import box, write_tables

QUERIES = discover_queries()
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def saved_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        return original_write(writer, *args)

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return plans


def test_service_dates_are_never_broadcast(spark, messy_dir, saved_plans):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1g")
    result = QUERIES["service_by_date"](session, messy_dir)
    plans = "".join([*saved_plans, get_executed_plan(result)])
    assert (
        "BroadcastHashJoin [service_id" not in plans
        and plans.count("SortMergeJoin [service_id") == 1
    )
    assert_matches_definition(result, "service_by_date", messy_dir)


@pytest.fixture
def small_tasks(spark):
    """Return a session with automatic broadcast joins disabled and a low row limit per task."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set(TASK_ROWS_SETTING, "40")
    return session


@pytest.mark.parametrize("name", ["stream_trip_spans", "stream_stop_departures"])
def test_call_streams_do_not_use_state_store(small_tasks, messy_dir, tmp_path, name):
    assert_matches_definition(
        QUERIES[name](small_tasks, messy_dir, str(tmp_path), buckets=4), name, messy_dir
    )
    assert (tmp_path / "progress/commits").exists() and not (
        tmp_path / "progress/state"
    ).exists()


def test_trip_spans_deduplicate_sequence_numbers_across_int_range(
    either_session, tmp_path
):
    sequences = [-(2**31), -65, -64, -1, 0, 1, 63, 64, 65, 128, 2**31 - 1]
    input_dir = write_tables(
        tmp_path,
        stop_times=[("t", f"s{sequence}", sequence) for sequence in sequences * 2],
    )
    (span,) = trip_spans(Tables(either_session, input_dir)["stop_times"]).collect()
    assert span[:4] == ("t", len(sequences), f"s{sequences[0]}", f"s{sequences[-1]}")


def test_earliest_arrival_iteration_reads_cached_calls(
    small_tasks, messy_dir, saved_plans
):
    small_tasks.conf.set(GROUP_LIMIT_SETTING, "30")
    result = QUERIES["earliest_arrival"](small_tasks, messy_dir)
    assert "InMemoryRelation" in saved_plans[-1]
    assert_matches_definition(result, "earliest_arrival", messy_dir)


def test_headway_partitions_scale_with_call_count(small_tasks, messy_dir):
    result = QUERIES["stop_headways"](small_tasks, messy_dir)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(stop_id.*, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(result),
    )
    assert (
        len(partition_counts) == 2
        and 40 * min(map(int, partition_counts))
        >= Tables(small_tasks, messy_dir)["stop_times"].count()
    )
    assert_matches_definition(result, "stop_headways", messy_dir)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(small_tasks, how):
    keys = ["hub"] * 300 + [None] * 60 + ["quiet", "unknown"]
    skewed_df = small_tasks.createDataFrame(
        list(enumerate(keys)), "number int, key string"
    )
    lookup_df = small_tasks.createDataFrame(
        [("hub", 1), ("quiet", 2), ("quiet", 3), (None, 4)], "key string, detail int"
    )
    joined_df = KeyLoad.of(skewed_df, "key").join(skewed_df, lookup_df, how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .filter("count > 150")
        .isEmpty()
    )


def test_multi_source_iteration_saves_only_improved_times(spark, monkeypatch):
    monkeypatch.setattr(best_times, "MAX_LAYERS", 2)
    iterations = [
        ({"a": 50, "b": 50}, [("a", 50, None), ("b", 50, None)]),
        ({"a": 40, "b": 50}, [("a", 40, 50)]),
        ({"a": 45}, []),
        ({"b": 30, "c": 70}, [("b", 30, 50), ("c", 70, None)]),
        ({"a": 40, "b": 35, "c": 60}, [("c", 60, 70)]),
    ]
    with best_times.BestTimes(2) as best:
        for candidates, expected in iterations:
            values_sql = ", ".join(
                f"('o', '{stop}', {secs})" for stop, secs in candidates.items()
            )
            improved_df, count = best.improve(
                spark.sql(f"VALUES {values_sql} AS times(origin, stop_id, secs)")
            )
            assert_same_rows(improved_df.select("stop_id", "secs", "was"), expected)
            assert count == len(expected)


def test_sending_aggregated_state_does_not_reshuffle_edges(small_tasks):
    small_tasks.conf.set(GROUP_LIMIT_SETTING, "30")
    edges_df = small_tasks.range(100).selectExpr("id AS src", "(id + 1) % 100 AS dst")
    with Graph(edges_df.selectExpr("src AS node"), edges_df) as graph:
        messages_df = graph.send(
            edges_df.selectExpr("dst AS node").groupBy("node").count()
        )
        assert not re.search(
            r"Exchange hashpartitioning\(src.*ENSURE_REQUIREMENTS",
            get_executed_plan(messages_df),
        )
        assert messages_df.count() == 200


def test_runs_of_one_template_trip_are_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    input_dir = write_tables(
        tmp_path / "in",
        trips=[("t", "r", "s")],
        stop_times=[
            ("t", "a", 1, "00:00:00", "00:00:00"),
            ("t", "b", 2, "00:05:07", None),
        ],
        frequencies=[("t", "99:30:00", "100:30:00", 1)],
    )
    assert (
        QUERIES["frequency_trips"](session, input_dir, str(tmp_path / "out")).count()
        == 7200
    )
    stored_df = session.read.parquet(str(tmp_path / "out/stop_times"))
    assert stored_df.groupBy("_metadata.file_path").count().count() >= 4
    run_df = stored_df.filter("run_start_secs = 360000").select(
        "arrival_time", "departure_time"
    )
    assert_same_rows(run_df, [("100:00:00", "100:00:00"), ("100:05:07", None)])


def test_localities_are_added_after_calls_are_shuffled(
    small_tasks, messy_dir, saved_plans
):
    result = QUERIES["pair_localities"](small_tasks, messy_dir)
    aggregations = re.findall(
        r"collect_list\(struct\(no_stop_sequence.*",
        "".join([*saved_plans, get_executed_plan(result)]),
    )
    assert (
        aggregations
        and "collect_list(struct(no_stop_sequence" not in get_executed_plan(result)
    )
    assert not any("places" in aggregation for aggregation in aggregations)
    assert_matches_definition(result, "pair_localities", messy_dir)


def test_route_files_use_concurrent_writers_to_avoid_sort(
    spark, messy_dir, monkeypatch
):
    session = spark.newSession()
    original_write = route_files.replace_table
    writer_limits = []
    setting = "spark.sql.maxConcurrentOutputFileWriters"

    def spy_write(*args, **kwargs):
        writer_limits.append(int(session.conf.get(setting)))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(route_files, "replace_table", spy_write)
    assert_matches_definition(
        QUERIES["route_pair_files"](session, messy_dir), "route_pair_files", messy_dir
    )
    assert min(writer_limits) > 1 and session.conf.get(setting) == "0"


def test_weekly_summary_uses_one_shuffle_regardless_of_route_count(
    spark, tmp_path, saved_plans
):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "30")
    routes = small_town.TABLES["routes"] + [(f"idle{i}", "idle", 3) for i in range(40)]
    input_dir = write_tables(tmp_path, **{**small_town.TABLES, "routes": routes})
    weekly_df = QUERIES["weekly_summary_backfill"](
        session, input_dir, first_week=AS_OF, last_week=AS_OF
    )
    assert saved_plans[-1].count("Exchange hashpartitioning") == 1
    assert not any("number_of_trips" in plan for plan in saved_plans[:-1])
    assert_same_rows(weekly_df.drop("week_start"), small_town.EXPECTED_SUMMARY)


def test_call_integrity_checks_do_not_rescan_trips_and_stops(spark, messy_dir):
    calls_df, _ = build_integrity_checks(
        Tables(spark, messy_dir).open_all(FEED_SCHEMAS)
    )["stop_times"]
    assert not [
        path
        for path in calls_df.inputFiles()
        if path.endswith(("/trips.parquet", "/stops.parquet"))
    ]


def test_integrity_counts_are_independent_of_task_size(small_tasks, messy_dir):
    report_df = QUERIES["feed_integrity_report"](small_tasks, messy_dir)
    assert_matches_definition(report_df, "feed_integrity_report", messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "trip_duration_model",
        "trip_features",
        "incremental_route_refresh",
        "daily_od_trips",
        "od_by_day_pattern",
        "od_by_mode",
        "od_by_route",
        "unusual_trips",
        "route_criticality",
    ],
)
def test_join_on_skewed_stop_id_is_salted(
    spark, small_tasks, messy_dir, saved_plans, name
):
    result = QUERIES[name](small_tasks, messy_dir)
    assert re.search(
        r"SortMergeJoin \[stop_id#\d+, _salt",
        "".join([*saved_plans, get_executed_plan(result)]),
    )
    if name in list_definition_names():
        assert_matches_definition(result, name, messy_dir)
    else:
        assert_same_rows(result, QUERIES[name](spark, messy_dir))


def count_shuffled_rows(plan_node):
    """Return the total number of shuffle records written by an executed plan node and its descendants."""
    children = plan_node.children()
    records_written = (
        plan_node.metrics().apply("shuffleRecordsWritten").value()
        if plan_node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_boundary_crossings_of_long_lines_are_not_shuffled(spark, tmp_path):
    session = spark.newSession()
    num_segments = 200
    num_strips = 128
    session.conf.set("spark.sql.adaptive.enabled", "false")
    features = [
        (n, "A", "A", [[box(10 + n / 1024, 20, 10 + (n + 1) / 1024, 20.01)]])
        for n in range(num_strips)
    ]
    localities_df = Tables(session, write_tables(tmp_path, localities=features))[
        "localities"
    ]
    segments_df = session.range(1, num_segments + 1).selectExpr(
        "10D AS x1",
        "20.005D AS y1",
        "10.125D AS x2",
        "20 + id / 30000D AS y2",
        "1D AS vehicle_km",
    )
    result = service_km_by_locality(segments_df, localities_df)
    assert_same_rows(
        result, [(n, "A", num_segments / num_strips) for n in range(num_strips)]
    )
    assert (
        0
        < count_shuffled_rows(result._jdf.queryExecution().executedPlan())
        < 3 * (num_segments + num_strips)
    )


def test_join_on_skewed_route_id_is_salted(small_tasks, tmp_path):
    route_id = small_town.TABLES["routes"][0][0]
    trips = [(f"t{i}", route_id, "s") for i in range(100)]
    calls = [(trip_id, "a1", 1, "08:00:00", "08:00:00") for trip_id, _, _ in trips]
    input_dir = write_tables(
        tmp_path, **small_town.TABLES | {"trips": trips, "stop_times": calls}
    )
    result = QUERIES["trip_features"](small_tasks, input_dir)
    assert re.search(r"SortMergeJoin \[route_id#\d+, _salt", get_executed_plan(result))
    assert_matches_definition(result, "trip_features", input_dir)


def count_shuffle_partitions(operator, plan):
    """Return the partition count of the shuffle below the first ``operator`` in a plan, or 0 if AQE may coalesce it."""
    exchange = re.search(r"Exchange .*", plan[plan.index(operator) :])[0]
    count_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", exchange)
    return int(count_match[1]) if count_match else 0


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_daily_od_aggregation_partitions_scale_with_row_count(
    small_tasks, messy_dir, saved_plans, broadcast
):
    small_tasks.conf.set(BROADCAST_SETTING, broadcast)
    result = QUERIES["daily_od_trips"](small_tasks, messy_dir)
    num_partitions = count_shuffle_partitions(
        "collect_list(struct(no_stop_sequence",
        "".join([*saved_plans, get_executed_plan(result)]),
    )
    assert 40 * num_partitions >= Tables(small_tasks, messy_dir)["stop_times"].count()
    assert (
        40 * count_shuffle_partitions("HashAggregate", get_executed_plan(result))
        >= result.count()
    )
    assert_matches_definition(result, "daily_od_trips", messy_dir)


def test_label_joins_on_skewed_locality_are_salted(small_tasks, messy_dir):
    result = QUERIES["od_by_day_pattern"](small_tasks, messy_dir)
    assert re.findall(
        r"SortMergeJoin \[(\w+)_zone#\w+, _salt", get_executed_plan(result)
    ) == ["to", "from"]
    assert_matches_definition(result, "od_by_day_pattern", messy_dir)


def test_route_ranking_partitions_scale_with_route_count(spark, small_tasks, messy_dir):
    result = QUERIES["od_by_mode"](small_tasks, messy_dir)
    assert (
        40 * count_shuffle_partitions("Window", get_executed_plan(result))
        >= QUERIES["od_by_route"](spark, messy_dir).count()
    )
    assert_matches_definition(result, "od_by_mode", messy_dir)


def test_day_pattern_ranking_partitions_scale_with_pattern_count(
    spark, small_tasks, messy_dir
):
    result = QUERIES["od_by_route"](small_tasks, messy_dir)
    assert (
        40 * count_shuffle_partitions("Window", get_executed_plan(result))
        >= QUERIES["od_by_day_pattern"](spark, messy_dir).count()
    )
    assert_matches_definition(result, "od_by_route", messy_dir)


def test_trip_scoring_uses_one_shuffle_and_is_consistent_for_oversized_routes(
    small_tasks, tiny_group_session, messy_dir
):
    result = QUERIES["unusual_trips"](small_tasks, messy_dir)
    assert get_executed_plan(result).count("Exchange hashpartitioning(route_id") == 1
    assert (
        40 * count_shuffle_partitions("Window", get_executed_plan(result))
        >= result.count()
    )
    assert_same_rows(result, QUERIES["unusual_trips"](tiny_group_session, messy_dir))


def test_route_criticality_partitions_scale_with_connection_count(
    small_tasks, messy_dir, saved_plans
):
    result = QUERIES["route_criticality"](small_tasks, messy_dir)
    assert 40 * count_shuffle_partitions("HashAggregate", saved_plans[-1]) >= sum(
        row.connections for row in result.collect()
    )
    assert_matches_definition(result, "route_criticality", messy_dir)
