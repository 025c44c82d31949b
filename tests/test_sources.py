"""Tests for CSV files and keyed tables. The malformed fields are synthetic test data."""

import csv
import io
import random
from datetime import date

import pytest

from linkshed.plans.ingest.jobs import feed_folder_load
from linkshed.sources import keyed_table
from linkshed.sources.delimited import read_csv, write_csv
from linkshed.sources.keyed_table import KeyedTable
from linkshed.sources.schemas import MissingColumnsError
from linkshed.sources.tables import Tables
from linkshed.toolkit.ordered import GROUP_LIMIT_SETTING
from tests.support.archives import make_gtfs_csv
from tests.support.compare import assert_same_rows

SINGLE_LINE_VALUES = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "NA",
    "null",
    "#hash",
    "Öv",
    None,
]
TEXT_VALUES = [*SINGLE_LINE_VALUES, "two\nlines", "a\r\nb", "c\rd", '\n\n"gap",\n']


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = [(text, str(n)) for n, text in enumerate(TEXT_VALUES)]
    write_csv(spark.createDataFrame(rows, ["text", "n"]), str(tmp_path / "texts.csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "texts.csv")), rows)


@pytest.mark.parametrize("quirky", [False, True])
@pytest.mark.parametrize(
    "names", [SINGLE_LINE_VALUES, TEXT_VALUES], ids=["single lines", "line breaks"]
)
def test_large_file_is_read_correctly_into_multiple_partitions(
    spark, tmp_path, quirky, names
):
    routes = [(f"r{n}", names[n % len(names)], 3) for n in range(3000)]
    (tmp_path / "routes.txt").write_bytes(make_gtfs_csv("routes", routes, quirky))
    session = spark.newSession()
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.set(setting, "8k")
    session.conf.set(GROUP_LIMIT_SETTING, "500")
    df = Tables(session, tmp_path)["routes"].select(
        "route_id", "route_short_name", "route_type"
    )
    assert_same_rows(df, routes)
    assert df.rdd.getNumPartitions() > 1


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    (tmp_path / "signs.txt").write_text('id,size\n1,5" wide\n2,plain\n3,9"\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path / "signs.txt")),
        [("1", '5" wide'), ("2", "plain"), ("3", '9"')],
    )


def test_parallel_read_preserves_multiline_fields_alongside_unescaped_quotes(
    spark, tmp_path
):
    rng = random.Random(1)
    fields = ['5" wide', '"a\r\nb"', '"c\rd"', '"e\n\n,""f"""', '",\n"', '"\n"']
    fields += ['""', "", "plain", 'x""', '"g,h"', "id"]
    text = (
        "id,a,b\r\n"
        + "".join(f"{n},{','.join(rng.choices(fields, k=2))}\r\n" for n in range(3000))
        + "id,a,b"
    )
    (tmp_path / "signs.txt").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    df = read_csv(session, str(tmp_path / "signs.txt"))
    _, *expected = csv.reader(io.StringIO(text, newline=""))
    assert_same_rows(df, [[field or None for field in record] for record in expected])
    assert df.rdd.getNumPartitions() > 4


def test_bare_carriage_return_does_not_split_record(spark, tmp_path):
    (tmp_path / "routes.txt").write_bytes(b'id,name\n1,"a\rb"\n2,c\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path / "routes.txt")), [("1", "a\rb"), ("2", "c")]
    )


def test_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "routes.txt").write_text('id,name\n1,"open\n2,b\n3,c\n')
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, str(tmp_path / "routes.txt"))


def test_shape_columns_are_cast_by_name(spark, tmp_path):
    (tmp_path / "shapes.txt").write_text(
        "shape_pt_sequence,shape_pt_lon,shape_id,shape_pt_lat\n2,1.5,007,x\n"
    )
    assert_same_rows(Tables(spark, tmp_path)["shapes"], [(2, 1.5, "007", None)])


def test_feed_folder_load_casts_columns_reports_counts_and_writes_readable_tables(
    spark, tmp_path
):
    stop_times_csv = "stop_sequence,note,departure_time,arrival_time,stop_id,trip_id\n1,x,24:00:01,,007,07\n2,,TBA,8:15,7,7\n"
    (tmp_path / "stop_times.txt").write_text(stop_times_csv)
    (tmp_path / "calendar_dates.txt").write_text(
        "exception_type,date,service_id\n1,20260112,s\n2,20260230,s\n2,,s\n"
    )
    (tmp_path / "agency.txt").write_text("agency_id\n01\n1\n")

    report_df = feed_folder_load(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        report_df,
        [("stop_times", 2, 2, 2), ("calendar_dates", 3, 1, 1), ("agency", 2, 2, 0)],
    )
    tables = Tables(spark, tmp_path / "out")
    stop_times_df = tables["stop_times"].select(
        "stop_id", "stop_sequence", "departure_time_secs", "pickup_type", "note"
    )
    assert_same_rows(
        stop_times_df, [("007", 1, 86401, None, "x"), ("7", 2, None, None, None)]
    )
    assert_same_rows(
        tables["calendar_dates"].select("exception_date"),
        [(date(2026, 1, 12),), (None,), (None,)],
    )
    assert_same_rows(tables["agency"], [("01",), ("1",)])


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "stops.txt").write_text("stop_id,stop_lon\n1,2\n")
    with pytest.raises(MissingColumnsError, match="stop_lat"):
        feed_folder_load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="trips"):
        Tables(spark, tmp_path).raw("trips")


def test_keyed_table_matches_reference_dict_across_upserts_deletes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], schema)
    assert table.read().isEmpty()

    updates = [
        {"a": [1, 2], None: [3]},
        {"a": [4], "b": [5]},
        {None: []},
        {"b": [], "c": [6, 6]},
        {},
    ]
    state, history = {}, []
    for version, changes in enumerate(updates):
        changes_df = spark.createDataFrame(
            [(key, value) for key, values in changes.items() for value in values],
            schema,
        )
        table.upsert(
            version,
            changes_df,
            cleared=spark.createDataFrame([(key,) for key in changes], "key string"),
        )
        table.upsert(version, spark.createDataFrame([("replayed", 0)], schema))
        state |= changes
        history.append(
            [(key, value) for key, values in state.items() for value in values]
        )

    assert list(tmp_path.glob("table/*.snapshot"))
    for version, expected in enumerate(history):
        assert_same_rows(table.read(version), expected)
