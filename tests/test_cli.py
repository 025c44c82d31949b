"""Tests for the CLI, which derives its options from each query's parameters."""

from datetime import date

import pytest

from linkshed.cli import build_parser, main
from tests.support import small_town
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def test_cli_passes_typed_options_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        published_links=small_town.EXPECTED_SUMMARY,
        **small_town.TABLES,
    )
    main(
        [
            "reachable_split",
            data_dir,
            "--hub",
            "Hub",
            "--minutes",
            "45",
            "--modes",
            "Ferry",
            "--save",
            f"{tmp_path}/a",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/a"), [("Ferry", "Cedar", "C", 0, 40, True)]
    )
    main(
        [
            "active_services",
            data_dir,
            "--as-of",
            "2025-06-01",
            "--save",
            f"{tmp_path}/b.csv",
        ]
    )
    assert [
        row[:2] for row in spark.read.csv(f"{tmp_path}/b.csv", header=True).collect()
    ] == [("OLD", "2025-06-02")]


def test_parses_mappings_boolean_flags_and_today():
    parse = build_parser().parse_args
    assert parse(
        ["hub_view", "tables", "--mode-names", '{"1": "Metro"}']
    ).mode_names == {1: "Metro"}
    assert (
        parse(["boundary_ingest", "tables", "--aligned-datums"]).aligned_datums is True
    )
    assert (
        date.today()
        <= parse(["transit_summary", "tables", "--as-of", "today"]).as_of
        <= date.today()
    )


def test_as_of_defaults_to_today():
    assert (
        date.today()
        <= build_parser().parse_args(["transit_summary", "tables"]).as_of
        <= date.today()
    )


def test_help_includes_command_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "The main job" in capsys.readouterr().out
