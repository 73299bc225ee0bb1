"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from railstar.cli import main
from railstar.plans.restore import STORED_DIMENSIONS
from railstar.plans.warehouse import FACT_TABLE, MART_TABLE, Warehouse
from railstar.queries.runs_sql import DAILY_RUN_CATCH_UP
from railstar.reports import REPORTS
from railstar.sources.landing import LandingZone
from tests.samples import (
    ONE_DAY_COUNTS,
    day,
    land_day,
    land_feed,
    schedule,
    schedule_line,
    stop,
)
from tests.support import assert_matches_sql, assert_rows, collect_row_counts


def call(warehouse, *args):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database.name,
    ]
    assert main([*warehouse_args, *args]) == 0


def counts(warehouse):
    return warehouse.mart.rows().select("schedule_date", "location", "stops_count")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), "command_line"
    )
    zone = LandingZone(spark, str(tmp_path_factory.mktemp("landing")))
    land_day(zone, day(0))
    call(
        warehouse,
        "run",
        "--landing",
        zone.root,
        "--latest-extraction-only",
        "2025-03-03",
    )
    return warehouse


def test_default_command_rebuilds_only_the_mart(loaded, capsys):
    call(loaded)
    assert capsys.readouterr().out == f"{MART_TABLE}: loaded\n"
    assert_rows(counts(loaded), ONE_DAY_COUNTS)


def test_sql_command_resolves_tables_not_yet_in_catalog(loaded, capsys):
    unregistered = Warehouse(loaded.spark, loaded.root, "another_session")
    call(
        unregistered, "sql", "SELECT max(description) FROM another_session.dim_location"
    )
    assert "Birch" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_report_command_writes_all_rows(loaded, tmp_path, name):
    call(loaded, "report", name, "--output", str(tmp_path / name))
    output_df = loaded.spark.read.parquet(str(tmp_path / name))
    assert collect_row_counts(output_df) == collect_row_counts(
        REPORTS[name].run(loaded)
    )


def test_land_restore_and_catch_up_match_reference_sql(
    warehouse, zone, awkward_exports
):
    call(warehouse, "land", awkward_exports, "--landing", zone.root)
    call(warehouse, "restore", awkward_exports, "stored_stops", *STORED_DIMENSIONS)
    call(warehouse, "catch-up", "--landing", zone.root, "2025-03-03", "2025-03-06")
    assert_matches_sql(counts(warehouse), DAILY_RUN_CATCH_UP, awkward_exports)


def test_dedup_fact_and_refresh_mart_repair_duplicate_download(warehouse, zone, capsys):
    land_day(zone, day(0))
    first_download = Path(zone.feed_folder(day(0)), "00")
    shutil.copytree(first_download, first_download.with_name("12"))
    call(warehouse, "run", "--landing", zone.root, "2025-03-03")
    assert_rows(counts(warehouse), [(dt, name, 2) for dt, name, _ in ONE_DAY_COUNTS])
    call(warehouse, "dedup-fact")
    call(warehouse, "refresh-mart")
    assert capsys.readouterr().out.endswith("2 dates rewritten\n4 counts changed\n")
    assert_rows(counts(warehouse), ONE_DAY_COUNTS)


def test_check_feed_fails_on_missing_or_incomplete_files(warehouse, zone):
    check_args = ("check-feed", "--landing", zone.root, "2025-03-03")
    header = '{"JsonTimetableV1": {}}'
    with pytest.raises(SystemExit, match="missing or incomplete"):
        call(warehouse, *check_args)
    land_feed(zone, day(0), header, '{"EOF": true}')
    call(warehouse, *check_args)
    land_feed(zone, day(0), header, at="09/00")
    with pytest.raises(SystemExit, match="missing or incomplete"):
        call(warehouse, *check_args)


def test_batch_run_completes_incrementally_streamed_day(
    warehouse, zone, tmp_path, capsys
):
    land_day(zone, day(0))
    call(warehouse, "stream", "--landing", zone.root)
    cancellation = schedule_line(
        schedule("T1", None, day(1), day(1), cif_stp_indicator="C")
    )
    land_feed(
        zone, day(0), schedule_line(schedule("T1", [stop("A", "0700")])), at="09/00"
    )
    land_feed(zone, day(0), cancellation, at="10/00")
    call(warehouse, "stream", "--landing", zone.root)
    call(warehouse, "run", "--landing", zone.root, "2025-03-03")
    call(warehouse, "status")
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in output for row in ("|schedule|3|", "|location|2|", f"|{FACT_TABLE}|5|")
    )

    call(warehouse, "report", "effective-stops", "--output", str(tmp_path / "report"))
    assert_rows(
        warehouse.spark.read.parquet(str(tmp_path / "report")),
        [
            (day(0), "A", 2, 1),
            (day(0), "B", 1, 0),
            (day(1), "A", 1, 0),
            (day(1), "B", 1, 0),
        ],
    )


def test_tidy_bronze_compacts_late_files_without_triggering_reload(
    warehouse, zone, capsys
):
    for load_date, time in [(day(0), "00/04"), (day(5), "00/04"), (day(5), "09/00")]:
        land_feed(zone, load_date, schedule_line(schedule(time, [])), at=time)
        call(
            warehouse,
            "run",
            "--landing",
            zone.root,
            "--table",
            "schedule",
            str(load_date),
        )
    call(warehouse, "tidy-bronze", "--keep-days", "3")
    assert "schedule: 1 dates expired, 1 compacted" in capsys.readouterr().out
    call(warehouse, "stream", "--landing", zone.root)
    assert_rows(
        warehouse.schedule.rows().select("cif_train_uid"), [("00/04",), ("09/00",)]
    )
    assert len(warehouse.schedule.rows().inputFiles()) == 1
