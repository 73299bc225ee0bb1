"""Tests for late, duplicate and corrupt feed files and schema drift. Corrupt files are synthetic."""

from pathlib import Path

import pytest

from railstar.analytics.audits import audit_files, profile_field_usage
from railstar.plans.bronze import FeedTable
from railstar.plans.daily import DailyLoad
from railstar.plans.jobs import Outcome
from railstar.plans.warehouse import FACT_TABLE, MART_TABLE
from railstar.schemas import LOCATION_TYPE
from railstar.sources import feed
from railstar.sources.inline import create_local_dataframe
from railstar.streaming.feed import feed_to_bronze
from tests.samples import (
    ONE_DAY_COUNTS,
    day,
    land_day,
    land_feed,
    location_line,
    schedule,
    schedule_line,
    stop,
    write_file,
)
from tests.support import assert_rows, list_data_files, collect_row_counts

HEADER = '{"JsonTimetableV1": {"timestamp": 1}}'
END = '{"EOF": true}'
LATE_TRAIN = schedule("T2", [stop("C", "0900")])
LATE_LINES = (location_line("C", "Cedar", lifts=2), schedule_line(LATE_TRAIN))
BRONZE_TABLES = ["schedule", "location"]


def loaded(outcomes):
    return {table for table, outcome in outcomes.items() if outcome is Outcome.LOADED}


def land_truncated_file(zone, landing_time):
    path = Path(zone.feed_folder(day(0)), landing_time, "rail_data.gz")
    write_file(path, HEADER, *LATE_LINES, END)
    path.write_bytes(path.read_bytes()[:-6])


@pytest.mark.parametrize("streamed_first", [False, True])
def test_late_file_is_loaded_once_and_refreshes_star_schema(
    warehouse, zone, streamed_first
):
    land_day(zone, day(0))
    load = DailyLoad(warehouse, zone)
    load.run(day(0))
    keys_before = collect_row_counts(
        warehouse.dim_location.rows(), "tiploc_code", "surrogate_key"
    )

    land_feed(zone, day(0), *LATE_LINES, at="09/00/_east")
    if streamed_first:
        feed_to_bronze(zone, warehouse).awaitTermination()
        assert warehouse.schedule.rows().count() == 2
    assert loaded(load.run(day(0))) == {
        *BRONZE_TABLES,
        "dim_location",
        FACT_TABLE,
        MART_TABLE,
    }
    files_before = list_data_files(warehouse.root)
    feed_to_bronze(zone, warehouse).awaitTermination()
    assert (
        not loaded(load.run(day(0))) and list_data_files(warehouse.root) == files_before
    )

    assert_rows(warehouse.schedule.rows().select("cif_train_uid"), [("T1",), ("T2",)])
    expected_locations = [("A", None), ("B", None), ("C", 2)]
    for table in (warehouse.location, warehouse.dim_location):
        assert_rows(table.rows().select("tiploc_code", "lifts"), expected_locations)
    assert keys_before < collect_row_counts(
        warehouse.dim_location.rows(), "tiploc_code", "surrogate_key"
    )
    counts_df = warehouse.mart.rows().select("schedule_date", "location", "stops_count")
    assert_rows(counts_df, [*ONE_DAY_COUNTS, (day(0), "Cedar", 1)])


def test_reads_each_file_once_and_loads_only_tables_with_new_rows(
    warehouse, zone, monkeypatch
):
    read_paths, original_read = [], feed.read_files
    monkeypatch.setattr(
        feed,
        "read_files",
        lambda *args: read_paths.extend(args[1]) or original_read(*args),
    )
    land_day(zone, day(0))
    load = DailyLoad(warehouse, zone)
    assert loaded(load.run(day(0), BRONZE_TABLES)) == set(BRONZE_TABLES)
    land_feed(zone, day(0), LATE_LINES[1], at="09/00")
    assert loaded(load.run(day(0), BRONZE_TABLES)) == {"schedule"}
    assert not loaded(load.run(day(0), BRONZE_TABLES))
    assert read_paths == zone.feed_files(day(0))


def test_truncated_download_is_skipped_until_complete(warehouse, zone, caplog):
    land_day(zone, day(0))
    land_truncated_file(zone, "09/00")
    with pytest.raises(feed.JOB_FAILURES, match="FAILED_READ_FILE"):
        DailyLoad(warehouse, zone).run(day(0), BRONZE_TABLES)
    load = DailyLoad(warehouse, zone, latest_extraction_only=True)
    assert (
        loaded(load.run(day(0), BRONZE_TABLES)) == set(BRONZE_TABLES)
        and "cut short" in caplog.text
    )
    assert not loaded(load.run(day(0), BRONZE_TABLES))
    assert_rows(warehouse.schedule.rows().select("cif_train_uid"), [("T1",)])

    land_feed(zone, day(0), *LATE_LINES, END, at="09/00")
    load.run(day(0), BRONZE_TABLES)
    assert_rows(warehouse.schedule.rows().select("cif_train_uid"), [("T2",)])
    assert_rows(
        warehouse.location.rows().select("tiploc_code"), [("A",), ("B",), ("C",)]
    )


def test_read_errors_other_than_truncation_fail_the_run(warehouse, zone):
    land_day(zone, day(0))
    land_feed(zone, day(0), END, at="09/00")
    Path(zone.feed_folder(day(0)), "09/00/rail_data.gz").write_bytes(b"no gzip at all")
    with pytest.raises(feed.JOB_FAILURES, match="FAILED_READ_FILE"):
        DailyLoad(warehouse, zone, latest_extraction_only=True).run(
            day(0), ["schedule"]
        )
    assert warehouse.schedule.read() is None


def test_concurrent_writer_with_stale_ledger_cannot_commit(warehouse, zone):
    land_day(zone, day(0))
    land_feed(zone, day(0), *LATE_LINES, at="09/00")
    target = FeedTable(warehouse.location, LOCATION_TYPE)
    paths = zone.feed_files(day(0))
    with feed.unpack(zone, paths[:1]) as first_batch, feed.unpack(
        zone, paths
    ) as second_batch:
        target.load(first_batch, day(0), [])
        with pytest.raises(RuntimeError, match="another process"):
            target.load(second_batch, day(0), [])
    assert warehouse.location.rows().count() == 2


def test_schema_evolution_handles_arbitrary_field_names_and_type_changes(
    warehouse, zone
):
    field_names = [
        "a.b",
        "",
        "x y",
        "Description",
        "surrogate_key",
        "_metadata",
        "_merge",
        "old",
    ]
    train = schedule(
        "T2", [stop("A", "0100")], schedule_date="x", tiploc_code="Z", platform=3
    )
    land_day(zone, day(0))
    initial_location = location_line("A", "Alder", **dict.fromkeys(field_names, 1))
    land_feed(zone, day(0), initial_location, schedule_line(train), at="09/00")
    land_feed(
        zone, day(1), location_line("B", "Birch", **dict.fromkeys(field_names, "two"))
    )
    DailyLoad(warehouse, zone).catch_up(day(0), day(1))

    columns = [
        "`a.b`",
        "feed",
        "x y",
        "Description_2",
        "surrogate_key_2",
        "feed_metadata",
    ]
    locations_df = warehouse.spark.table(warehouse.database.table_name("dim_location"))
    actual_df = locations_df.select("description", *columns, "feed_merge", "old")
    assert_rows(actual_df, [("Alder", *["1"] * 8), ("Birch", *["two"] * 8)])
    assert warehouse.fact.rows().count() == 5


def test_audit_returns_one_row_per_file(zone):
    folder = Path(zone.feed_folder(day(0)), "00/04")
    write_file(folder / "rail_data.gz", HEADER, *LATE_LINES, "", "{cut", END)
    for name in ("_old_rail_data.gz", "rail_data.gz._COPYING_", "rail_data.bz2"):
        (folder / name).write_bytes((folder / "rail_data.gz").read_bytes())
    (folder / "empty.gz").touch()
    expected = [(file.name, 6, 1, 1, 1, True) for file in folder.glob("*rail_data*")]
    expected.append(("empty.gz", 0, 0, 0, 0, False))

    def run_audit():
        rows = audit_files(zone, zone.feed_files(any_name=True)).collect()
        return sorted((Path(row.path).name, *row[1:]) for row in rows)

    assert run_audit() == sorted(expected)
    land_truncated_file(zone, "09/00")
    assert run_audit() == sorted([*expected, ("rail_data.gz", 4, 1, 1, 0, False)])


def test_field_usage_counts_all_fields_despite_duplicate_json_key(spark):
    line = '{"TiplocV1": {"a": "1", "a": "2", "b": null, "c": "3"}, "Text": "{\\"d\\": 1}"}'
    usage_df = profile_field_usage(
        create_local_dataframe(spark, [(day(0), line)], "landing_day date, line string")
    )
    counts_df = usage_df.select("field_name", "present", "non_null")
    assert_rows(counts_df, [("a", 1, 1), ("b", 1, 0), ("c", 1, 1)])
