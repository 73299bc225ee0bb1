"""End-to-end tests for the daily load from landing zone to mart, including failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railstar.plans.bronze import FeedTable, feed_job
from railstar.plans.daily import DailyLoad
from railstar.plans.dimensions import Dimension, build_dimension_job
from railstar.plans.jobs import Job, Outcome, Run, RunLog, run_jobs
from railstar.plans.warehouse import FACT_TABLE, MART_TABLE, Warehouse
from railstar.schemas import LOAD_DATE, LOAD_DATE_SCHEMA
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import LandingZone
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from tests.samples import (
    ONE_DAY_COUNTS,
    day,
    land_day,
    land_feed,
    land_uploads,
    location_line,
    schedule,
    schedule_line,
    stop,
    write_file,
)
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    collect_row_counts,
    stopping_at,
)

ONE_DAY_SIZES = {
    "schedule": 1,
    "location": 2,
    "date": 3,
    "train_status": 1,
    "dim_location": 2,
    "dim_date": 3,
    "dim_train_status": 1,
    FACT_TABLE: 4,
    MART_TABLE: 4,
}


@pytest.fixture
def load(warehouse, zone):
    land_day(zone, day(0))
    return DailyLoad(warehouse, zone)


def counts(warehouse):
    return warehouse.mart.rows().select("schedule_date", "location", "stops_count")


def get_tables_with_outcome(outcome, outcomes):
    return {table for table, actual in outcomes.items() if actual is outcome}


def test_run_loads_each_table_once_and_is_idempotent(load, monkeypatch):
    warehouse = load.warehouse
    started = []
    original_run = Job.run
    monkeypatch.setattr(
        Job, "run", lambda job, run: started.append(job.name) or original_run(job, run)
    )
    assert get_tables_with_outcome(Outcome.LOADED, load.run(day(0))) == set(
        ONE_DAY_SIZES
    )
    files_before = list_data_files(warehouse.root)
    assert get_tables_with_outcome(Outcome.FINISHED_BEFORE, load.run(day(0))) == set(
        ONE_DAY_SIZES
    )

    assert sorted(started) == sorted(ONE_DAY_SIZES)
    assert list_data_files(warehouse.root) == files_before
    assert_rows(warehouse.row_counts(), ONE_DAY_SIZES.items())
    assert_rows(counts(warehouse), ONE_DAY_COUNTS)
    for table in (*warehouse.dimensions, warehouse.fact, warehouse.mart):
        catalog_df = warehouse.spark.table(warehouse.database.table_name(table.name))
        assert collect_row_counts(
            catalog_df, *table.rows().columns
        ) == collect_row_counts(table.rows())
    assert all(
        collect_row_counts(dim.copy.read()) == collect_row_counts(dim.rows())
        for dim in warehouse.dimensions
    )


def test_forced_reload_appends_to_bronze_and_leaves_star_schema_unchanged(load):
    warehouse = load.warehouse
    star_tables = (*warehouse.dimensions, warehouse.fact, warehouse.mart)
    load.run(day(0))
    rows_before = [collect_row_counts(table.rows()) for table in star_tables]
    assert get_tables_with_outcome(Outcome.LOADED, load.run(day(0), again=True)) == set(
        ONE_DAY_SIZES
    )
    assert [collect_row_counts(table.rows()) for table in star_tables] == rows_before
    doubled_counts = {"location": 4, "date": 6, "train_status": 2}
    assert_rows(warehouse.row_counts(), (ONE_DAY_SIZES | doubled_counts).items())


def test_loads_only_requested_tables_and_upstream_dependencies(load):
    assert load.run(day(0), ["dim_date"], upstream=False) == {
        "dim_date": Outcome.SKIPPED
    }
    assert load.run(day(0), ["dim_date"]) == {
        "date": Outcome.LOADED,
        "dim_date": Outcome.LOADED,
    }
    with pytest.raises(ValueError, match="unknown tables"):
        load.run(day(0), ["dim_train"])


@pytest.mark.parametrize(
    ("owner", "step", "call", "after"),
    [
        (PartitionedTable, "append_once", 1, True),
        (FeedTable, "load", 1, True),
        (SnapshotTable, "publish", 1, True),
        (PartitionedTable, "replace_partitions", 1, False),
        (RunLog, "record", 7, False),
    ],
    ids=[
        "after an upload",
        "after the feed",
        "before a copy",
        "before the fact",
        "before a note",
    ],
)
def test_interrupted_run_resumes_without_duplicates_or_new_keys(
    load, owner, step, call, after
):
    warehouse = load.warehouse
    with stopping_at(owner, step, call, after=after), pytest.raises(Stop):
        load.run(day(0))
    assert warehouse.mart.read() is None
    published = [
        (dim, collect_row_counts(dim.rows()))
        for dim in warehouse.dimensions
        if dim.read()
    ]

    reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.database.name)
    assert get_tables_with_outcome(
        Outcome.FINISHED_BEFORE, DailyLoad(reopened, load.zone).run(day(0))
    )
    assert_rows(warehouse.row_counts(), ONE_DAY_SIZES.items())
    assert published
    for dim, rows_before in published:
        assert (
            collect_row_counts(dim.rows())
            == collect_row_counts(dim.copy.read())
            == rows_before
        )


def test_missing_upload_skips_downstream_tables_until_it_arrives(
    warehouse, zone, caplog
):
    land_day(zone, day(0), statuses=False)
    load = DailyLoad(warehouse, zone)
    blocked_tables = {"train_status", "dim_train_status", FACT_TABLE, MART_TABLE}
    assert get_tables_with_outcome(Outcome.SKIPPED, load.run(day(0))) == blocked_tables
    assert all(
        f"skipping {table} for 2025-03-03" in caplog.text for table in blocked_tables
    )
    land_uploads(zone, day(0))
    assert get_tables_with_outcome(Outcome.LOADED, load.run(day(0))) == blocked_tables
    assert_rows(counts(warehouse), ONE_DAY_COUNTS)


def test_late_upload_reloads_downstream_tables(load):
    freight = schedule("T2", [stop("A", "0900")], day(2), day(2), train_status="F")
    land_feed(load.zone, day(1), schedule_line(freight))
    load.catch_up(day(0), day(1))
    assert_rows(counts(load.warehouse), ONE_DAY_COUNTS)
    write_file(load.zone.upload_path("train_status.csv", day(1)), "code", "F")
    reloaded = get_tables_with_outcome(Outcome.LOADED, load.run(day(1)))
    assert reloaded == {"train_status", "dim_train_status", FACT_TABLE, MART_TABLE}
    assert_rows(counts(load.warehouse), [*ONE_DAY_COUNTS, (day(2), "Alder", 1)])


def test_backfill_does_not_overwrite_newer_data(warehouse, zone):
    land_day(zone, day(1))
    load = DailyLoad(warehouse, zone)
    load.catch_up(day(0), day(1))
    outdated = schedule("T0", [stop("A", "0500"), stop("A", "0510")])
    land_feed(zone, day(0), location_line("A", "Old Alder"), schedule_line(outdated))
    outcomes = load.catch_up(day(0), day(1))
    assert get_tables_with_outcome(Outcome.LOADED, outcomes[day(1)]) == {
        "dim_location",
        FACT_TABLE,
        MART_TABLE,
    }
    assert_rows(counts(warehouse), ONE_DAY_COUNTS)


def test_unreadable_file_fails_the_run(load):
    # Synthetic corrupt file: it has a .gz extension but is not gzip-compressed.
    Path(load.zone.feed_folder(day(0)), "00/04/rail_data.gz").write_bytes(
        b"no gzip at all"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        load.run(day(0), ["schedule"])


@pytest.mark.parametrize("summarize_fact", [False, True])
def test_later_load_overwrites_its_partitions_and_propagates_renames(
    warehouse, zone, summarize_fact
):
    land_day(zone, day(0))
    load = DailyLoad(warehouse, zone, summarize_fact=summarize_fact)
    load.run(day(0))
    open_ended = schedule("T1", [stop("A", None, "0600")], day(1), date.max)
    land_feed(load.zone, day(2), location_line("A", "Ash"), schedule_line(open_ended))
    outcomes = load.catch_up(day(0), day(2))
    assert not get_tables_with_outcome(Outcome.LOADED, outcomes[day(1)])
    assert_rows(
        counts(warehouse),
        [(day(0), "Birch", 1), *((day(n), "Ash", 1) for n in range(3))],
    )
    assert_rows(warehouse.dim_location.rows().select(LOAD_DATE), [(day(2),)] * 2)
    assert_rows(warehouse.dim_date.rows().select(LOAD_DATE), [(day(0),)] * 3)


def test_dimension_keeps_latest_record_by_load_then_path_then_line(load):
    def get_description():
        return (
            load.warehouse.dim_location.rows()
            .filter("tiploc_code = 'A'")
            .first()
            .description
        )

    updates = [location_line("A", "Zelkova"), location_line("A", "Acacia")]
    land_feed(load.zone, day(0), *updates, at="18/00")
    load.run(day(0), ["dim_location"])
    assert get_description() == "Acacia"
    land_feed(load.zone, day(0), location_line("A", "Aspen"), at="18/00")
    load.run(day(0), ["dim_location"], again=True)
    assert get_description() == "Aspen"
    assert load.warehouse.location.rows().count() == 4 + 3


def test_inferred_member_keeps_surrogate_key_when_updated(spark, warehouse):
    def load_locations(load_date, locations, referenced_codes):
        records_df = create_local_dataframe(
            spark, locations, "tiploc_code string, description string"
        )
        codes_df = create_local_dataframe(
            spark, [[code] for code in referenced_codes], "tiploc_code string"
        )
        batch_df = records_df.withColumn(LOAD_DATE, F.lit(load_date))
        warehouse.dim_location.load(Run.of(load_date), batch_df, referenced=codes_df)
        return {row.tiploc_code: row for row in warehouse.dim_location.rows().collect()}

    first = load_locations(day(0), [("A", "Alder")], ["A", "B", "B", None])
    second = load_locations(day(1), [("B", "Birch")], ["A", "B"])
    assert {code: row.description for code, row in first.items()} == {
        "A": "Alder",
        "B": None,
    }
    assert {code: row.description for code, row in second.items()} == {
        "A": "Alder",
        "B": "Birch",
    }
    assert first["B"].surrogate_key == second["B"].surrogate_key


def test_undeclared_columns_propagate_to_dimensions_and_mart(
    spark, warehouse, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "flat"), dated_uploads=False)
    land_day(zone, day(0))
    land_feed(zone, day(0), location_line("B", "Birch", region="West"), at="01/00")
    write_file(zone.upload_path("dates.csv", day(0)), "Term No.,date", f"2,{day(0)}")
    DailyLoad(warehouse, zone).run(day(0))
    assert_rows(warehouse.dim_location.rows().select("region"), [(None,), ("West",)])
    mart_df = spark.table(warehouse.database.table_name(MART_TABLE))
    assert set(mart_df.columns) == {
        "schedule_date",
        "Term No.",
        "location",
        "stops_count",
    }
    assert_rows(
        mart_df.select("`Term No.`", "location"), [("2", "Alder"), ("2", "Birch")]
    )


def test_custom_jobs_load_record_type_without_declared_schema(spark, warehouse, zone):
    land_feed(zone, day(0), '{"OperatorV1": {"Code": "KA", "name": "Kestrel"}}')
    land_feed(zone, day(1), location_line("A", "Alder"))
    bronze = PartitionedTable(
        spark, f"{warehouse.root}/bronze/operator", LOAD_DATE_SCHEMA, [LOAD_DATE]
    )
    dim_table = SnapshotTable(
        spark, f"{warehouse.root}/silver/dim_operator", warehouse.database
    )
    bronze_job = feed_job(bronze, zone, "OperatorV1", replace=False)
    dim_job = build_dimension_job(Dimension(dim_table, ["code"]), bronze, bronze_job)
    for load_date, outcome in [(day(0), Outcome.LOADED), (day(1), Outcome.SKIPPED)]:
        outcomes = run_jobs([dim_job], Run.of(load_date), warehouse.run_log)
        assert outcomes == {"operator": outcome, "dim_operator": outcome}
    assert_rows(dim_table.read().select("code", "name"), [("KA", "Kestrel")])
