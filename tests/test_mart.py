"""Tests for building, refreshing and incrementally loading the stop counts mart."""

import os
import shutil

import pytest

from railstar import files
from railstar.plans import mart
from railstar.plans.incremental import (
    INCREMENTAL_COUNTS_SCHEMA,
    FactSummary,
    IncrementalMart,
    summarized_mart_job,
)
from railstar.plans.jobs import Run
from railstar.schemas import DAILY_COUNTS_SCHEMA
from railstar.sources.inline import create_local_dataframe
from railstar.tables import partitioned
from tests.samples import day, table, write_file
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    get_physical_plan,
    stopping_at,
)


def make_stops_fact(spark, *rows):
    keys = {"schedule_date_key": "mon", "location_key": "a"}
    defaults = keys | {"schedule_date": day(0), "pass": "0900"}
    return table(spark, "stored_stops", [defaults | row for row in rows])


@pytest.fixture
def locations(spark):
    names = {"a": "Elm", "a2": "Elm", "b": "elm", "blank": "", "unnamed": None}
    return create_local_dataframe(
        spark, names.items(), "surrogate_key string, description string"
    )


def test_counts_timed_stops_by_valid_date_and_location_name(spark, locations):
    date_rows = [
        ("mon", "2025-03-03", None),
        ("again", "2025-03-03", None),
        ("bad", "2025-3-3", "x"),
    ]
    dates_df = create_local_dataframe(
        spark, date_rows, "surrogate_key string, date string, description string"
    )
    fact_df = make_stops_fact(
        spark,
        {},
        {},
        {"pass": None},
        {"pass": None, "public_arrival": ""},
        *({"schedule_date_key": key} for key in ("again", "bad", "orphan")),
        *({"location_key": key} for key in ("a2", "b", "blank", "unnamed", "orphan")),
    )
    counts_df = mart.stops_count(fact_df, dates_df, locations)
    assert counts_df.columns == [
        "schedule_date",
        "description",
        "location",
        "stops_count",
    ]
    assert_rows(
        counts_df,
        [(day(0), None, "Elm", 5), (day(0), None, "elm", 1), (day(0), None, "", 1)],
    )


def test_refresh_rewrites_changed_partitions_and_clears_removed_dates(spark, warehouse):
    counts_table = warehouse.dated_table("gold/counts", DAILY_COUNTS_SCHEMA)
    old_rows = [
        (day(0), "Elm", 1),
        (day(1), "Oak", 2),
        (day(1), "Elm", 1),
        (day(2), "Yew", 3),
    ]
    new_rows = [(day(0), "Elm", 1), (day(1), "Elm", 3)]
    counts_table.append(create_local_dataframe(spark, old_rows, DAILY_COUNTS_SCHEMA))
    unchanged_files = list_data_files(f"{counts_table.path}/schedule_date={day(0)}")

    rebuilt_df = create_local_dataframe(spark, new_rows, DAILY_COUNTS_SCHEMA)
    changes_df = mart.refresh_mart(counts_table, rebuilt_df)
    assert_rows(
        changes_df,
        [(day(1), "Oak", 2, 0), (day(1), "Elm", 1, 3), (day(2), "Yew", 3, 0)],
    )
    assert_rows(counts_table.rows(), new_rows)
    assert unchanged_files <= list_data_files(counts_table.path)
    assert mart.refresh_mart(counts_table, rebuilt_df).isEmpty()


def test_incremental_load_reads_only_new_dates_and_reruns_after_failure(
    spark, warehouse, locations
):
    fact_table = warehouse.fact
    counts_mart = IncrementalMart(
        warehouse.dated_table("gold/counts", INCREMENTAL_COUNTS_SCHEMA)
    )
    fact_table.append(make_stops_fact(spark, {}))
    assert counts_mart.extend(fact_table, locations) == [day(0)]

    # Add a corrupt file so that any read of the processed partition fails.
    write_file(
        f"{fact_table.path}/schedule_date={day(0)}/broken.parquet", "not Parquet"
    )
    fact_table.append(make_stops_fact(spark, {"schedule_date": day(1)}))
    with stopping_at(files, "touch"), pytest.raises(Stop):
        counts_mart.extend(fact_table, locations)
    assert counts_mart.progress() == (1, day(0))
    assert counts_mart.extend(fact_table, locations) == [day(1)]
    assert counts_mart.extend(fact_table, locations) == []
    assert counts_mart.progress() == (2, day(1))
    assert_rows(
        counts_mart.table.rows(), [(day(0), "Elm", 1, 1), (day(1), "Elm", 1, 2)]
    )


def test_summary_recomputes_only_changed_dates(spark, warehouse, locations):
    def make_stops(*offsets, **overrides):
        rows = ({"schedule_date": day(n), "schedule_date_key": str(n)} for n in offsets)
        return make_stops_fact(spark, *(row | overrides for row in rows))

    fact_table = warehouse.fact
    summary = FactSummary(warehouse.fact)
    fact_table.append(make_stops(0, 1, 2, 3))
    assert summary.update() == [day(0), day(1), day(2), day(3)]
    fact_table.replace_partitions(make_stops(1, 1, 4))
    fact_table.replace_partitions(make_stops(2, **{"pass": None}))
    fact_table.append(make_stops(3, 3))
    with stopping_at(files, "write_json"), pytest.raises(Stop):
        summary.update()
    assert summary.update() == [day(1), day(2), day(3), day(4)]
    assert summary.update() == []

    date_rows = [(str(n), str(day(n))) for n in range(5)]
    dates_df = create_local_dataframe(
        spark, date_rows, "surrogate_key string, date string"
    )
    counts_df = summary.stops_count(dates_df, locations.replace("Elm", "Ash"))
    assert_rows(
        counts_df,
        [(day(n), "Ash", count) for n, count in {0: 1, 1: 2, 3: 3, 4: 1}.items()],
    )


def test_summarized_mart_matches_full_rebuild_after_dates_are_deleted(
    spark, warehouse, locations
):
    def make_stops(*offsets):
        rows = ({"schedule_date": day(n), "schedule_date_key": str(n)} for n in offsets)
        return make_stops_fact(spark, *rows)

    date_rows = [(str(n), str(day(n))) for n in range(4)]
    dates_df = create_local_dataframe(
        spark, date_rows, "surrogate_key string, date string"
    )
    job = summarized_mart_job(warehouse)
    fact_table = warehouse.fact

    def refresh():
        # Simulate an object store, which has no directory modification times.
        for schedule_date in fact_table.days():
            os.utime(f"{fact_table.path}/schedule_date={schedule_date}", (0, 0))
        job.reading(dates=dates_df, locations=locations).run(Run.again(day(0)))

    fact_table.append(make_stops(0, 1, 2, 3))
    refresh()
    unchanged_files = list_data_files(f"{warehouse.mart.path}/schedule_date={day(0)}")
    fact_table.empty_days([day(1)])
    shutil.rmtree(f"{fact_table.path}/schedule_date={day(2)}")
    fact_table.replace_partitions(make_stops(3, 3))
    refresh()
    assert_rows(warehouse.mart.rows(), [(day(0), "Elm", 1), (day(3), "Elm", 2)])
    assert unchanged_files and unchanged_files < list_data_files(warehouse.mart.path)


@pytest.mark.parametrize("dates", [3, 230])
def test_summary_shuffles_counts_once(spark, warehouse, monkeypatch, dates):
    stops = [
        {"schedule_date": day(n), "location_key": key}
        for n in range(dates)
        for key in "aab"
    ]
    warehouse.fact.append(make_stops_fact(spark, *stops))
    summary = FactSummary(warehouse.fact)
    original_writer = partitioned.unsorted_writer
    plans = []
    monkeypatch.setattr(
        partitioned,
        "unsorted_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    assert summary.update() == [day(n) for n in range(dates)]
    assert plans and all(
        plan.count(" Exchange ") == plan.count("FileScan") for plan in plans
    )
    expected = [
        ("mon", key, day(n), "aab".count(key)) for n in range(dates) for key in "ab"
    ]
    assert_rows(summary.table.rows(), expected)
