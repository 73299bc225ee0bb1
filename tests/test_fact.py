"""Tests for validating schedules and building the fact table from them."""

from datetime import date

import pytest

from railstar.plans.fact import preview_refresh, build_scheduled_stops
from railstar.plans.validation import quarantine_schedules, rule_counts
from railstar.workspace import materialize
from tests.samples import bronze_schedules, day, schedule, stop, table
from tests.support import assert_rows, get_physical_plan, settings


@pytest.fixture
def dimensions(spark):
    """Two dates (Monday, Wednesday), two locations and one status, keyed as ``#<natural key>``."""
    dim_specs = [
        ("stored_dates", "date", [str(day(0)), str(day(2))]),
        ("stored_locations", "tiploc_code", ["A", "B"]),
        ("stored_statuses", "code", ["P"]),
    ]
    return [
        table(
            spark,
            name,
            [{key: value, "surrogate_key": f"#{value}"} for value in values],
        )
        for name, key, values in dim_specs
    ]


def test_fact_requires_match_in_all_dimensions_and_shuffles_once(spark, dimensions):
    route = [stop("A", None, "2350"), stop("UNKNOWN", "0005"), None, stop("B", "0020")]
    open_ended = schedule("T1", route, date.min, date.max)
    unmatched = [
        schedule("T2", route, train_status="X"),
        schedule("T3", route, day(1), day(1)),
    ]
    fact_df = build_scheduled_stops(
        materialize(bronze_schedules(spark, open_ended, *unmatched)), *dimensions
    )
    assert_rows(
        fact_df.select(
            "cif_train_uid", "schedule_date_key", "location_key", "train_status_key"
        ),
        [
            ("T1", f"#{day(offset)}", key, "#P")
            for offset in (0, 2)
            for key in ("#A", "#B")
        ],
    )
    plan = get_physical_plan(fact_df)
    assert plan.count(" Exchange ") == 1
    assert "signalling_id" not in plan.partition("ReadSchema")[2]


def test_preview_reports_partition_shrinkage_from_partial_feed(spark, dimensions):
    existing_df = table(
        spark, "stored_stops", [{"schedule_date": day(n)} for n in (0, 1)] * 50
    )
    schedules_df = bronze_schedules(spark, schedule("T1", [stop("A")], day(0), day(2)))
    assert_rows(
        preview_refresh(existing_df, schedules_df, *dimensions),
        [
            (day(0), "replaced", 50, 1),
            (day(1), "kept", 50, 50),
            (day(2), "added", 0, 1),
        ],
    )


def test_each_record_is_either_valid_or_quarantined(spark, dimensions, tmp_path):
    schedules_df = bronze_schedules(
        spark,
        schedule("T1", [stop("A", "0900"), None]),
        schedule("T1", None, cif_stp_indicator="C", train_status=None),
        schedule("", [stop("A", "2400")], day(1), day(0)),
        schedule("T2", [], "soon", schedule_days_runs="111", train_status="p"),
    )
    valid_df, quarantined_df = quarantine_schedules(
        schedules_df, dimensions[2], f"{tmp_path}/checked"
    )
    combined_df = valid_df.union(quarantined_df.drop("broken_rules")).orderBy(
        "record_id"
    )
    assert combined_df.collect() == schedules_df.collect()
    assert {row.record_id: row.broken_rules for row in quarantined_df.collect()} == {
        3: ["missing_uid", "reversed_range", "bad_time"],
        4: ["bad_start", "bad_mask", "unknown_status", "no_stops"],
    }


def test_rule_violations_are_counted_per_operator(spark, dimensions):
    records = (
        schedule("T1", []),
        schedule("T2", None),
        schedule(None, [], atoc_code="KB"),
    )
    counts_df = rule_counts(bronze_schedules(spark, *records), dimensions[2])
    assert_rows(
        counts_df,
        [("KA", "no_stops", 2), ("KB", "no_stops", 1), ("KB", "missing_uid", 1)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_location_keys_are_shuffled_only_if_they_cannot_be_broadcast(
    spark, dimensions, broadcast_limit
):
    route = [stop("A"), stop("UNKNOWN"), stop(None), stop("B"), stop("A")]
    schedules_df = materialize(bronze_schedules(spark, schedule("T1", route)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        fact_df = build_scheduled_stops(schedules_df, *dimensions)
        assert_rows(fact_df.select("location_key"), [("#A",), ("#B",), ("#A",)])
        shuffle_input = (
            get_physical_plan(fact_df)
            .partition("REPARTITION_BY_NUM")[2]
            .splitlines()[1]
        )
    assert ("location_key" in shuffle_input) == (broadcast_limit == "-1")
