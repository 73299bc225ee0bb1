"""Tests for dimension joins, including skewed data where one key has a third of all rows."""

import re

import pytest
from pyspark.sql import functions as F

from railstar.analytics.audits import rejected_stops
from railstar.operators.nested import explode_children
from railstar.operators.sizing import ensure_parallelism, repartition_by_date
from railstar.operators.star import (
    select_dimension_attributes,
    find_orphan_keys,
    resolve_key,
    star_count,
)
from railstar.schemas import LOAD_DATE, STOP_LIST
from railstar.sources.inline import create_local_dataframe
from railstar.tables.writing import MAX_OPEN_FILES
from railstar.workspace import materialize
from tests.samples import bronze_schedules, day, schedule, stop
from tests.support import assert_rows, get_physical_plan, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def members(spark):
    rows = [("A", "Elm", "a"), ("B", "Elm", "b"), ("", None, "e"), (None, "Oak", "n")]
    return create_local_dataframe(
        spark, rows, "code string, name string, surrogate_key string"
    )


@pytest.fixture(params=["BroadcastHashJoin", "SortMergeJoin"])
def strategy(spark, request):
    """Yield the expected join strategy, disabling broadcasts for the sort-merge case."""
    with settings(spark, NO_BROADCASTS if request.param == "SortMergeJoin" else {}):
        yield request.param


def test_resolve_key_requires_exact_match(spark, members, strategy):
    df = create_local_dataframe(
        spark, [["A"], ["A"], ["a"], ["A "], [""], [None]], "place string"
    )
    resolved_df = resolve_key(df, members, on="place", natural_key="code", key_as="key")
    assert_rows(resolved_df, [("A", "a"), ("A", "a"), ("", "e")])
    assert strategy in get_physical_plan(resolved_df)


def test_star_count_groups_by_dimension_attributes(spark, members, strategy):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, "e"), (2, "orphan")]
    fact_df = create_local_dataframe(spark, rows, "day int, key string")
    counts_df = star_count(
        fact_df,
        [select_dimension_attributes(members, "key", "name")],
        by=["day"],
        count_as="n",
    )
    assert_rows(counts_df, [(1, "Elm", 3), (2, "Elm", 1), (2, None, 1)])
    join_input_plan = get_physical_plan(counts_df).partition(strategy)[2]
    assert ("partial_count" in join_input_plan) == (strategy == "SortMergeJoin")
    assert_rows(
        find_orphan_keys(fact_df, {"key": members}, F.count("*")),
        [("key", "orphan", 1)],
    )


def test_sort_merge_join_splits_skewed_partition(spark):
    stops_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) code", "hash(id)"
    )
    dimension_df = spark.range(1000).selectExpr("id AS code", "-id AS surrogate_key")
    with settings(spark, NO_BROADCASTS | LOW_SKEW_THRESHOLDS):
        resolved_df = resolve_key(stops_df, dimension_df, on="code", key_as="key")
        assert len(resolved_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(resolved_df)


def test_rejected_stops_audit_splits_skewed_partition(spark):
    codes_expr = (
        "transform(sequence(0, 8), n -> string(if(n % 3 = 0, 0, (id * 9 + n) % 1000)))"
    )
    route_expr = f"named_struct('schedule_location', transform({codes_expr}, c -> struct(c AS tiploc_code)))"
    records_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "hash(id) AS record_id", f"{route_expr} AS route"
    )
    header_columns = {
        name: F.lit(v) for name, v in schedule("T", None).items() if isinstance(v, str)
    }
    schedules_df = records_df.withColumns(header_columns | {LOAD_DATE: F.lit(day(0))})
    dates_df = create_local_dataframe(spark, [[str(day(0))]], "date string")
    statuses_df = create_local_dataframe(spark, [["P"]], "code string")
    locations_df = spark.range(999).selectExpr("string(id) AS tiploc_code")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100"} | LOW_SKEW_THRESHOLDS
    ):
        materialized_df = materialize(
            schedules_df.withColumnRenamed("route", "schedule_segment")
        )
        rejected_df = rejected_stops(
            materialized_df, dates_df, locations_df, statuses_df
        )
        assert rejected_df.collect() == [(day(0), "location", "999", 120, 120)]
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[tiploc_code.*LeftAnti",
        get_physical_plan(rejected_df),
    )


def test_repartition_splits_skewed_date_and_colocates_low_volume_dates(spark):
    day_expr = "date_add(DATE '2025-03-03', int(if(id % 3 = 0, 7, id % 20))) AS day"
    df = spark.range(400_000).selectExpr("id", day_expr)
    repartitioned_df = repartition_by_date(df, df.groupBy("day").count(), salt="id")
    counts_pdf = (
        repartitioned_df.groupBy(F.spark_partition_id().alias("task"), "day")
        .count()
        .toPandas()
    )
    rows_per_task = counts_pdf.groupby("task")["count"].sum()
    assert rows_per_task.sum() == 400_000
    assert len(rows_per_task) == min(spark.sparkContext.defaultParallelism, 16)
    assert rows_per_task.max() < 1.05 * rows_per_task.mean()
    assert len(counts_pdf) < 20 + len(rows_per_task)


def test_repartition_keeps_weeks_per_task_within_open_file_limit(spark):
    week_expr = "date_add(DATE '2025-03-03', int(if(id < 150, id * 7, 0))) AS week"
    df = spark.range(60_000).selectExpr("id", week_expr)
    repartitioned_df = repartition_by_date(df, df.groupBy("week").count(), salt="id")
    counts_pdf = (
        repartitioned_df.groupBy(F.spark_partition_id().alias("task"), "week")
        .count()
        .toPandas()
    )
    assert counts_pdf["count"].sum() == 60_000
    assert counts_pdf.groupby("task").size().max() * 7 < MAX_OPEN_FILES


@pytest.mark.parametrize(
    ("rows", "dealt_out"), [(10, False), (10**6, True), (10**12, False)]
)
def test_ensure_parallelism_repartitions_only_medium_inputs(spark, rows, dealt_out):
    assert (
        "Exchange" in get_physical_plan(ensure_parallelism(spark.range(rows), "id"))
    ) == dealt_out


def test_explode_children_preserves_order_and_prunes_unused_fields(spark):
    routes = [[stop("A"), None, stop("A", "0610")], [], None]
    schedules_df = materialize(
        bronze_schedules(spark, *(schedule("T", route) for route in routes))
    )
    fields = ["tiploc_code", "public_arrival"]
    stops_df = explode_children(
        schedules_df, STOP_LIST, fields, ["record_id"], position_as="number"
    )
    assert_rows(stops_df, [(1, 1, "A", None), (1, 2, None, None), (1, 3, "A", "0610")])
    read_schema = get_physical_plan(stops_df).partition("ReadSchema")[2]
    assert (
        "public_arrival" in read_schema
        and "platform" not in read_schema
        and "atoc_code" not in read_schema
    )
