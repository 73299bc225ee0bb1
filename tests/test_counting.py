"""Tests for count aggregations on a fact table that exceeds the per-task size limit."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railstar.operators import sizing
from railstar.operators.counting import partial_counts
from railstar.operators.star import star_count
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import materialize
from tests.samples import day
from tests.support import assert_rows, get_physical_plan, collect_row_counts, settings

LOCATION_KEYS = [
    str(uuid.uuid5(uuid.NAMESPACE_OID, str(number))) for number in range(300)
]
LOCATION_NAMES = {
    key: f"name {n // 2}" if n % 7 else None for n, key in enumerate(LOCATION_KEYS)
}
STATUSES = {"p": "passenger", "q": "passenger", "f": None}
STOPS = [
    (day(n % 11) if n % 13 else None, [*STATUSES, "orphan", None][n % 5], location_key)
    for location_key in (*LOCATION_KEYS, *LOCATION_KEYS[:1] * 100, "orphan", None)
    for n in range(40)
]
EXPECTED_COUNTS = Counter(
    (dt, STATUSES[status], LOCATION_NAMES[location_key])
    for dt, status, location_key in STOPS
    if status in STATUSES and location_key in LOCATION_NAMES
)
BROADCAST_STATUSES_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "2k"}


@pytest.fixture
def fact(spark, monkeypatch):
    """Materialize the stops and set the per-task size limit to 1/20 of the table size."""
    fact_df = materialize(
        create_local_dataframe(spark, STOPS, "day date, status string, place string")
    )
    monkeypatch.setattr(
        sizing, "MOST_BYTES_PER_TASK", sizing.estimated_bytes(fact_df) // 20 + 1
    )
    return fact_df


@pytest.fixture
def dimensions(spark):
    return [
        create_local_dataframe(spark, STATUSES.items(), "status string, kind string"),
        create_local_dataframe(
            spark, LOCATION_NAMES.items(), "place string, name string"
        ),
    ]


@pytest.mark.parametrize("held_bytes", [1, 20_000, 1 << 30])
def test_partial_counts_sum_to_totals_for_any_buffer_size(spark, fact, held_bytes):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        partial_rows = partial_counts(
            fact.coalesce(1), "n", held_bytes=held_bytes
        ).collect()
    totals = Counter()
    for *key, count in partial_rows:
        totals[tuple(key)] += count
    assert totals == Counter(STOPS)
    assert (len(partial_rows) == len(totals)) == (held_bytes == 1 << 30)


def test_partial_counts_handle_empty_and_all_null_input(fact):
    assert_rows(partial_counts(fact.filter("place = 'nowhere'"), "n"), [])
    nulls_df = fact.filter("place IS NULL").select("place").coalesce(1)
    assert_rows(partial_counts(nulls_df, "n"), [(None, 40)])


def test_large_dimension_join_keys_are_shuffled_once(spark, fact, dimensions):
    with settings(spark, BROADCAST_STATUSES_ONLY):
        counts_df = star_count(fact, dimensions, by=["day"], count_as="n")
        assert_rows(
            counts_df, [(*group, count) for group, count in EXPECTED_COUNTS.items()]
        )
    shuffles = [
        line
        for line in get_physical_plan(counts_df).splitlines()
        if " Exchange " in line
    ]
    # Expect one shuffle for each side of the join and one for the aggregation.
    assert sorted("place#" in line for line in shuffles) == [False, True, True]


def test_star_count_groups_by_nested_columns_and_foreign_keys(spark, fact, dimensions):
    nested_df = fact.withColumn("days", F.array("day"))
    expected = Counter(key for _, _, key in STOPS if key in LOCATION_NAMES)
    with settings(spark, BROADCAST_STATUSES_ONLY):
        by_days_df = star_count(nested_df, dimensions[1:], by=["days"], count_as="n")
        assert by_days_df.agg(F.sum("n")).first()[0] == expected.total()
        by_place_df = star_count(fact, dimensions[1:], by=["place"], count_as="n")
        assert collect_row_counts(by_place_df, "place", "n") == Counter(
            expected.items()
        )


def test_is_large_table_requires_known_size(spark, fact, dimensions):
    assert sizing.is_large_table(fact.filter("day IS NOT NULL"))
    assert not sizing.is_large_table(dimensions[0])
    assert not sizing.is_large_table(fact.join(dimensions[0], "status"))
    assert not sizing.is_large_table(spark.createDataFrame(fact.rdd, fact.schema))
