"""Tests that deduplication compares only candidate duplicate rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from railstar.plans import fact
from railstar.schemas import record
from railstar.sources.inline import create_local_dataframe
from railstar.tables.partitioned import PartitionedTable
from tests.samples import day
from tests.support import assert_rows, list_data_files

SCHEMA = record("name", day=DateType())


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, ["day"])


def test_rows_with_unique_hashes_are_not_compared(spark, table, monkeypatch):
    distinct_rows = [(str(i), day(i % 2)) for i in range(100)]
    table.append(
        stored_df := create_local_dataframe(
            spark, [*distinct_rows, *distinct_rows[:3]], SCHEMA
        )
    )
    compared_counts = []
    original_distinct = type(stored_df).distinct

    def spy_distinct(df):
        if df.columns == SCHEMA.names:
            compared_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(stored_df), "distinct", spy_distinct)
    assert fact.deduplicate_partitions(table) == [day(0), day(1)]
    assert compared_counts == [6]
    assert_rows(table.rows(), distinct_rows)


def test_preserves_distinct_rows_regardless_of_hash_collision_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(fact, "_MOST_BROADCAST_HASHES", 2)
    monkeypatch.setattr(
        F, "xxhash64", lambda name, _: F.coalesce(F.length(name), F.lit(0))
    )
    names_by_day = [
        ["a", "b", "cc"],
        ["a", "bb", "cc"],
        [None, "a", "bb", "ccc"],
        [None, "", "a"],
    ]
    distinct_rows = [
        (name, day(offset))
        for offset, names in enumerate(names_by_day)
        for name in names
    ]
    duplicate_rows = [
        ("a", day(0)),
        (None, day(2)),
        ("a", day(2)),
        ("bb", day(2)),
        (None, day(3)),
    ]
    table.append(
        create_local_dataframe(spark, [*distinct_rows, *duplicate_rows], SCHEMA)
    )
    unchanged_files = list_data_files(f"{table.path}/day={day(1)}")
    assert fact.deduplicate_partitions(table) == [day(0), day(2), day(3)]
    assert unchanged_files <= list_data_files(table.path)
    assert_rows(table.rows(), distinct_rows)
