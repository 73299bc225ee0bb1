"""Tests for the SCD Type 1 merge and the deduplication that precedes it."""

import random

import pytest
from pyspark.sql import functions as F

from railstar.functions.keys import deterministic_key
from railstar.operators.latest import latest_per_key
from railstar.operators.scd import scd1_merge
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import materialize
from tests.support import (
    UUID_PATTERN,
    assert_rows,
    get_physical_plan,
    collect_row_counts,
)

BASE_SCHEMA = "code string, name string"
KEYED_SCHEMA = f"{BASE_SCHEMA}, surrogate_key string"


def test_merge_updates_keeps_and_inserts_rows(spark):
    target_df = create_local_dataframe(
        spark, [("A", "Alder"), ("B", "Birch")], BASE_SCHEMA
    )
    source_df = create_local_dataframe(
        spark, [("A", "Ash"), ("C", "Cedar"), ("D", None)], BASE_SCHEMA
    )
    assert_rows(
        scd1_merge(
            source_df, target_df, ["code"], surrogate_key=None, action_as="action"
        ),
        [
            ("A", "Ash", "updated"),
            ("B", "Birch", "kept"),
            ("C", "Cedar", "inserted"),
            ("D", None, "inserted"),
        ],
    )


def test_initial_load_returns_source_with_consistent_column_order(spark):
    source_df = create_local_dataframe(
        spark, [("Ash", "A"), (None, "B")], "name string, code string"
    )
    assert_rows(
        scd1_merge(source_df, None, ["code"], surrogate_key=None),
        [("A", "Ash"), ("B", None)],
    )
    first_df = scd1_merge(source_df, None, ["code"], surrogate_key="id")
    second_df = scd1_merge(source_df, first_df, ["code"], surrogate_key="id")
    assert first_df.columns == second_df.columns == ["code", "name", "id"]


def test_composite_key_matches_on_all_columns(spark):
    schema = "code string, platform string, length int"
    target_df = create_local_dataframe(
        spark, [("A", "1", 100), ("B", "2", 200)], schema
    )
    source_df = create_local_dataframe(
        spark, [("A", "1", None), ("A", "2", 120), ("B", "1", 210)], schema
    )
    assert_rows(
        scd1_merge(source_df, target_df, ["code", "platform"], surrogate_key=None),
        [("A", "1", None), ("A", "2", 120), ("B", "1", 210), ("B", "2", 200)],
    )


EMPTY = (None, None)
NEW = ("new", None)
OLD = ("old", "old")

# (source row, target row, expected with presence="row", expected with presence="value")
PRESENCE_CASES = [
    (None, EMPTY, (*EMPTY, "kept"), (*EMPTY, "kept")),
    (None, OLD, (*OLD, "kept"), (*OLD, "kept")),
    (EMPTY, None, (*EMPTY, "fresh"), (*EMPTY, None)),
    (EMPTY, EMPTY, (*EMPTY, "kept"), (*EMPTY, "kept")),
    (EMPTY, OLD, (*EMPTY, "kept"), (*OLD, "kept")),
    (NEW, None, (*NEW, "fresh"), (*NEW, "fresh")),
    (NEW, EMPTY, (*NEW, "kept"), (*NEW, "fresh")),
    (NEW, OLD, (*NEW, "kept"), (*NEW, "kept")),
]


@pytest.mark.parametrize(("presence", "outcome"), [("row", 2), ("value", 3)])
def test_presence_modes_handle_missing_null_and_populated_rows(
    spark, presence, outcome
):
    schema = "code int, a string, b string"
    cases = list(enumerate(PRESENCE_CASES))
    source_df = create_local_dataframe(
        spark, [(code, *case[0]) for code, case in cases if case[0]], schema
    )
    target_df = create_local_dataframe(
        spark, [(code, *case[1]) for code, case in cases if case[1]], schema
    )
    target_df = target_df.withColumn("surrogate_key", F.lit("kept"))
    merged_df = scd1_merge(
        source_df, target_df, ["code"], presence=presence, new_key=F.lit("fresh")
    )
    assert_rows(merged_df, [(code, *case[outcome]) for code, case in cases])


def test_null_keys_match_only_when_enabled(spark):
    target_df = create_local_dataframe(spark, [(None, "old", "kept")], KEYED_SCHEMA)
    source_df = create_local_dataframe(spark, [(None, "new")], BASE_SCHEMA)
    unmatched_df = scd1_merge(source_df, target_df, ["code"], new_key=F.lit("fresh"))
    assert_rows(unmatched_df, [(None, "old", "kept"), (None, "new", "fresh")])
    assert_rows(
        scd1_merge(source_df, target_df, ["code"], match_null_keys=True),
        [(None, "new", "kept")],
    )


def test_merge_supports_key_only_tables(spark):
    merged_df = scd1_merge(
        spark.range(1, 3), spark.range(2), ["id"], surrogate_key=None
    )
    assert_rows(merged_df, [(0,), (1,), (2,)])


def test_drops_new_columns_and_rejects_missing_columns_without_schema_evolution(spark):
    target_df = create_local_dataframe(spark, [("A", "Alder", "kept")], KEYED_SCHEMA)
    source_df = create_local_dataframe(
        spark, [("A", "Ash", 3)], f"{BASE_SCHEMA}, zone int"
    )
    assert_rows(scd1_merge(source_df, target_df, ["code"]), [("A", "Ash", "kept")])
    with pytest.raises(ValueError, match="name"):
        scd1_merge(source_df.drop("name"), target_df, ["code"])


def test_schema_evolution_adds_new_columns_and_preserves_target_only_columns(spark):
    target_df = create_local_dataframe(
        spark, [("A", "Alder", "a"), ("B", "Birch", "b")], KEYED_SCHEMA
    )
    source_df = create_local_dataframe(
        spark, [("A", 3), ("C", 4)], "code string, zone int"
    )
    assert_rows(
        scd1_merge(
            source_df, target_df, ["code"], evolve_schema=True, new_key=F.lit("fresh")
        ),
        [("A", "Alder", 3, "a"), ("B", "Birch", None, "b"), ("C", None, 4, "fresh")],
    )


def test_only_newer_versions_overwrite_target(spark):
    schema = f"{BASE_SCHEMA}, version int"
    target_rows = [
        ("A", "old", 2),
        ("B", "old", 2),
        ("C", "old", 2),
        ("D", "old", None),
    ]
    source_rows = [("A", "new", 1), ("B", "new", 2), ("C", "new", 3), ("D", "new", 1)]
    source_df, target_df = (
        create_local_dataframe(spark, rows, schema)
        for rows in (source_rows, target_rows)
    )
    merged_df = scd1_merge(
        source_df, target_df, ["code"], surrogate_key=None, sequence_by=["version"]
    )
    assert_rows(merged_df, target_rows[:2] + source_rows[2:])


def test_surrogate_keys_can_be_derived_from_natural_key(spark):
    source_df = create_local_dataframe(spark, [("A", "Ash")], BASE_SCHEMA)
    target_df = create_local_dataframe(spark, [], KEYED_SCHEMA)
    merged_dfs = (
        scd1_merge(source_df, df, ["code"], new_key=deterministic_key("code"))
        for df in (None, target_df)
    )
    assert collect_row_counts(next(merged_dfs)) == collect_row_counts(next(merged_dfs))


@pytest.mark.parametrize(
    "names", [("No. of it", "a`b"), ("old", "new"), ("new_0", "old_0")]
)
def test_supports_arbitrary_column_names(spark, names):
    source_df = create_local_dataframe(
        spark, [("A", "Ash"), ("A", "Aspen")], BASE_SCHEMA
    ).toDF(*names)
    target_df = create_local_dataframe(spark, [("A", "Alder")], BASE_SCHEMA).toDF(
        *names
    )
    latest_df = latest_per_key(source_df, names[:1], names[1:])
    assert_rows(
        scd1_merge(latest_df, target_df, names[:1], surrogate_key=None),
        [("A", "Aspen")],
    )


def test_column_names_are_case_insensitive(spark):
    target_df = create_local_dataframe(
        spark, [("A", "Alder", "kept")], KEYED_SCHEMA.upper()
    )
    source_df = create_local_dataframe(spark, [("A", "Ash")], BASE_SCHEMA.title())
    assert_rows(scd1_merge(source_df, target_df, ["code"]), [("A", "Ash", "kept")])


def test_successive_merges_match_dict_updates_and_preserve_surrogate_keys(spark):
    rng, expected_names, surrogate_keys, dimension_df = random.Random(1), {}, {}, None
    for _ in range(5):
        batch = {
            str(rng.randrange(40)): rng.choice(["x", "y", "", None]) for _ in range(15)
        }
        source_df = create_local_dataframe(spark, batch.items(), BASE_SCHEMA)
        dimension_df = materialize(scd1_merge(source_df, dimension_df, ["code"]))
        expected_names |= batch
        assert_rows(dimension_df.select("code", "name"), expected_names.items())
        assert all(
            surrogate_keys.setdefault(code, key) == key
            for code, _, key in dimension_df.collect()
        )
        assert collect_row_counts(
            scd1_merge(source_df, dimension_df, ["code"])
        ) == collect_row_counts(dimension_df)
    assert all(map(UUID_PATTERN.fullmatch, surrogate_keys.values()))
    assert len(set(surrogate_keys.values())) == len(surrogate_keys)


def test_deduplication_and_merge_shuffle_each_side_once(spark):
    source_df = spark.range(100).selectExpr("id % 7 AS code", "id AS version")
    target_df = spark.range(5).selectExpr(
        "id * 2 AS code", "0L AS version", "'k' AS surrogate_key"
    )
    plan = get_physical_plan(
        scd1_merge(
            latest_per_key(source_df, ["code"], ["version"]), target_df, ["code"]
        )
    )
    assert (plan.count("Join"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert "partial_max_by" in plan


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    history = [
        ("A", 1, 9, "old"),
        ("A", 2, 1, None),
        ("A", 2, 1, None),
        ("A", None, 9, "undated"),
    ]
    history += [("a", 1, 1, "other"), (None, 1, 1, "first"), (None, 1, 2, "second")]
    df = create_local_dataframe(
        spark, history, "code string, load int, number int, name string"
    )
    assert_rows(
        latest_per_key(df, ["code"], ["load", "number"], count_as="rows"),
        [("A", 2, 1, None, 4), ("a", 1, 1, "other", 1), (None, 1, 2, "second", 2)],
    )


def test_rejects_invalid_arguments(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="key column"):
        scd1_merge(df, df, [])
    with pytest.raises(ValueError, match="presence"):
        scd1_merge(df, df, ["id"], presence="column")
    with pytest.raises(ValueError, match="order_by"):
        latest_per_key(df, ["id"], [])
