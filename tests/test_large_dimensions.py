"""Tests for joins with dimensions too large to broadcast whose partitions fit in task memory."""

import pytest

from railstar.operators.sizing import estimated_bytes
from railstar.operators.star import join_dimension, resolve_key
from railstar.plans.fact import build_scheduled_stops
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import materialize
from tests.samples import bronze_schedules, day, schedule, stop, table
from tests.support import assert_rows, get_physical_plan, settings

MATCHED = [("A", 1), ("A", 1), ("B", 2), ("B", 3)]
EXPECTED_BY_JOIN_TYPE = {
    "inner": MATCHED,
    "left": [*MATCHED, ("C", None), (None, None)],
    "left_semi": [("A",), ("A",), ("B",)],
    "left_anti": [("C",), (None,)],
}


def oversized_dimension_settings(dimension_df, size_ratio):
    """Return 40-partition settings with ``dimension_df`` at ``size_ratio`` times the broadcast threshold."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": str(
            estimated_bytes(dimension_df) // size_ratio
        ),
        "spark.sql.shuffle.partitions": "40",
    }


def test_location_lookup_does_not_sort_stops(spark):
    codes = [f"L{i}" for i in range(500)]
    dates_df, locations_df, statuses_df = (
        table(
            spark,
            name,
            [{key: value, "surrogate_key": f"#{value}"} for value in values],
        )
        for name, key, values in [
            ("stored_dates", "date", [str(day(0))]),
            ("stored_locations", "tiploc_code", codes),
            ("stored_statuses", "code", ["P"]),
        ]
    )
    route = [stop("L0"), stop("UNKNOWN"), stop(None), stop("L499"), stop("L0")]
    schedules_df = materialize(bronze_schedules(spark, schedule("T1", route)))
    with settings(
        spark,
        oversized_dimension_settings(
            locations_df.select("tiploc_code", "surrogate_key"), 2
        ),
    ):
        fact_df = build_scheduled_stops(
            schedules_df, dates_df, locations_df, statuses_df
        ).select("location_key")
        assert_rows(fact_df, [("#L0",), ("#L499",), ("#L0",)])
    assert "hashpartitioning(tiploc_code" in get_physical_plan(fact_df)
    assert "Sort" not in get_physical_plan(fact_df)


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
@pytest.mark.parametrize(
    ("times", "strategy"), [(2, "ShuffledHashJoin"), (80, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_partitions_are_too_large_to_hash(
    spark, times, strategy, how
):
    fact_df = create_local_dataframe(
        spark, [["A"], ["A"], ["B"], ["C"], [None]], "code string"
    )
    dimension_rows = [
        ("A", 1),
        ("B", 2),
        ("B", 3),
        (None, 4),
        *((f"L{n}", n) for n in range(100)),
    ]
    dimension_df = create_local_dataframe(
        spark, dimension_rows, "code string, number int"
    )
    with settings(spark, oversized_dimension_settings(dimension_df, times)):
        joined_df = join_dimension(fact_df, dimension_df, "code", how)
        assert_rows(joined_df, EXPECTED_BY_JOIN_TYPE[how])
    assert strategy in get_physical_plan(joined_df)


def test_shuffled_hash_join_splits_skewed_partition(spark):
    stops_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) code", "hash(id)"
    )
    dimension_df = spark.range(1000).selectExpr("id AS code", "-id AS surrogate_key")
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(
        spark, oversized_dimension_settings(dimension_df, 2) | low_skew_thresholds
    ):
        resolved_df = resolve_key(stops_df, dimension_df, on="code", key_as="key")
        assert len(resolved_df.collect()) == 90_000
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(resolved_df)
