"""Fact table summaries whose size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstar.functions.columns import with_pushdown_barrier
from railstar.functions.dates import MINUTES_PER_DAY, minute_of_day, week_start
from railstar.workspace import materialize

# 2 ** 13 buckets: a standard error of about 1%, in at most 8 KB.
SKETCH_BITS = 13


def train_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of trains per location and week, to be stored and merged."""
    train_id = F.col("cif_train_uid")
    # Hash the ID because the sketch ignores empty strings, which count as valid train IDs here.
    train_hash = F.when(train_id.isNotNull(), F.xxhash64(train_id))
    grouped = fact.groupBy(
        "location_key", week_start("schedule_date").alias("week_start")
    )
    return grouped.agg(F.hll_sketch_agg(train_hash, SKETCH_BITS).alias("sketch"))


def estimate_distinct_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per location and week; a null week holds the all-time total."""
    totals = sketches.groupBy("location_key").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(totals, allowMissingColumns=True).select(
        "location_key", "week_start", F.hll_sketch_estimate("sketch").alias("trains")
    )


def dwell_percentiles(
    fact: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of dwell time (minutes from arrival to departure) per operator.

    Dwell time has only 1,440 possible values, so an exact histogram is as small as a sketch.
    """
    duration = minute_of_day("public_departure") - minute_of_day("public_arrival")
    dwells = fact.select(
        "atoc_code",
        with_pushdown_barrier(dwell=F.pmod(duration, F.lit(MINUTES_PER_DAY))),
    )
    histogram = (
        dwells.filter(F.col("dwell").isNotNull()).groupBy("atoc_code", "dwell").count()
    )
    operator_window = Window.partitionBy("atoc_code")
    cumulative = histogram.withColumns(
        {
            "calls": F.sum("count").over(operator_window),
            "not_longer": F.sum("count").over(operator_window.orderBy("dwell")),
        }
    )
    conditions = {p: F.col("not_longer") * 100 >= F.col("calls") * p for p in percents}
    return cumulative.groupBy("atoc_code", "calls").agg(
        *(
            F.min(F.when(cond, F.col("dwell"))).alias(f"p{p}")
            for p, cond in conditions.items()
        )
    )


def hot_locations(fact: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return locations with at least 1/``one_in`` of the fact rows, their counts and the total.

    Partial aggregation already reduces a hot key to one row per task, and the result is bounded by
    the size of the location dimension. This is as cheap as a sketch, and the counts are exact.
    """
    counts = materialize(
        fact.groupBy("location_key").agg(F.count("*").alias("estimated_rows"))
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("estimated_rows") * one_in >= F.col("total_rows")
    )
