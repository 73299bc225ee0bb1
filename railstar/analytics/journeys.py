"""End-to-end journey summaries per schedule and peak counts of concurrent journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.analytics.timetable import resolve_effective_schedules
from railstar.functions.columns import any_not_null
from railstar.functions.dates import MINUTES_PER_DAY, format_clock_time, minute_of_day
from railstar.operators.nested import adjacent_pairs, project_nested_fields
from railstar.operators.sizing import ensure_parallelism
from railstar.schemas import STOP_LIST, STOP_TIMES


def journey_summaries(schedules: DataFrame) -> DataFrame:
    """Return the endpoints, call counts and duration of each schedule with at least two stops.

    Requires no shuffle. A public time earlier than the previous one indicates a midnight crossing.
    """
    stops = F.col("stops")
    public_calls = F.filter(stops, lambda stop: any_not_null(_public_times(stop)))
    return _with_journey_metrics(schedules).select(
        "record_id",
        F.get(stops, 0)["tiploc_code"].alias("origin"),
        F.element_at(stops, -1)["tiploc_code"].alias("destination"),
        F.size(stops).alias("stop_count"),
        F.size(public_calls).alias("public_calls"),
        F.size(F.array_compact(stops["pass"])).alias("passes"),
        "midnights",
        "journey_minutes",
    )


def peak_trains(schedules: DataFrame) -> DataFrame:
    """Return the journey count, peak concurrency and peak time per operator and day for one load.

    The peak is the minimum number of trains the operator needs. Overlays and cancellations are
    resolved first. A journey lasts from its first public time through its last, and one that runs
    past midnight counts on each day it spans. The running total is computed over minutes, not
    journeys, so each window partition has at most 1,441 rows regardless of operator size.
    """
    records = schedules.filter(F.col("cif_train_uid").isNotNull())
    start = F.get("times", 0).alias("start")
    end = (start + F.col("journey_minutes")).alias("end")
    intervals = _with_journey_metrics(records).select(
        "record_id", "atoc_code", start, end
    )
    effective_schedules = resolve_effective_schedules(records).filter(
        ~F.col("cancelled")
    )
    runs = effective_schedules.join(intervals.hint("merge"), "record_id")

    day_offset = F.col("days_on")
    start_minute = F.greatest(F.col("start") - day_offset * MINUTES_PER_DAY, F.lit(0))
    end_minute = F.least(
        F.col("end") + 1 - day_offset * MINUTES_PER_DAY, F.lit(MINUTES_PER_DAY)
    )
    day_offsets = F.sequence(F.lit(0), (F.col("end") / MINUTES_PER_DAY).cast("int"))
    events = runs.withColumn("days_on", F.explode(day_offsets)).select(
        "atoc_code",
        F.date_add("schedule_date", day_offset).alias("service_date"),
        F.stack(F.lit(2), start_minute, F.lit(1), end_minute, F.lit(-1)).alias(
            "minute", "step"
        ),
    )

    group_cols = ("atoc_code", "service_date")
    minute_deltas = events.groupBy(*group_cols, "minute").agg(
        F.count_if(F.col("step") == 1).alias("begun"), F.sum("step").alias("step")
    )
    active_journeys = F.sum("step").over(
        Window.partitionBy(*group_cols).orderBy("minute")
    )
    first_peak_minute = F.max_by("minute", F.struct("under_way", -F.col("minute")))
    return (
        minute_deltas.withColumn("under_way", active_journeys)
        .groupBy(*group_cols)
        .agg(
            F.sum("begun").alias("journeys"),
            F.max("under_way").alias("peak_trains"),
            format_clock_time(first_peak_minute).alias("peak_time"),
        )
    )


def _public_times(stop: Column) -> list[Column]:
    return [stop["public_arrival"], stop["public_departure"]]


def _with_journey_metrics(schedules: DataFrame) -> DataFrame:
    """Add ``stops``, the valid public ``times`` in order, ``midnights`` and ``journey_minutes``."""
    stops, times = F.col("stops"), F.col("times")
    minutes = F.transform(
        stops, lambda stop: F.array(*map(minute_of_day, _public_times(stop)))
    )
    legs = adjacent_pairs(times, "earlier", "later")
    midnight_crossings = F.size(
        F.filter(legs, lambda leg: leg["later"] < leg["earlier"])
    )
    clock_diff = F.try_element_at(times, F.lit(-1)) - F.get(times, 0)
    return (
        ensure_parallelism(schedules, "record_id")
        .filter(F.array_size(f"{STOP_LIST}.tiploc_code") >= 2)
        .withColumn(
            "stops", project_nested_fields(STOP_LIST, ["tiploc_code", *STOP_TIMES])
        )
        .withColumn("times", F.array_compact(F.flatten(minutes)))
        .withColumn("midnights", F.when(F.size(times) >= 2, midnight_crossings))
        .withColumn(
            "journey_minutes", clock_diff + F.col("midnights") * MINUTES_PER_DAY
        )
    )
