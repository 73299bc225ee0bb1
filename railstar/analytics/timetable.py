"""Reports on the bronze schedules: the effective schedule per day and revisions between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import any_not_null
from railstar.functions.dates import week_start
from railstar.functions.keys import content_digest
from railstar.operators.calendar import (
    count_per_day,
    expand_weeks,
    has_weekday,
    with_validity,
)
from railstar.operators.changes import diff_snapshots
from railstar.operators.latest import latest_per_key
from railstar.operators.nested import project_nested_fields
from railstar.operators.sizing import ensure_parallelism
from railstar.schemas import (
    LOAD_DATE,
    SCHEDULE_KEY,
    SCHEDULE_VALIDITY,
    STOP_LIST,
    STOP_TIMES,
)

# Short-term planning indicators, lowest priority first: permanent, overlay, new, cancellation.
INDICATORS = ("P", "O", "N", "C")
CANCELLATION = "C"

_TRAIN = "cif_train_uid"
_INDICATOR = "cif_stp_indicator"
_REVISABLE_COLUMNS = (
    "train_status",
    "atoc_code",
    "schedule_end_date",
    "schedule_days_runs",
)


def resolve_effective_schedules(schedules: DataFrame, *group_by: str) -> DataFrame:
    """Return the effective record and candidate count per ``group_by``, train and running date.

    Records are ranked by indicator priority (unknown is lowest), then latest start date, then
    latest ingestion. The record is selected by aggregation, so a train may have any number of them.
    """
    indicators = F.lit(list(INDICATORS))
    priority = F.coalesce(
        F.array_position(indicators, F.col(_INDICATOR)), F.lit(0)
    ).cast("int")
    # Only records with valid dates have running days, and valid date strings sort chronologically.
    sort_key = F.struct(priority.alias("strength"), "schedule_start_date", "record_id")
    candidates = ensure_parallelism(schedules, "record_id").withColumn(
        "claim", sort_key
    )
    effective = count_per_day(
        expand_weeks(with_validity(candidates, *SCHEDULE_VALIDITY)),
        [*group_by, _TRAIN],
        "schedule_date",
        "candidates",
        claim=lambda weekday: F.max(F.when(has_weekday(weekday), F.col("claim"))),
    )
    indicator = F.get(indicators, F.col("claim.strength") - 1).alias(_INDICATOR)
    is_cancelled = F.col("claim.strength") == INDICATORS.index(CANCELLATION) + 1
    keys = (*group_by, _TRAIN, "schedule_date")
    return effective.select(
        *keys,
        "claim.record_id",
        indicator,
        is_cancelled.alias("cancelled"),
        "candidates",
    )


def effective_timetable(schedules: DataFrame) -> DataFrame:
    """Return the effective record and candidate count per load, train and running date."""
    valid = schedules.filter(
        F.col(_TRAIN).isNotNull() & F.col(_INDICATOR).isin(*INDICATORS)
    )
    return resolve_effective_schedules(
        valid.withColumnRenamed(LOAD_DATE, "load_date"), "load_date"
    )


def effective_stop_counts(schedules: DataFrame) -> DataFrame:
    """Count one load's timed stops per date and location, for all records and for effective ones.

    Records with an unknown indicator apply only when no other record does. Effective records are
    resolved on narrow rows; the stop lists are joined afterwards and counted a week at a time.
    """
    records = schedules.filter(F.col(_TRAIN).isNotNull())
    effective_days = (
        resolve_effective_schedules(records)
        .filter(~F.col("cancelled"))
        .groupBy("record_id", week_start("schedule_date").alias("week_start"))
        .agg(F.expr("bit_or(shiftleft(1, weekday(schedule_date))) AS won_days"))
    )
    timed_stops = F.filter(
        project_nested_fields(STOP_LIST, ["tiploc_code", *STOP_TIMES]),
        lambda stop: stop["tiploc_code"].isNotNull()
        & any_not_null(stop[t] for t in STOP_TIMES),
    )
    routes = records.select(
        "record_id", timed_stops["tiploc_code"].alias("codes"), *SCHEDULE_VALIDITY
    )
    weeks = expand_weeks(with_validity(routes, *SCHEDULE_VALIDITY))
    # Spark's size estimates ignore exploded rows, so force a sort-merge join to avoid a broadcast.
    joined = weeks.join(
        effective_days.hint("merge"), ["record_id", "week_start"], "left"
    )
    # With an inner explode, Spark would evaluate each array twice more to check it is non-empty.
    stops = joined.withColumn("tiploc_code", F.explode_outer("codes")).dropna(
        subset="tiploc_code"
    )
    return count_per_day(
        stops,
        ["tiploc_code"],
        "schedule_date",
        "planned_stops",
        effective_stops=lambda weekday: F.count_if(has_weekday(weekday, "won_days")),
    ).select("schedule_date", "tiploc_code", "planned_stops", "effective_stops")


def schedule_revisions(schedules: DataFrame) -> DataFrame:
    """Return the schedules added, removed and changed between consecutive load snapshots.

    Stop lists are compared by digest, so they are never shuffled.
    """
    digest = content_digest(*_REVISABLE_COLUMNS, "schedule_segment").alias("digest")
    loads = schedules.withColumnRenamed(LOAD_DATE, "load_date")
    keys = ["load_date", *SCHEDULE_KEY]
    versions = loads.select(*keys, "record_id", digest)
    snapshots = latest_per_key(versions, keys, ["record_id"])
    changes = diff_snapshots(
        snapshots, loads, SCHEDULE_KEY, "load_date", "digest", "record_id"
    )
    return changes.withColumnsRenamed(
        {"old_id": "old_record_id", "new_id": "new_record_id"}
    )
