"""Expand, validate and analyse the bronze schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.analytics import journeys, timetable
from railstar.analytics.audits import calendar_coverage
from railstar.functions.dates import iso_weekday
from railstar.operators.calendar import expand_calendar
from railstar.operators.nested import explode_children
from railstar.plans.validation import quarantine_schedules
from railstar.queries.common import read_latest_schedules
from railstar.schemas import SCHEDULE_VALIDITY, STOP_DETAILS, STOP_LIST
from railstar.sources.exports import read_export, read_exports
from railstar.workspace import new_scratch_path


def calendar_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each schedule record to one row per running date, with the date's ISO weekday."""
    schedules_df = read_export(spark, data_dir, "schedule_records")
    return expand_calendar(schedules_df, *SCHEDULE_VALIDITY, "schedule_date").select(
        "record_id",
        "schedule_date",
        "cif_train_uid",
        "cif_stp_indicator",
        iso_weekday("schedule_date").alias("weekday"),
    )


def schedule_stops_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each schedule record into one row per stop, numbered in travel order."""
    return explode_children(
        read_export(spark, data_dir, "schedule_records"),
        STOP_LIST,
        ["tiploc_code", *STOP_DETAILS],
        keep=["record_id", "cif_train_uid"],
        position_as="stop_number",
    ).select("record_id", "stop_number", "cif_train_uid", "tiploc_code", *STOP_DETAILS)


def date_dimension_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a date spine covering all schedules and flag dates already in the date dimension."""
    return calendar_coverage(
        *read_exports(spark, data_dir, "schedule_records", "stored_dates")
    )


def schedule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split schedules into clean and quarantine tables and return one row per rule violation."""
    schedules_df, statuses_df = read_exports(
        spark, data_dir, "schedule_records", "stored_statuses"
    )
    _, quarantined_df = quarantine_schedules(
        schedules_df, statuses_df, new_scratch_path(spark, "validated")
    )
    return quarantined_df.select("record_id", F.explode("broken_rules").alias("rule"))


def schedule_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive daily full snapshots to find added, removed and changed schedules."""
    return timetable.schedule_revisions(
        read_export(spark, data_dir, "schedule_records")
    )


def effective_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective record per train and date, applying overlays and cancellations."""
    return timetable.effective_timetable(
        read_export(spark, data_dir, "schedule_records")
    )


def effective_stops_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned and effective stops per date and location in the latest load."""
    return timetable.effective_stop_counts(read_latest_schedules(spark, data_dir))


def train_journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each journey's origin, destination, calls and duration, with midnight rollover."""
    return journeys.journey_summaries(read_export(spark, data_dir, "schedule_records"))


def operator_peak_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trains per operator and date in the latest load."""
    return journeys.peak_trains(read_latest_schedules(spark, data_dir))
