"""Reports over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstar.analytics import service, volumes
from railstar.plans.mart import count_daily_stops
from railstar.plans.restore import RESTORABLE_TABLES, STORED_DIMENSIONS
from railstar.queries.common import create_scratch_warehouse
from railstar.sources.exports import (
    EXPORT_SCHEMAS,
    export_path,
    read_export,
    read_exports,
)


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_daily_stops(
        *read_exports(spark, data_dir, "stored_stops", "stored_locations")
    )


def stops_by_status_and_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema as external tables and query weekly stop counts with Spark SQL."""
    database = create_scratch_warehouse(spark).database
    for export in ("stored_stops", *STORED_DIMENSIONS):
        database.register(
            RESTORABLE_TABLES[export],
            export_path(data_dir, export),
            EXPORT_SCHEMAS[export],
        )
    return volumes.weekly_stops_by_status_and_operator(database)


def stops_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stop counts to weekly, monthly and overall totals, per location and network-wide."""
    return volumes.calendar_rollup(_read_daily_counts(spark, data_dir))


def busiest_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten busiest locations, with their share of that day's stops."""
    return volumes.busiest_locations(_read_daily_counts(spark, data_dir))


def location_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each location's stop counts by day of the week."""
    return volumes.weekday_profile(_read_daily_counts(spark, data_dir))


def location_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily stops per location with the 7-day rolling mean and the count a week earlier."""
    return volumes.daily_trend(_read_daily_counts(spark, data_dir))


def location_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, departures and passes per location, day type and hour."""
    return volumes.hourly_calls(
        *read_exports(spark, data_dir, "stored_stops", "stored_dates")
    )


def departure_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headways and the first and last departures per location and day."""
    return service.departure_headways(read_export(spark, data_dir, "stored_stops"))


def location_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a location has no public service."""
    return service.service_gaps(read_export(spark, data_dir, "stored_stops"))


def platform_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platforms assigned to multiple trains at overlapping times."""
    return service.platform_conflicts(read_export(spark, data_dir, "stored_stops"))


def interchange_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals with a connecting train and report the mean wait per location and day."""
    return service.interchange_connections(read_export(spark, data_dir, "stored_stops"))
