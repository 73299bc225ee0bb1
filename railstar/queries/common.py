"""Helpers shared by the built-in jobs."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.functions.columns import list_length
from railstar.operators.latest import latest_per_key
from railstar.plans.warehouse import DATABASE, Warehouse
from railstar.schemas import (
    LOAD_DATE,
    LOCATION_ATTRIBUTES,
    RECORD_ORDER,
    STOP_LIST,
    SURROGATE_KEY,
)
from railstar.sources.exports import read_export
from railstar.sources.landing import LandingZone, archived_path
from railstar.workspace import new_scratch_path

LOCATION_KEY = ["tiploc_code"]
LOCATION_COLUMNS = [*LOCATION_KEY, *LOCATION_ATTRIBUTES]


def create_scratch_warehouse(
    spark: SparkSession, *, own_database: bool = False
) -> Warehouse:
    """Create an empty scratch warehouse in the shared directory.

    Tables are registered in ``DATABASE`` unless a non-scratch warehouse is using it, in which case
    a dedicated database is used. Always set ``own_database`` for results that are read through the
    catalog, so that a later job cannot repoint their tables.
    """
    root = new_scratch_path(spark, "warehouse")
    default_warehouse = Warehouse(spark, root, DATABASE, scratch=True)
    if own_database or default_warehouse.database.is_in_use():
        return Warehouse(spark, root, f"{DATABASE}_{uuid.uuid4().hex}", scratch=True)
    return default_warehouse


def create_landing_zone(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone in the shared directory."""
    return LandingZone(spark, new_scratch_path(spark, "landing"))


def create_landing_zone_with_feed(
    spark: SparkSession, data_dir: str
) -> tuple[LandingZone, list[date]]:
    """Write the exported feed to a new landing zone; return the zone and the dates it covers."""
    landing_zone = create_landing_zone(spark)
    return landing_zone, landing_zone.land_feed(
        read_export(spark, data_dir, "feed_lines")
    )


def list_archived_files(lines: DataFrame) -> list[str]:
    """Return the sorted, distinct source file paths of the archived feed lines."""
    return sorted(path for [path] in lines.select(archived_path()).distinct().collect())


def read_latest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the code and attributes from the latest bronze record for each location."""
    records = read_export(spark, data_dir, "location_records")
    return latest_per_key(records, LOCATION_KEY, RECORD_ORDER).select(*LOCATION_COLUMNS)


def get_latest_load_date(records: DataFrame) -> date | None:
    """Return the latest load date in a bronze table."""
    return records.agg(F.max(LOAD_DATE)).first()[0]


def read_latest_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze schedules for the latest load date."""
    schedules = read_export(spark, data_dir, "schedule_records")
    return schedules.filter(F.col(LOAD_DATE) == get_latest_load_date(schedules))


def stop_count() -> Column:
    """Return the length of a schedule's stop list, reading only one nested column."""
    return list_length(f"{STOP_LIST}.tiploc_code").alias("stop_count")


def with_stored_key(dimension: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add ``stored_key``: the surrogate key if it exists in ``stored_df``, otherwise null."""
    stored_keys = stored_df.select(F.col(SURROGATE_KEY).alias("stored_key"))
    return dimension.join(
        stored_keys, F.col(SURROGATE_KEY) == F.col("stored_key"), "left"
    )
