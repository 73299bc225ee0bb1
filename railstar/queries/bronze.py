"""Write exported lines to a landing zone and ingest them into the bronze tables, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar.analytics.profiles import profile_fields
from railstar.functions.evolution import conform_to_schema
from railstar.plans.daily import DailyLoad
from railstar.plans.discovered import DiscoveredFeed
from railstar.plans.warehouse import Warehouse
from railstar.queries.common import (
    create_landing_zone_with_feed,
    create_landing_zone,
    create_scratch_warehouse,
    stop_count,
)
from railstar.schemas import (
    DATE_ATTRIBUTES,
    FEED_RECORD_SCHEMAS,
    LOAD_DATE,
    LOAD_DATE_SCHEMA,
    LOCATION_TYPE,
    LINEAGE_SCHEMA,
    SCHEDULE_HEADER,
    SCHEDULE_VALIDITY,
    STOP_LIST,
    record,
)
from railstar.sources.exports import read_export
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import extraction_time, feed_area


def _load_feed_and_rerun_last_day(
    spark: SparkSession, data_dir: str, table_name: str
) -> Warehouse:
    landing_zone, days = create_landing_zone_with_feed(spark, data_dir)
    daily_load = DailyLoad(create_scratch_warehouse(spark), landing_zone)
    daily_load.load_bronze(days, [table_name])
    if days:
        daily_load.run(days[-1], [table_name], again=True)
    return daily_load.warehouse


def _load_uploads(spark: SparkSession, data_dir: str, table_name: str) -> Warehouse:
    landing_zone = create_landing_zone(spark)
    daily_load = DailyLoad(create_scratch_warehouse(spark), landing_zone)
    daily_load.load_bronze(
        landing_zone.land_uploads(read_export(spark, data_dir, "static_lines")),
        [table_name],
    )
    return daily_load.warehouse


def bronze_schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's schedules, then rerun the last day, which overwrites without duplicating.

    Each stop list is summarized as a stop count and a route.
    """
    schedules = _load_feed_and_rerun_last_day(
        spark, data_dir, "schedule"
    ).schedule.rows()
    return schedules.select(
        *SCHEDULE_HEADER,
        *SCHEDULE_VALIDITY,
        "schedule_segment.signalling_id",
        stop_count(),
        F.concat_ws(">", f"{STOP_LIST}.tiploc_code").alias("route"),
        LOAD_DATE,
    )


def bronze_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's locations, then rerun the last day; the dimension load deduplicates them."""
    locations = _load_feed_and_rerun_last_day(
        spark, data_dir, "location"
    ).location.rows()
    return locations.select(*FEED_RECORD_SCHEMAS[LOCATION_TYPE].names, LOAD_DATE)


def bronze_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's upload of the calendar file, regardless of column order."""
    dates = _load_uploads(spark, data_dir, "date").date.rows()
    return conform_to_schema(dates, record("date", *DATE_ATTRIBUTES, LOAD_DATE_SCHEMA))


def bronze_train_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's upload of the status file, skipping days with no upload."""
    statuses = _load_uploads(spark, data_dir, "train_status").train_status.rows()
    return statuses.select("code", "description", LOAD_DATE)


def bronze_latest_extraction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's schedules using only the latest complete extraction for each area."""
    landing_zone, days = create_landing_zone_with_feed(spark, data_dir)
    daily_load = DailyLoad(
        create_scratch_warehouse(spark), landing_zone, latest_extraction_only=True
    )
    daily_load.load_bronze(days, ["schedule"])
    return daily_load.warehouse.schedule.rows().select(
        LOAD_DATE,
        feed_area("source_file").alias("area"),
        extraction_time("source_file").alias("extraction"),
        "cif_train_uid",
        "cif_stp_indicator",
        *SCHEDULE_VALIDITY,
    )


def bronze_discovered_fields_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an evolving feed using schema inference alone, and profile the resulting tables.

    Each record type gets a bronze table, and the location dimension evolves to include every
    field. Returns each field's data type and value counts per table and load date.
    """
    feed = DiscoveredFeed(create_scratch_warehouse(spark), create_landing_zone(spark))
    for day in feed.zone.land_feed(read_export(spark, data_dir, "evolving_feed_lines")):
        feed.load(day)

    def profile_table(name: str, df: DataFrame, schema: StructType) -> DataFrame:
        data_schema = StructType(
            [f for f in schema if f.name not in (*LINEAGE_SCHEMA.names, LOAD_DATE)]
        )
        field_stats = profile_fields(df, data_schema, [LOAD_DATE])
        return field_stats.select(F.lit(name).alias("table_name"), "*")

    tables = {name: feed.table(name) for name in feed.record_types()}
    profiles = [
        profile_table(name, t.rows(), t.stored_schema()) for name, t in tables.items()
    ]
    if (locations := feed.warehouse.dim_location.read()) is not None:
        profiles.append(
            profile_table(
                "dim_location", locations, tables[LOCATION_TYPE].stored_schema()
            )
        )
    empty_profile = profile_table(
        "", create_local_dataframe(spark, [], LOAD_DATE_SCHEMA), LOAD_DATE_SCHEMA
    )
    return reduce(DataFrame.union, profiles, empty_profile)
