"""Build, refresh, repair and audit the scheduled stops fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.analytics.audits import rejected_stops, star_integrity, unknown_codes
from railstar.plans.fact import build_fact_job, preview_refresh, deduplicate_partitions
from railstar.plans.jobs import Run
from railstar.plans.restore import STORED_DIMENSIONS, restore
from railstar.queries.common import (
    get_latest_load_date,
    read_latest_schedules,
    create_scratch_warehouse,
)
from railstar.schemas import FACT_SCHEMA, LOAD_DATE
from railstar.sources.exports import read_export, read_exports


def fact_scheduled_stops_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest load's schedules by date and stop, and write them to a new fact table."""
    warehouse = create_scratch_warehouse(spark)
    schedules = read_export(spark, data_dir, "schedule_records")
    dates, locations, statuses = read_exports(spark, data_dir, *STORED_DIMENSIONS)
    job = build_fact_job(warehouse).reading(
        dates=dates, locations=locations, statuses=statuses
    )
    if latest_date := get_latest_load_date(schedules):
        job.reading(schedules=schedules.filter(F.col(LOAD_DATE) == latest_date)).run(
            Run.of(latest_date)
        )
    return warehouse.fact.rows()


def fact_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each load to the stored fact table in order, overwriting only the dates it covers."""
    warehouse = create_scratch_warehouse(spark, own_database=True)
    restore(warehouse, data_dir, "stored_stops", "schedule_records", *STORED_DIMENSIONS)
    for load_date in warehouse.schedule.days():
        build_fact_job(warehouse).run(Run.of(load_date))
    return spark.table(warehouse.database.table_name(warehouse.fact.name)).select(
        *FACT_SCHEMA.names
    )


def fact_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest load and report its effect on each date of the stored fact table."""
    fact, *dimensions = read_exports(
        spark, data_dir, "stored_stops", *STORED_DIMENSIONS
    )
    return preview_refresh(fact, read_latest_schedules(spark, data_dir), *dimensions)


def fact_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate fact rows caused by repeated extractions; count rows before and after."""
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_stops")
    deduplicate_partitions(warehouse.fact)
    original = read_export(spark, data_dir, "stored_stops").withColumn(
        "repaired", F.lit(False)
    )
    combined = original.unionByName(
        warehouse.fact.rows().withColumn("repaired", F.lit(True))
    )
    return combined.groupBy("schedule_date", "location_key").agg(
        F.count_if(~F.col("repaired")).alias("rows_before"),
        F.count_if("repaired").alias("rows_after"),
    )


def fact_rejected_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a fact load rejects because a dimension lookup fails."""
    return rejected_stops(
        *read_exports(spark, data_dir, "schedule_records", *STORED_DIMENSIONS)
    )


def unknown_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stop codes missing from the location dimension, with suggested matches."""
    return unknown_codes(
        *read_exports(spark, data_dir, "schedule_records", "stored_locations")
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored fact table."""
    return star_integrity(
        *read_exports(spark, data_dir, "stored_stops", *STORED_DIMENSIONS)
    )
