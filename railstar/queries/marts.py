"""Build the stop count mart and keep it in sync with the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.analytics.audits import reconcile_mart
from railstar.functions.evolution import conform_to_schema
from railstar.operators.scd import scd1_merge
from railstar.operators.star import star_sum
from railstar.plans.fact import build_scheduled_stops
from railstar.plans.incremental import (
    INCREMENTAL_COUNTS_SCHEMA,
    FactSummary,
    IncrementalMart,
    count_stops_by_key,
)
from railstar.plans.mart import (
    get_location_names,
    rebuild_mart,
    refresh_mart,
    overwrite_count_partitions,
)
from railstar.plans.restore import STORED_DIMENSIONS, restore
from railstar.queries.common import (
    LOCATION_KEY,
    read_latest_locations,
    read_latest_schedules,
    create_scratch_warehouse,
)
from railstar.schemas import DAILY_COUNTS_SCHEMA, MART_SCHEMA
from railstar.sources.exports import read_export, read_exports
from railstar.workspace import materialize

_STAR_SCHEMA_EXPORTS = ("stored_stops", "stored_dates", "stored_locations")


def gold_stops_count_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of stops per location and date from the stored fact and dimension tables."""
    warehouse = create_scratch_warehouse(spark)
    fact, dates, locations = read_exports(spark, data_dir, *_STAR_SCHEMA_EXPORTS)
    rebuild_mart(warehouse, fact=fact, dates=dates, locations=locations)
    return conform_to_schema(warehouse.mart.rows(), MART_SCHEMA)


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counts incrementally by month, reading only unprocessed dates in each run.

    The final run finds no new dates. Each row records the number of the run that wrote it.
    """
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_stops")
    locations = read_export(spark, data_dir, "stored_locations")
    mart = IncrementalMart(
        warehouse.dated_table("gold/incremental_counts", INCREMENTAL_COUNTS_SCHEMA)
    )
    last_date_by_month = {(day.year, day.month): day for day in warehouse.fact.days()}
    for month_end in last_date_by_month.values():
        mart.extend(warehouse.fact, locations, through=month_end)
    mart.extend(warehouse.fact, locations)
    return mart.table.rows()


def gold_changed_dates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest schedules into the stored fact table and recount only the overwritten dates.

    Only mart partitions that changed are rewritten. Returns the refreshed mart with a
    ``recounted`` flag for each date.
    """
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_stops")
    dates, locations, statuses = read_exports(spark, data_dir, *STORED_DIMENSIONS)
    summary = FactSummary(warehouse.fact)
    summary.update()
    overwrite_count_partitions(
        warehouse.mart, summary.stops_count(dates, locations), locations
    )

    stops = build_scheduled_stops(
        read_latest_schedules(spark, data_dir), dates, locations, statuses
    )
    warehouse.fact.replace_partitions(stops, clustered=True)
    recounted = F.col("schedule_date").isin(summary.update()).alias("recounted")
    refresh_mart(warehouse.mart, summary.stops_count(dates, locations))
    return warehouse.mart.rows().select(*DAILY_COUNTS_SCHEMA.names, recounted)


def gold_refresh_after_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest names into the dimension, refresh the mart and return the changed counts.

    The fact table is scanned once; the old and new marts both use its counts by surrogate key.
    """
    fact, locations = read_exports(spark, data_dir, "stored_stops", "stored_locations")
    counts_by_key = materialize(count_stops_by_key(fact)).filter(
        F.col("stops_count") > 0
    )

    def aggregate_by_name(dimension: DataFrame) -> DataFrame:
        names = get_location_names(dimension)
        return star_sum(
            counts_by_key, [names], by=["schedule_date"], measure="stops_count"
        )

    mart = create_scratch_warehouse(spark).dated_table(
        "gold/daily_stop_counts", DAILY_COUNTS_SCHEMA
    )
    overwrite_count_partitions(mart, aggregate_by_name(locations), locations)
    latest_names = read_latest_locations(spark, data_dir).select(
        *LOCATION_KEY, "description"
    )
    renamed = materialize(
        scd1_merge(latest_names, locations, LOCATION_KEY, evolve_schema=True)
    )
    return refresh_mart(mart, aggregate_by_name(renamed))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mart counts with fact row counts per date, breaking down exclusions by reason."""
    return reconcile_mart(*read_exports(spark, data_dir, *_STAR_SCHEMA_EXPORTS))
