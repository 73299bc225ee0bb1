"""End-to-end warehouse pipeline runs, starting from the landing zone."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.concurrency import run_concurrently
from railstar.functions.dates import parse_strict_date
from railstar.functions.evolution import conform_to_schema
from railstar.operators.star import select_dimension_attributes, star_count
from railstar.plans.daily import DailyLoad
from railstar.plans.mart import rebuild_mart
from railstar.plans.restore import STORED_DIMENSIONS, restore
from railstar.plans.warehouse import FACT_TABLE
from railstar.queries.common import (
    list_archived_files,
    create_landing_zone,
    create_scratch_warehouse,
    with_stored_key,
)
from railstar.schemas import LOAD_DATE, MART_SCHEMA
from railstar.sources.exports import read_export
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import FEED_FILE, archived_path
from railstar.streaming.feed import feed_to_bronze
from railstar.workspace import materialize


def _prepare_daily_load(
    spark: SparkSession, data_dir: str, *export_names: str
) -> tuple[DailyLoad, list[date], list[date]]:
    """Write all source files to the landing zone and restore tables from ``export_names``.

    Returns the daily load, the dates with feed files, and the dates with any file.
    """
    landing_zone = create_landing_zone(spark)
    warehouse = create_scratch_warehouse(spark)
    feed_dates, upload_dates, _ = run_concurrently(
        spark,
        lambda: landing_zone.land_feed(read_export(spark, data_dir, "feed_lines")),
        lambda: landing_zone.land_uploads(read_export(spark, data_dir, "static_lines")),
        lambda: restore(warehouse, data_dir, *export_names),
    )
    return (
        DailyLoad(warehouse, landing_zone),
        feed_dates,
        sorted({*feed_dates, *upload_dates}),
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine tables of an empty warehouse for the latest feed date and return the mart."""
    daily_load, feed_dates, _ = _prepare_daily_load(spark, data_dir)
    if feed_dates:
        daily_load.run(feed_dates[-1])
    return conform_to_schema(daily_load.warehouse.mart.rows(), MART_SCHEMA)


def fact_load_with_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest feed date's facts after upstream tables so new dimension keys resolve.

    Returns fact row counts grouped by the dimensions' natural keys.
    """
    daily_load, feed_dates, _ = _prepare_daily_load(spark, data_dir, *STORED_DIMENSIONS)
    if feed_dates:
        daily_load.run(feed_dates[-1], [FACT_TABLE])
    warehouse = daily_load.warehouse
    stored_locations_df = read_export(spark, data_dir, "stored_locations")
    dates_df = warehouse.dim_date.rows().withColumn(
        "schedule_date", parse_strict_date("date")
    )
    locations_df = with_stored_key(warehouse.dim_location.rows(), stored_locations_df)
    statuses_df = warehouse.dim_train_status.rows().withColumnRenamed(
        "code", "train_status"
    )
    is_new = F.col("stored_key").isNull().alias("new_location")
    dimensions = [
        select_dimension_attributes(dates_df, "schedule_date_key", "schedule_date"),
        materialize(
            select_dimension_attributes(
                locations_df, "location_key", "tiploc_code", is_new
            )
        ),
        select_dimension_attributes(statuses_df, "train_status_key", "train_status"),
    ]
    counts_df = star_count(warehouse.fact.rows(), dimensions, count_as="fact_rows")
    return counts_df.select(
        "schedule_date", "tiploc_code", "train_status", "fact_rows", "new_location"
    )


def daily_run_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored warehouse over all landing dates, including gaps, and return the mart."""
    daily_load, _, landing_dates = _prepare_daily_load(
        spark, data_dir, "stored_stops", *STORED_DIMENSIONS
    )
    if landing_dates:
        daily_load.catch_up(landing_dates[0], landing_dates[-1])
    else:
        rebuild_mart(daily_load.warehouse)
    return daily_load.warehouse.mart.rows().select(
        "schedule_date", "location", "stops_count"
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption after loading bronze and one dimension, then rerun the load twice.

    Returns each table's row count, which matches that of a single uninterrupted run.
    """
    daily_load, feed_dates, _ = _prepare_daily_load(spark, data_dir)
    warehouse = daily_load.warehouse
    partial_run_tables = [
        table.name for table in (*warehouse.bronze_tables, warehouse.dim_location)
    ]
    if feed_dates:
        daily_load.run(feed_dates[-1], partial_run_tables)
        for _ in range(2):
            DailyLoad(warehouse.reopened(), daily_load.zone).run(feed_dates[-1])
    return warehouse.row_counts()


def daily_run_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing date through the fact table; report input rows and status per table."""
    daily_load, _, landing_dates = _prepare_daily_load(spark, data_dir)
    status_rows = []
    for run_date, outcomes_by_table in daily_load.load_days(landing_dates).items():
        for table_name, outcome in outcomes_by_table.items():
            job = daily_load.jobs[table_name]
            bronze_source = job.upstream[0] if job.upstream else job
            status_rows.append(
                (run_date, table_name, bronze_source.name, outcome.value)
            )
    report_df = create_local_dataframe(
        spark,
        status_rows,
        "run_date date, table_name string, source string, status string",
    )
    bronze_dfs = (
        table.rows().select(
            F.col(LOAD_DATE).alias("run_date"), F.lit(table.name).alias("source")
        )
        for table in daily_load.warehouse.bronze_tables
    )
    input_counts_df = (
        reduce(DataFrame.union, bronze_dfs).groupBy("run_date", "source").count()
    )
    return report_df.join(input_counts_df, ["run_date", "source"], "left").select(
        "run_date",
        "table_name",
        F.coalesce("count", F.lit(0)).alias("input_rows"),
        "status",
    )


def late_feed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest date's feed files in four batches, running the daily load after each.

    The streaming job ingests the third batch before the daily load runs. Returns bronze and fact
    row counts after every batch, with each file counted exactly once.
    """
    lines_df = read_export(spark, data_dir, "feed_lines")
    num_batches = 4
    warehouse = create_scratch_warehouse(spark)
    landing_zone = create_landing_zone(spark)
    restore(warehouse, data_dir, *STORED_DIMENSIONS)
    run_date = lines_df.agg(F.max(F.to_date("landed_at"))).first()[0]
    lines_df = lines_df.filter(
        (F.to_date("landed_at") == run_date) & (F.col("file_name") == FEED_FILE)
    )
    paths = list_archived_files(lines_df)
    report_rows = []
    for batch_number in range(1, num_batches + 1):
        landing_zone.land_feed(
            lines_df.filter(
                archived_path().isin(paths[batch_number - 1 :: num_batches])
            )
        )
        if batch_number == 3:
            feed_to_bronze(landing_zone, warehouse).awaitTermination()
        if run_date:
            DailyLoad(warehouse, landing_zone).run(run_date)
        tables = (warehouse.schedule, warehouse.location, warehouse.fact)
        counts = run_concurrently(spark, *(table.rows().count for table in tables))
        report_rows += [
            (batch_number, table.name, count) for table, count in zip(tables, counts)
        ]
    return create_local_dataframe(
        spark, report_rows, "wave int, table_name string, row_count bigint"
    )
