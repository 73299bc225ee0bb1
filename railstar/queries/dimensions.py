"""Merge the bronze loads into the stored dimensions in load date order."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.concurrency import run_concurrently
from railstar.operators.calendar import distinct_days
from railstar.plans.custom import table_job
from railstar.plans.dimensions import Dimension, build_dimension_job, get_merge_run
from railstar.plans.jobs import Run
from railstar.plans.restore import restore
from railstar.queries.common import (
    LOCATION_COLUMNS,
    LOCATION_KEY,
    create_scratch_warehouse,
    with_stored_key,
)
from railstar.schemas import LOAD_DATE, STOP_LIST, SURROGATE_KEY
from railstar.sources.exports import read_export, read_exports
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from railstar.workspace import materialize


def _merge_loads(
    dimension: Dimension, bronze: PartitionedTable, stored: DataFrame
) -> DataFrame:
    job = build_dimension_job(dimension, bronze)
    for load_date in bronze.days():
        job.run(Run.of(load_date))
    columns = [name for name in stored.columns if name != SURROGATE_KEY]
    return with_stored_key(dimension.rows().select(*columns, SURROGATE_KEY), stored)


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the location dimension, updating the load date on every row."""
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_locations", "location_records")
    stored = read_export(spark, data_dir, "stored_locations")
    return _merge_loads(warehouse.dim_location, warehouse.location, stored)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the date dimension; rows keep their last-seen load date."""
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_dates", "date_records")
    stored = read_export(spark, data_dir, "stored_dates")
    return _merge_loads(warehouse.dim_date, warehouse.date, stored)


def dim_train_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the status dimension; rows keep their last-seen load date."""
    warehouse = create_scratch_warehouse(spark)
    restore(warehouse, data_dir, "stored_statuses", "status_records")
    stored = read_export(spark, data_dir, "stored_statuses")
    return _merge_loads(warehouse.dim_train_status, warehouse.train_status, stored)


def dimension_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each load failing between publishing and saving the copy, then restart it.

    Returns, for each location, the load date it was inserted on, the number of distinct surrogate
    keys published for it, and whether the final copy matches the table.
    """
    exports = read_exports(spark, data_dir, "stored_locations", "location_records")
    stored, records = (df.dropna(subset=LOCATION_KEY) for df in exports)
    warehouse = create_scratch_warehouse(spark)
    dimension = warehouse.dim_location
    bronze = warehouse.location
    run_concurrently(
        spark, lambda: dimension.adopt(stored), lambda: bronze.append(records)
    )

    def select_keys(df: DataFrame, load_date: date | None) -> DataFrame:
        seen_on = F.lit(load_date).cast("date").alias("seen_on")
        return df.select(*LOCATION_KEY, SURROGATE_KEY, seen_on)

    key_snapshots = [select_keys(stored, None)]
    for load_date in bronze.days():
        dimension.publish(
            get_merge_run(Run.of(load_date), bronze), bronze.read_days(load_date)
        )
        key_snapshots.append(materialize(select_keys(dimension.rows(), load_date)))
        reopened = warehouse.reopened()
        build_dimension_job(reopened.dim_location, reopened.location).run(
            Run.of(load_date)
        )
        key_snapshots.append(materialize(select_keys(dimension.rows(), load_date)))

    key_history = (
        reduce(DataFrame.union, key_snapshots)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.when(F.every(F.col("seen_on").isNotNull()), F.min("seen_on")).alias(
                "inserted_on"
            ),
            F.count_distinct(SURROGATE_KEY).cast("int").alias("keys_seen"),
        )
    )
    published = dimension.rows().withColumn("published", F.struct("*"))
    copied = dimension.copy.read().select(*LOCATION_KEY, F.struct("*").alias("copied"))
    copy_matches = F.col("published").eqNullSafe(F.col("copied")).alias("copy_agrees")
    joined = published.join(copied, LOCATION_KEY, "left").join(
        key_history, LOCATION_KEY
    )
    return joined.select(*LOCATION_COLUMNS, "inserted_on", "keys_seen", copy_matches)


def location_late_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert placeholders for late-arriving locations, referenced before the feed lists them.

    Returns each referenced location missing from the stored dimension with its state: listed on
    time, completed later under its placeholder's surrogate key, or still a placeholder.
    """
    schedules, records, stored = read_exports(
        spark, data_dir, "schedule_records", "location_records", "stored_locations"
    )
    stops = schedules.select(
        LOAD_DATE, F.explode(f"{STOP_LIST}.tiploc_code").alias("tiploc_code")
    )
    referenced = materialize(stops.dropna().distinct())
    listed = records.dropna(subset=LOCATION_KEY)

    dimension = create_scratch_warehouse(spark).dim_location
    dimension.adopt(stored.dropna(subset=LOCATION_KEY))
    load_dates = schedules.select(LOAD_DATE).union(records.select(LOAD_DATE))
    for load_date in distinct_days(load_dates, LOAD_DATE):
        in_load = F.col(LOAD_DATE) == load_date
        dimension.load(
            Run.of(load_date),
            listed.filter(in_load),
            referenced=referenced.filter(in_load),
        )

    def get_first_load_dates(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*LOCATION_KEY).agg(F.min(LOAD_DATE).alias(alias))

    state = (
        F.when(F.col("first_listed").isNull(), "placeholder")
        .when(F.col("first_listed") > F.col("first_used"), "completed")
        .otherwise("on_time")
    )
    return (
        get_first_load_dates(referenced, "first_used")
        .join(stored, LOCATION_KEY, "left_anti")
        .join(get_first_load_dates(listed, "first_listed"), LOCATION_KEY, "left")
        .withColumn("state", state)
        .join(
            dimension.rows().select(*LOCATION_KEY, "description", SURROGATE_KEY),
            LOCATION_KEY,
        )
    )


def partitioned_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a location dimension partitioned by ``shard``, the last two digits of ``stanox``.

    A row whose shard changes moves to the new partition and keeps its surrogate key.
    """
    warehouse = create_scratch_warehouse(spark)
    stored = read_export(spark, data_dir, "stored_locations")
    path = f"{warehouse.root}/silver/dim_location_by_shard"
    dimension = Dimension(
        SnapshotTable(spark, path, warehouse.database, ["shard"]), LOCATION_KEY
    )

    def with_shard(records: DataFrame) -> DataFrame:
        digits = F.regexp_extract("stanox", r"[0-9]{2}\z", 0)
        return records.withColumn("shard", F.nullif(digits, F.lit("")))

    run_concurrently(
        spark,
        lambda: restore(warehouse, data_dir, "location_records"),
        lambda: dimension.adopt(with_shard(stored)),
    )
    job = table_job(dimension, {"records": warehouse.location.read_days}, with_shard)
    for load_date in warehouse.location.days():
        job.run(Run.of(load_date))
    locations = dimension.rows().select("shard", *LOCATION_COLUMNS, SURROGATE_KEY)
    return with_stored_key(locations, stored)
