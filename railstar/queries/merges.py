"""Apply the merge, deduplication and history operators to locations and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.functions.keys import deterministic_key
from railstar.operators.changes import compare_by_key, build_version_history
from railstar.operators.latest import latest_per_key
from railstar.operators.nested import explode_children
from railstar.operators.scd import scd1_merge
from railstar.operators.star import resolve_key
from railstar.queries.common import (
    LOCATION_COLUMNS,
    LOCATION_KEY,
    get_latest_load_date,
    read_latest_locations,
    stop_count,
    with_stored_key,
)
from railstar.schemas import (
    LOAD_DATE,
    LOCATION_ATTRIBUTES,
    RECORD_ORDER,
    SCHEDULE_KEY,
    STOP_LIST,
    SURROGATE_KEY,
)
from railstar.sources.exports import read_export, read_exports
from railstar.tables.snapshot import SnapshotTable
from railstar.workspace import materialize, new_scratch_path


def dedup_latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze record and the record count for each location code."""
    records = read_export(spark, data_dir, "location_records")
    history = records.select(
        *LOCATION_KEY, "record_id", LOAD_DATE, *LOCATION_ATTRIBUTES
    )
    return latest_per_key(history, LOCATION_KEY, RECORD_ORDER, count_as="rows_seen")


def scd1_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the same source twice into a new dimension; report whether surrogate keys are stable."""
    source = read_latest_locations(spark, data_dir).dropna(subset=LOCATION_KEY)
    table = SnapshotTable(spark, new_scratch_path(spark, "dimension"))
    table.publish(scd1_merge(source, table.read(), LOCATION_KEY), "first load")
    initial_keys = table.read().select(
        *LOCATION_KEY, F.col(SURROGATE_KEY).alias("first_key")
    )
    table.publish(scd1_merge(source, table.read(), LOCATION_KEY), "second load")
    key_unchanged = (
        F.col(SURROGATE_KEY).eqNullSafe(F.col("first_key")).alias("key_kept")
    )
    joined = table.read().join(initial_keys, LOCATION_KEY, "left")
    return joined.select(*LOCATION_COLUMNS, SURROGATE_KEY, key_unchanged)


def scd1_merge_value_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest locations, treating rows whose attributes are all null as absent."""
    stored = read_export(spark, data_dir, "stored_locations").drop(LOAD_DATE)
    merged = scd1_merge(
        read_latest_locations(spark, data_dir), stored, LOCATION_KEY, presence="value"
    )
    key_origin = (
        F.when(F.col(SURROGATE_KEY).isNull(), "none")
        .when(F.col("stored_key").isNull(), "fresh")
        .otherwise("kept")
    )
    return with_stored_key(materialize(merged), stored).select(
        *LOCATION_COLUMNS, SURROGATE_KEY, key_origin.alias("key_origin"), "stored_key"
    )


def scd1_merge_row_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest locations with null-safe key matching; source rows always overwrite."""
    stored = read_export(spark, data_dir, "stored_locations").drop(LOAD_DATE)
    source = read_latest_locations(spark, data_dir)
    merged = scd1_merge(
        source, stored, LOCATION_KEY, match_null_keys=True, action_as="action"
    )
    locations = materialize(merged.select(*LOCATION_COLUMNS, "action", SURROGATE_KEY))
    return with_stored_key(locations, stored)


def scd1_merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest schedule load into the earlier loads on a three-column composite key."""
    records = read_export(spark, data_dir, "schedule_records")
    is_latest_load = F.col(LOAD_DATE) == get_latest_load_date(records)
    attributes = [
        "train_status",
        "atoc_code",
        "schedule_end_date",
        "schedule_days_runs",
    ]
    valid_records = records.dropna(subset=list(SCHEDULE_KEY)).select(
        *SCHEDULE_KEY, *RECORD_ORDER, *attributes, stop_count()
    )
    source, target = (
        latest_per_key(
            valid_records.filter(predicate), SCHEDULE_KEY, RECORD_ORDER
        ).drop(LOAD_DATE)
        for predicate in (is_latest_load, ~is_latest_load)
    )
    return scd1_merge(
        source, target, SCHEDULE_KEY, surrogate_key=None, action_as="action"
    )


def scd1_merge_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schedules' platforms into those from the fact table, with no attribute columns."""
    fact, schedules, locations = read_exports(
        spark, data_dir, "stored_stops", "schedule_records", "stored_locations"
    )
    merge_keys = ["location_key", "platform"]
    platforms = (
        explode_children(schedules, STOP_LIST, ["tiploc_code", "platform"])
        .dropna()
        .distinct()
    )
    source = resolve_key(
        platforms, locations, on="tiploc_code", key_as="location_key"
    ).select(*merge_keys)
    target = fact.select(*merge_keys).dropna().distinct()
    merged = scd1_merge(
        source, target, merge_keys, surrogate_key=None, action_as="action"
    )
    return merged.replace("updated", "matched", "action")


def surrogate_key_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each schedule's natural key into a surrogate key that any job can reproduce."""
    schedules = (
        read_export(spark, data_dir, "schedule_records").groupBy(*SCHEDULE_KEY).count()
    )
    surrogate_key = deterministic_key(*SCHEDULE_KEY).alias(SURROGATE_KEY)
    return schedules.select(
        *SCHEDULE_KEY, surrogate_key, F.col("count").alias("records")
    )


def location_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, labelling locations as new, changed, unchanged or absent from the source."""
    stored = read_export(spark, data_dir, "stored_locations").select(*LOCATION_COLUMNS)
    snapshots = (
        df.dropna(subset=LOCATION_KEY)
        for df in (stored, read_latest_locations(spark, data_dir))
    )
    return compare_by_key(*snapshots, LOCATION_KEY, LOCATION_ATTRIBUTES).select(
        *LOCATION_KEY,
        "change",
        F.array_join("changed_columns", ",").alias("changed_columns"),
        F.col("old.description").alias("old_description"),
        F.col("new.description").alias("new_description"),
    )


def location_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 location history from bronze, recovering the versions that SCD1 merges discard."""
    records = read_export(spark, data_dir, "location_records").dropna(
        subset=LOCATION_KEY
    )
    latest_per_day = latest_per_key(records, [*LOCATION_KEY, LOAD_DATE], ["record_id"])
    return build_version_history(
        latest_per_day, LOCATION_KEY, LOAD_DATE, LOCATION_ATTRIBUTES
    )
