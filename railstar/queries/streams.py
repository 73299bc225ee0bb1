"""Replay exported tables through the streaming jobs.

Each job is stopped after every input batch and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.plans.restore import STORED_DIMENSIONS
from railstar.queries.common import (
    LOCATION_COLUMNS,
    LOCATION_KEY,
    list_archived_files,
    create_landing_zone,
    create_scratch_warehouse,
    stop_count,
    with_stored_key,
)
from railstar.schemas import (
    LOAD_DATE,
    RECORD_ORDER,
    SCHEDULE_HEADER,
    SCHEDULE_VALIDITY,
    SURROGATE_KEY,
)
from railstar.sources.exports import read_export, read_exports
from railstar.sources.landing import FEED_FILE, archived_path
from railstar.streaming import schedules
from railstar.streaming.dimensions import upsert_dimension
from railstar.streaming.feed import feed_to_bronze
from railstar.streaming.replay import replay
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from railstar.workspace import new_scratch_path


def stream_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed in two batches, stream it into bronze and count rows per load date and key."""
    lines_df = read_export(spark, data_dir, "feed_lines")
    landing_zone = create_landing_zone(spark)
    warehouse = create_scratch_warehouse(spark)
    paths = list_archived_files(lines_df.filter(F.col("file_name") == FEED_FILE))
    is_first_batch = archived_path().isin(paths[: (len(paths) + 1) // 2])
    for batch_filter in (is_first_batch, ~is_first_batch):
        landing_zone.land_feed(lines_df.filter(batch_filter))
        feed_to_bronze(landing_zone, warehouse).awaitTermination()

    def select_natural_keys(table: PartitionedTable, key_col: str) -> DataFrame:
        table_name_col = F.lit(table.name).alias("table_name")
        return table.rows().select(
            table_name_col, LOAD_DATE, F.col(key_col).alias("natural_key")
        )

    keys_df = select_natural_keys(warehouse.schedule, "cif_train_uid").union(
        select_natural_keys(warehouse.location, "tiploc_code")
    )
    return keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("row_count"))


def stream_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order location records into the stored dimension."""
    records_df, stored_locations_df = read_exports(
        spark, data_dir, "location_records", "stored_locations"
    )
    scratch_dir = new_scratch_path(spark, "stream")
    dim_location = SnapshotTable(spark, f"{scratch_dir}/dim_location")
    # Existing dimension rows get null ordering columns, so any streamed record overwrites them.
    null_order_cols = {
        name: F.lit(None).cast(records_df.schema[name].dataType)
        for name in RECORD_ORDER
    }
    dim_location.publish(
        stored_locations_df.dropna(subset=LOCATION_KEY).withColumns(null_order_cols),
        "adopted",
    )
    replay(
        records_df.select(*LOCATION_COLUMNS, *RECORD_ORDER),
        f"{scratch_dir}/inbox",
        lambda stream_df: upsert_dimension(
            stream_df,
            dim_location,
            LOCATION_KEY,
            RECORD_ORDER,
            f"{scratch_dir}/progress",
        ),
        spread_by="record_id",
    )
    locations_df = dim_location.read().select(
        *LOCATION_COLUMNS, "record_id", SURROGATE_KEY
    )
    return with_stored_key(locations_df, stored_locations_df)


def stream_stops_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stop counts per load, date and location from streamed schedules."""
    records_df, *dimension_dfs = read_exports(
        spark, data_dir, "schedule_records", *STORED_DIMENSIONS
    )
    scratch_dir = new_scratch_path(spark, "stream")
    counts_table = PartitionedTable(
        spark, f"{scratch_dir}/counts", schedules.LOAD_COUNTS_SCHEMA, ["load_date"]
    )
    replay(
        records_df,
        f"{scratch_dir}/inbox",
        lambda stream_df: schedules.count_stops(
            stream_df, *dimension_dfs, counts_table, f"{scratch_dir}/progress"
        ),
        spread_by="record_id",
    )
    return counts_table.rows()


def stream_schedule_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed schedules, since every extraction repeats the timetable."""
    scratch_dir = new_scratch_path(spark, "stream")
    deduped_table = PartitionedTable(
        spark, f"{scratch_dir}/table", schedules.DISTINCT_SCHEDULES_SCHEMA, [LOAD_DATE]
    )
    replay(
        read_export(spark, data_dir, "schedule_records"),
        f"{scratch_dir}/inbox",
        lambda stream_df: schedules.append_distinct_schedules(
            stream_df, deduped_table, f"{scratch_dir}/progress"
        ),
        spread_by="record_id",
    )
    return deduped_table.rows().select(
        *SCHEDULE_HEADER, *SCHEDULE_VALIDITY, stop_count()
    )


def stream_extraction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed volume and late-arriving records per operator and extraction hour."""
    records_df = read_export(spark, data_dir, "schedule_records")
    scratch_dir = new_scratch_path(spark, "stream")
    table_path = f"{scratch_dir}/volumes"
    volumes_table = PartitionedTable(
        spark, table_path, schedules.EXTRACTION_VOLUMES_SCHEMA, ["window_date"]
    )
    replay(
        records_df,
        f"{scratch_dir}/inbox",
        lambda stream_df: schedules.monitor_extractions(
            stream_df, volumes_table, f"{scratch_dir}/progress"
        ),
        spread_by="record_id",
    )
    return volumes_table.rows()
