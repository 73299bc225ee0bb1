"""Streaming jobs over bronze schedule records: deduplication, stop counts and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType

from railstar.functions.columns import list_length
from railstar.functions.keys import content_digest
from railstar.operators.calendar import count_per_day
from railstar.operators.star import join_dimension
from railstar.plans.fact import join_date_keys, build_weekly_stops, clip_to_calendar
from railstar.plans.mart import get_location_names, filter_timed_stops
from railstar.schemas import (
    LOAD_DATE,
    LOAD_DATE_SCHEMA,
    SCHEDULE_HEADER,
    SCHEDULE_VALIDITY,
    SEGMENT_SCHEMA,
    STOP_LIST,
    lowercase_field_names,
    record,
)
from railstar.streaming import batches
from railstar.tables.partitioned import PartitionedTable
from railstar.workspace import intermediate_results

_CONTENT_SCHEMA = record(
    *SCHEDULE_HEADER,
    *SCHEDULE_VALIDITY,
    schedule_segment=lowercase_field_names(SEGMENT_SCHEMA),
)

DISTINCT_SCHEDULES_SCHEMA = record(
    _CONTENT_SCHEMA, LOAD_DATE_SCHEMA, digest=BinaryType()
)
LOAD_COUNTS_SCHEMA = record(
    record(load_date=DateType(), schedule_date=DateType()),
    "location",
    stops_count=LongType(),
)
_VOLUME_MEASURES = ("records", "late_records", "cancellations", "stops")
EXTRACTION_VOLUMES_SCHEMA = record(
    record(window_date=DateType(), window_hour=IntegerType()),
    "atoc_code",
    **dict.fromkeys(_VOLUME_MEASURES, LongType()),
)


def append_distinct_schedules(
    stream_df: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate schedules and append the new ones to a ``DISTINCT_SCHEDULES_SCHEMA`` table.

    Duplicates can arrive years late, so no watermark could bound a state store. The table's digest
    column serves as the state instead. This also lets each task drop duplicates before the shuffle,
    which streaming deduplication doesn't do. When a batch is small enough, its digests are
    broadcast-joined against that column to avoid shuffling the history.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_df = batch_df.dropDuplicates(["digest"])
        with intermediate_results(table.spark) as materialize:
            if table.days():
                new_df = materialize(new_df)
                digests_df = materialize(new_df.select("digest"))
                history_df = table.read().select("digest")
                duplicates_df = join_dimension(
                    history_df, digests_df, "digest", "left_semi"
                )
                new_df = join_dimension(
                    new_df, materialize(duplicates_df), "digest", "left_anti"
                )
            table.append_once(new_df, batch_name, clustered=True)

    digest = content_digest(*_CONTENT_SCHEMA.names).alias("digest")
    schedules_df = stream_df.select(*_CONTENT_SCHEMA.names, LOAD_DATE, digest)
    return batches.start(schedules_df, write_batch, checkpoint, interval=interval)


def count_stops(
    stream_df: DataFrame,
    dates_df: DataFrame,
    locations_df: DataFrame,
    statuses_df: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a ``LOAD_COUNTS_SCHEMA`` table partitioned by ``load_date``."""
    *group_cols, count_col = LOAD_COUNTS_SCHEMA.names

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        stops_df = build_weekly_stops(
            clip_to_calendar(batch_df, dates_df),
            locations_df,
            statuses_df,
            ["load_date"],
        )
        enriched_df = join_dimension(
            filter_timed_stops(stops_df),
            get_location_names(locations_df),
            "location_key",
        )
        daily_counts_df = count_per_day(
            enriched_df, ["load_date", "location"], "schedule_date", count_col
        )
        increments_df = join_date_keys(daily_counts_df, dates_df).select(
            *group_cols, count_col
        )
        batches.add_to_totals(table, increments_df, [count_col], batch_name)

    projected_df = stream_df.select(
        F.col(LOAD_DATE).alias("load_date"),
        "train_status",
        *SCHEDULE_VALIDITY,
        "schedule_segment",
    )
    return batches.start(projected_df, write_batch, checkpoint, interval=interval)


def aggregate_extraction_volumes(df: DataFrame) -> DataFrame:
    """Count records, late records, cancellations and stops per operator and extraction hour.

    A record is late if it was loaded on a later day than it was extracted.
    """
    extraction_date = F.to_date("extracted_at")
    grouped = df.groupBy(
        extraction_date.alias("window_date"),
        F.hour("extracted_at").alias("window_hour"),
        "atoc_code",
    )
    return grouped.agg(
        F.count("*").alias("records"),
        F.count_if(F.col(LOAD_DATE) > extraction_date).alias("late_records"),
        F.count_if(F.col("cif_stp_indicator") == "C").alias("cancellations"),
        F.sum(list_length(f"{STOP_LIST}.location_type")).alias("stops"),
    )


def monitor_extractions(
    stream_df: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update an ``EXTRACTION_VOLUMES_SCHEMA`` table partitioned by ``window_date``.

    There is no watermark, because it would drop the late records being monitored. The table is the
    only state, and a late record causes a rewrite of its date partition.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batches.add_to_totals(
            table, aggregate_extraction_volumes(batch_df), _VOLUME_MEASURES, batch_name
        )

    # Column pruning isn't pushed down through foreachBatch, so prune the nested stop fields here.
    stops = F.arrays_zip(F.col(f"{STOP_LIST}.location_type").alias("location_type"))
    segment = F.struct(stops.alias("schedule_location")).alias("schedule_segment")
    projected_df = stream_df.select(
        "extracted_at", LOAD_DATE, "atoc_code", "cif_stp_indicator", segment
    )
    return batches.start(projected_df, write_batch, checkpoint, interval=interval)
