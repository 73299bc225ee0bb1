"""List, audit and split the feed files before ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.analytics.audits import (
    audit_files,
    find_invalid_associations,
    profile_field_usage,
)
from railstar.operators.sizing import ensure_parallelism
from railstar.plans.demux import QUARANTINE, demux_feed
from railstar.queries.common import create_landing_zone_with_feed
from railstar.schemas import ASSOCIATION_TYPE, LOAD_DATE, SCHEDULE_TYPE
from railstar.sources.exports import read_export
from railstar.sources.feed import parse_records, read_lines
from railstar.sources.landing import FEED_FILE, landing_day
from railstar.sources.listing import list_files
from railstar.workspace import new_scratch_path


def feed_demux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into record-type and quarantine tables; count rows by load date and type."""
    zone, _ = create_landing_zone_with_feed(spark, data_dir)
    tables = demux_feed(zone, new_scratch_path(spark, "records"))
    quarantined = tables.pop(QUARANTINE).rows().select(LOAD_DATE, "record_type")
    record_dfs = (
        table.rows().select(LOAD_DATE, F.lit(name)) for name, table in tables.items()
    )
    combined = reduce(DataFrame.union, record_dfs, quarantined)
    return combined.groupBy(LOAD_DATE, "record_type").agg(
        F.count("*").alias("row_count")
    )


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three landing zone listings: recursive, filtered by feed name, and non-recursive."""
    zone, _ = create_landing_zone_with_feed(spark, data_dir)
    is_feed = F.col("path").rlike(r"rail_data\.gz$")
    listing_type = F.explode(
        F.when(is_feed, F.lit(["all", "feed"])).otherwise(F.lit(["all"]))
    )
    recursive_files = list_files(spark, zone.root, recursive=True).select(
        listing_type.alias("listing"), "path"
    )
    return recursive_files.union(
        list_files(spark, zone.root).select(F.lit("flat"), "path")
    )


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed files of any name for malformed lines and a missing header or EOF record."""
    zone, _ = create_landing_zone_with_feed(spark, data_dir)
    return audit_files(zone, zone.feed_files(any_name=True))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record type's fields per day to detect schema drift."""
    lines = read_export(spark, data_dir, "feed_lines").filter(
        F.col("file_name") == FEED_FILE
    )
    dated_lines = lines.withColumn("landing_day", F.to_date("landed_at"))
    return profile_field_usage(ensure_parallelism(dated_lines, "line_id"))


def feed_association_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find associations referencing an unknown train or a location where the train doesn't call."""
    zone, _ = create_landing_zone_with_feed(spark, data_dir)
    lines = read_lines(zone)
    associations, schedules = (
        parse_records(lines, record_type).withColumn(
            "landing_day", landing_day("source_file")
        )
        for record_type in (ASSOCIATION_TYPE, SCHEDULE_TYPE)
    )
    return find_invalid_associations(associations, schedules)
