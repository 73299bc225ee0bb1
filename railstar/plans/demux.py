"""Split the mixed feed into one table per record type, reading each file once."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar import files
from railstar.concurrency import run_concurrently
from railstar.schemas import FEED_RECORD_SCHEMAS, LOAD_DATE, to_table_schema
from railstar.sources import feed
from railstar.sources.discovery import discover_schema
from railstar.sources.landing import LandingZone, day_of_path, landing_day
from railstar.tables.evolving import EvolvingTable
from railstar.workspace import get_checkpoint_dir

QUARANTINE = "quarantine"


def demux_feed(
    zone: LandingZone, root: str, day: date | None = None
) -> dict[str, EvolvingTable]:
    """Write the records for one day, or all days, to tables under ``root``; return the tables.

    Each known record type gets a table with all the fields found in its records. Unknown and
    malformed lines go to ``quarantine`` as raw text. All tables are partitioned by landing date,
    and a rerun overwrites the same partitions.
    """
    spark, paths = zone.spark, zone.feed_files(day)
    days = set(filter(None, map(day_of_path, paths)))
    classified_df = feed.classify_lines(
        feed.repartition_large_files(feed.read_files(zone, paths))
    )

    def write_table(name: str) -> EvolvingTable:
        table = EvolvingTable(spark, f"{root}/{name}", partition_by=[LOAD_DATE])
        df = (
            _get_rejected_records(staged_df)
            if name == QUARANTINE
            else _parse_typed_records(staged_df, name, table)
        )
        output_df = df.withColumn(LOAD_DATE, landing_day("source_file"))
        table.write_batch(
            output_df, files.generate_sortable_name(), replacing=days, clustered=True
        )
        return table

    with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        classified_df.write.partitionBy("record_type").parquet(staging_dir)
        staged_df = spark.read.schema(classified_df.schema).parquet(staging_dir)
        names = [*FEED_RECORD_SCHEMAS, QUARANTINE]
        return dict(
            zip(
                names,
                run_concurrently(
                    spark, *(partial(write_table, name) for name in names)
                ),
            )
        )


def _parse_typed_records(
    staged_df: DataFrame, record_type: str, table: EvolvingTable
) -> DataFrame:
    df = staged_df.filter(F.col("record_type") == record_type)
    declared_type = FEED_RECORD_SCHEMAS[record_type]
    if not isinstance(declared_type, StructType):
        value = F.col("content").try_cast(declared_type).alias(record_type.lower())
        return df.select(value, "source_file")
    df = df.withColumn("is_object", F.col("content").startswith("{"))
    schema = discover_schema(df, to_table_schema(declared_type), table.stored_schema())
    return feed.parse_json_content(df, schema).drop("record_id")


def _get_rejected_records(staged_df: DataFrame) -> DataFrame:
    rejected_df = staged_df.filter(
        F.col("record_type").isin(feed.UNKNOWN, feed.MALFORMED)
    )
    return rejected_df.select(
        "record_type", F.col("content").alias("line"), "source_file"
    )
