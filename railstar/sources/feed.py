"""Read the timetable feed: gzipped JSON Lines, where each object's only key is its record type."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from railstar import files
from railstar.functions.columns import with_pushdown_barrier, is_blank
from railstar.functions.json import parse_json_members, parse_strict_json, may_have_key
from railstar.operators.sizing import estimated_bytes
from railstar.schemas import (
    END_TYPE,
    FEED_RECORD_SCHEMAS,
    to_table_schema,
    to_feed_schema,
    record,
)
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import LandingZone, feed_area
from railstar.sources.listing import source_file
from railstar.sources.raw_files import TRUNCATED, read_recoverable_lines
from railstar.tables.writing import unsorted_writer
from railstar.workspace import get_checkpoint_dir

log = logging.getLogger(__name__)

# Exception types that a failed Spark job can raise, depending on the cause.
JOB_FAILURES = (Py4JJavaError, PySparkException)

UNKNOWN, MALFORMED = "unknown", "malformed"

# A gzip file of this size is parsed in about a second, so it is never worth a shuffle.
SMALL_FILE_BYTES = 1024 * 1024

_LINES = "source_file string, line string, oversized boolean"


def read_lines(zone: LandingZone, day: date | None = None) -> DataFrame:
    """Read one day's feed files, or all, with ``read_files``. A missing directory gives no rows."""
    return read_files(zone, zone.feed_files(day))


def read_files(zone: LandingZone, paths: Sequence[str]) -> DataFrame:
    """Read ``paths``, relative to the landing zone, into ``source_file`` and ``line`` columns.

    Gzip is not splittable, so a file larger than half the input bytes per core would cause a
    straggler task. Its lines are flagged as ``oversized`` for ``repartition_large_files``.
    """
    if not paths:
        return create_local_dataframe(zone.spark, [], _LINES)
    if hidden_paths := [
        path for path in paths if not files.is_visible(path.rpartition("/")[2])
    ]:
        raise ValueError(f"Spark would pass over {hidden_paths[0]} because of its name")
    reader = zone.spark.read.option("recursiveFileLookup", True)
    raw_df = reader.text([files.literal(f"{zone.root}/{path}") for path in paths])
    bytes_per_core = (
        estimated_bytes(raw_df) // zone.spark.sparkContext.defaultParallelism
    )
    is_oversized = F.col("_metadata.file_size") > max(
        bytes_per_core // 2, SMALL_FILE_BYTES
    )
    line = F.col("value").alias("line")
    return raw_df.select(
        source_file(zone.spark, zone.root), line, is_oversized.alias("oversized")
    )


def is_read_failure(error: Exception) -> bool:
    """Return whether a job failed because one of its input files couldn't be read."""
    return "FAILED_READ_FILE" in str(error)


def repartition_large_files(lines: DataFrame) -> DataFrame:
    """Rebalance lines from oversized files across executors without shuffling the other files.

    Each line first gets a unique ``record_id`` that increases monotonically within its file. The
    size filter is applied during file listing, so each file is still read only once.
    """
    base_id = F.monotonically_increasing_id() * 2
    small_file_lines = lines.filter("NOT oversized").withColumn("record_id", base_id)
    large_file_lines = lines.filter("oversized").withColumn("record_id", base_id + 1)
    return small_file_lines.union(large_file_lines.hint("rebalance", "record_id")).drop(
        "oversized"
    )


@dataclass(frozen=True)
class StagedFeed:
    """Records from ``paths``, staged by record type so that each file is decompressed only once.

    A record is a non-null top-level JSON member. ``kinds`` holds the declared record types present.
    """

    paths: list[str]
    kinds: set[str]
    members: DataFrame

    def records(self, record_type: str) -> DataFrame | None:
        """Return the records of ``record_type``, or None if there are none.

        The columns include ``content``, ``is_object``, ``source_file`` and ``record_id``.
        """
        partition = record_type if record_type in FEED_RECORD_SCHEMAS else UNKNOWN
        df = self.members.filter(
            (F.col("kind") == partition) & (F.col("record_type") == record_type)
        )
        is_absent = partition not in self.kinds or (
            partition == UNKNOWN and df.isEmpty()
        )
        return None if is_absent else df.drop("kind", "record_type")

    def object_types(self, limit: int) -> list[str]:
        """List the object-valued record types, declared or not; raise if more than ``limit``."""
        type_rows = (
            self.members.filter("is_object")
            .select("record_type")
            .distinct()
            .take(limit + 1)
        )
        if len(type_rows) > limit:
            raise ValueError(f"the feed has more than {limit} record types")
        return sorted(row.record_type for row in type_rows)

    def latest_extractions(self) -> list[str]:
        """Return the path of the latest file with an EOF marker for each area."""
        eof_markers = self.records(END_TYPE)
        if eof_markers is None:
            return []
        complete_files = eof_markers.filter("is_end")
        latest_files = complete_files.groupBy(feed_area("source_file")).agg(
            F.max("source_file").alias("path")
        )
        return sorted(row.path for row in latest_files.collect())


@contextmanager
def unpack(
    zone: LandingZone, paths: Sequence[str], *, skip_truncated: bool = False
) -> Iterator[StagedFeed]:
    """Read feed files once and stage them in the checkpoint directory until the context exits.

    ``skip_truncated`` skips downloads with a truncated gzip stream and logs a warning. Files are
    checked for truncation only after a read fails; any other failure is re-raised.
    """
    with files.staging_folder(
        zone.spark, get_checkpoint_dir(zone.spark)
    ) as staging_dir:
        try:
            staged_feed = _stage_feed(zone, paths, f"{staging_dir}/all")
        except JOB_FAILURES as error:
            truncated_paths = (
                _find_truncated_files(zone, paths)
                if skip_truncated and is_read_failure(error)
                else []
            )
            if not truncated_paths:
                raise
            log.warning(
                "passing over feed files that were cut short: %s",
                ", ".join(truncated_paths),
            )
            staged_feed = _stage_feed(
                zone, sorted(set(paths) - set(truncated_paths)), f"{staging_dir}/whole"
            )
        yield staged_feed


def _stage_feed(
    zone: LandingZone, paths: Sequence[str], staging_dir: str
) -> StagedFeed:
    key = F.col("key")
    is_eof = parse_strict_json("line", record(**{END_TYPE: BooleanType()}))[END_TYPE]
    members = (
        repartition_large_files(read_files(zone, paths))
        .select("*", F.inline(parse_json_members("line")))
        .filter("value IS NOT NULL")
        .select(
            key.alias("record_type"),
            F.col("value").alias("content"),
            "is_object",
            F.when(key == END_TYPE, is_eof).alias("is_end"),
            "source_file",
            "record_id",
            F.when(key.isin(*FEED_RECORD_SCHEMAS), key)
            .otherwise(UNKNOWN)
            .alias("kind"),
        )
    )
    with unsorted_writer(members) as writer:
        writer.partitionBy("kind").parquet(staging_dir)
    partitions = {
        files.parse_partition_values(name)["kind"]
        for name in files.names(zone.spark, staging_dir)
    }
    staged_df = zone.spark.read.schema(members.schema).parquet(
        files.literal(staging_dir)
    )
    return StagedFeed(list(paths), partitions, staged_df)


def _find_truncated_files(zone: LandingZone, paths: Sequence[str]) -> list[str]:
    truncated_df = read_recoverable_lines(zone.spark, zone.root, paths).filter(
        F.col("fault") == TRUNCATED
    )
    return sorted(row.source_file for row in truncated_df.collect())


def parse_json_content(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``content`` into the columns of ``schema``, followed by the lineage columns.

    A value that is not a JSON object still produces a row, with all parsed fields null.
    """
    content = F.when(F.col("is_object"), F.col("content")).otherwise("{}")
    fields = F.from_json(content, to_feed_schema(schema)).cast(schema)
    parsed = records.select(
        with_pushdown_barrier(fields=fields), "source_file", "record_id"
    )
    return parsed.select("fields.*", "source_file", "record_id")


def parse_records(lines: DataFrame, record_type: str) -> DataFrame:
    """Parse one record type's declared fields directly from ``lines`` into lowercase columns.

    Each record includes ``source_file`` and ``record_id``. A text search filters out lines that
    cannot match the type before they are repartitioned or parsed.
    """
    matching_members = F.filter(
        parse_json_members("line"), lambda member: member.key == record_type
    )
    members = repartition_large_files(
        lines.filter(may_have_key("line", record_type))
    ).select("*", F.inline(matching_members))
    records = members.withColumnRenamed("value", "content").filter(
        "content IS NOT NULL"
    )
    return parse_json_content(
        records, to_table_schema(FEED_RECORD_SCHEMAS[record_type])
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the ``record_type``, ``content`` and lineage columns of each non-blank line.

    The type is the first declared one with a non-null value, and the content is that value's JSON.
    Other objects are ``unknown`` and all remaining lines are ``malformed``; both use the raw line
    as their content.
    """
    values = F.col("values")
    parsed = lines.filter(~is_blank("line")).select(
        "*",
        with_pushdown_barrier(
            values=parse_strict_json("line", record(*FEED_RECORD_SCHEMAS))
        ),
    )
    record_type = F.coalesce(
        *(F.when(values[name].isNotNull(), name) for name in FEED_RECORD_SCHEMAS),
        F.when(values.isNotNull(), UNKNOWN).otherwise(MALFORMED),
    )
    content = F.coalesce(*(values[name] for name in FEED_RECORD_SCHEMAS), "line")
    return parsed.select(
        record_type.alias("record_type"),
        content.alias("content"),
        "source_file",
        "record_id",
    )
