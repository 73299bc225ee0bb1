"""Maintenance for daily snapshot tables: partition retention and small file compaction."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import functions as F

from railstar import files
from railstar.functions.columns import quoted
from railstar.sources.inline import create_local_dataframe
from railstar.tables.partitioned import PartitionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class PartitionSize:
    """A partition's data file count and total size in bytes."""

    files: int
    bytes: int


def get_partition_sizes(table: PartitionedTable) -> dict[date, PartitionSize]:
    """Return each date partition's size from a Spark file listing, without opening any files."""
    if not table.days():
        return {}
    files_df = table.spark.read.format("binaryFile").load(files.literal(table.path))
    sizes_df = files_df.groupBy(quoted(table.partition_by[0])).agg(
        F.count("*"), F.sum("length")
    )
    return {day: PartitionSize(*size) for day, *size in sizes_df.dropna().collect()}


def expire_partitions(table: PartitionedTable, retention_days: int) -> list[date]:
    """Remove partitions more than ``retention_days`` older than the latest; return their dates.

    Their directories move to ``<table>_replaced``. The library never deletes data written by an
    earlier run, so storage is only reclaimed by that directory's own retention policy.
    """
    if retention_days < 0:
        raise ValueError("the retention can't be negative")
    days = table.days()
    if expired_days := [day for day in days if (days[-1] - day).days > retention_days]:
        table.empty_days(expired_days)
    return expired_days


def compact(
    table: PartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions with at least twice their target file count; return their dates.

    All are rewritten in one job, with one task per output file, and swapped in with one commit. The
    2x threshold keeps a rerun from rewriting partitions that only shrank slightly in compaction.
    """
    target_file_counts = {
        day: num_files
        for day, size in sorted(get_partition_sizes(table).items())
        if size.files >= 2 * (num_files := -(-size.bytes // target_file_bytes))
    }
    if not target_file_counts:
        return []
    [date_col], df = table.partition_by, table.read_days(*target_file_counts)
    *offsets, num_tasks = accumulate(target_file_counts.values(), initial=0)
    task_ranges = zip(target_file_counts, offsets, target_file_counts.values())
    offsets_df = create_local_dataframe(
        table.spark, task_ranges, f"{quoted(date_col)} date, _first int, _files int"
    )
    partition_id = F.col("_first") + F.pmod(F.hash(*map(quoted, df.columns)), "_files")
    repartitioned_df = df.join(F.broadcast(offsets_df), date_col).repartitionById(
        num_tasks, partition_id
    )
    compacted_df = repartitioned_df.select(*map(quoted, df.columns))
    table.write_batch(
        compacted_df,
        files.generate_sortable_name(),
        replacing=target_file_counts,
        clustered=True,
    )
    return list(target_file_counts)


def maintain(
    table: PartitionedTable,
    retention_days: int,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> tuple[list[date], list[date]]:
    """Expire, then compact; return the dates of each. Interruptions never lose or duplicate rows."""
    return expire_partitions(table, retention_days), compact(table, target_file_bytes)
