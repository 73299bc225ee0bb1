"""Size estimates for choosing query plans, and balanced repartitioning."""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.sources.inline import create_local_dataframe

# Typical Parquet row group size. Files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024

LEAST_BYTES_PER_TASK = 128 * 1024
MOST_BYTES_PER_TASK = 32 * 1024 * 1024
LEAST_ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 10_000_000
MOST_TASKS = 100_000

# A date may represent a whole week, for which a write task keeps seven files open.
MOST_DATES_PER_TASK = 12


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes for a scan, huge if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a stored table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_shuffle_hash_join(rows: DataFrame) -> bool:
    """Return whether a stored table's size per shuffle partition fits the broadcast threshold."""
    partition_bytes = (
        estimated_bytes(rows) // _get_sql_conf(rows).numShufflePartitions()
    )
    return partition_bytes <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def estimate_task_count(rows: DataFrame, *, least: int) -> int:
    """Return a task count, no lower than ``least``, that bounds the file bytes per task."""
    return max(
        least, min(ceil(estimated_bytes(rows) / MOST_BYTES_PER_TASK), MOST_TASKS)
    )


def is_large_table(rows: DataFrame) -> bool:
    """Return whether ``rows`` is known to need more than one task.

    Estimates for joins and for sources without size statistics are unreliable, so both give False.
    """
    if (
        rows.isStreaming
        or rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() > 1
    ):
        return False
    return 1 < estimate_task_count(rows, least=1) < MOST_TASKS


def ensure_parallelism(rows: DataFrame, unique: str) -> DataFrame:
    """Repartition stored ``rows`` if needed before expensive work, such as an explode.

    Inputs whose scan would use at most half of the cores are hash-partitioned on the ``unique``
    column. Larger inputs already have enough partitions, and tiny ones aren't worth a shuffle.
    """
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // LEAST_BYTES_PER_TASK)
    num_row_groups = size_bytes // ROW_GROUP_BYTES + 1
    return (
        rows.repartition(num_tasks, unique) if num_tasks >= 2 * num_row_groups else rows
    )


def repartition_by_date(rows: DataFrame, sizes: DataFrame, salt: str) -> DataFrame:
    """Shuffle ``rows`` into evenly sized partitions that each span as few dates as possible.

    ``sizes`` has two columns: a date column of ``rows`` and the expected output row count per date.
    It has only one row per date, so it is safe to collect. Dates map to consecutive offset ranges,
    the total range is split evenly, and a hash of ``salt`` gives a row's offset within its date.
    Unlike ``repartitionByRange``, this needs no sampling pass over ``rows``. Low-volume dates get
    a minimum weight so that no task receives more than ``MOST_DATES_PER_TASK`` dates.
    """
    spark = rows.sparkSession
    date_col = sizes.columns[0]
    weights = {day: max(size, 1) for day, size in sorted(sizes.collect())}
    if not weights:
        return rows
    total_weight = sum(weights.values())
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_weight // LEAST_ROWS_PER_TASK
    )
    rows_per_task = ceil(
        total_weight / max(parallelism, total_weight // MOST_ROWS_PER_TASK + 1)
    )

    # Subtract one because a partition can start and end partway through a date.
    min_weight = ceil(rows_per_task / (MOST_DATES_PER_TASK - 1))
    weights = {day: max(weight, min_weight) for day, weight in weights.items()}
    *offsets, total_weight = accumulate(weights.values(), initial=0)
    num_tasks = min(ceil(total_weight / rows_per_task), MOST_TASKS)

    offsets_df = create_local_dataframe(
        spark,
        zip(weights, offsets, weights.values()),
        f"{date_col} date, _start bigint, _length bigint",
    )
    row_offset = F.col("_start") + F.pmod(F.xxhash64(salt), "_length")
    partition_id = (row_offset / total_weight * num_tasks).cast("int")
    assigned_df = rows.join(F.broadcast(offsets_df), date_col).select(
        *rows.columns, partition_id.alias("_task")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")
