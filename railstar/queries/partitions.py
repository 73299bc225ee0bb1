"""Read stored tables with partition filters."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.schemas import LOAD_DATE
from railstar.sources.exports import read_export
from railstar.tables.partitioned import PartitionedTable
from railstar.workspace import new_scratch_path

# LIKE patterns for one month, the 10th to 19th of each month through September, and one day.
DATE_PATTERNS = ("2025-02%", "2025-0_-1_", "2025-03-03")
LOAD_DATES = ["2025-03-03", "2025-03-06", "2025-03-07"]
OPERATOR_PATTERN = "K%"


def _write_partitioned_table(df: DataFrame, *partition_by: str) -> PartitionedTable:
    spark = df.sparkSession
    table = PartitionedTable(
        spark, new_scratch_path(spark, "table"), df.schema, partition_by
    )
    table.append(df)
    return table


def _union_with_labels(dfs_by_label: dict[str, DataFrame], label_col: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn(label_col, F.lit(label)) for label, df in dfs_by_label.items()),
    )


def partition_read_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and trains in the fact partitions whose date matches each of three patterns."""
    fact_table = _write_partitioned_table(
        read_export(spark, data_dir, "stored_stops"), "schedule_date"
    )
    dfs_by_pattern = {
        pattern: fact_table.rows({"schedule_date": pattern})
        for pattern in DATE_PATTERNS
    }
    return (
        _union_with_labels(dfs_by_pattern, "pattern")
        .groupBy("pattern", "schedule_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cif_train_uid").alias("trains"),
        )
    )


def partition_read_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schedules matching list and pattern filters on two partition columns.

    Also covers an unfiltered read, an empty filter list and a missing table.
    """
    table = _write_partitioned_table(
        read_export(spark, data_dir, "schedule_records"), LOAD_DATE, "atoc_code"
    )
    dfs_by_label = {
        "list": table.rows({LOAD_DATE: LOAD_DATES}),
        "both": table.rows({LOAD_DATE: LOAD_DATES, "atoc_code": OPERATOR_PATTERN}),
        "unfiltered": table.rows({}),
        "empty_list": table.rows({LOAD_DATE: []}),
        "missing": replace(table, path=new_scratch_path(spark, "unwritten")).rows(),
    }
    partition_groups = _union_with_labels(dfs_by_label, "read_name").groupBy(
        "read_name", LOAD_DATE, "atoc_code"
    )
    return partition_groups.agg(F.count("*").alias("row_count"))
