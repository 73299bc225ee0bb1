"""Tests that partitioned writes avoid sorting and do not shuffle already clustered rows."""

import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from railstar.plans.restore import restore
from railstar.schemas import record
from railstar.sources.exports import export_path
from railstar.tables.evolving import EvolvingTable
from railstar.tables.partitioned import PartitionedTable
from tests.samples import day
from tests.support import assert_rows, list_data_files, settings

SCHEMA = record(number=LongType(), day=DateType())


def make_rows_with_file_count(spark, output_dir):
    """Build a single partition of two alternating dates; the last row counts files opened so far."""
    days = [day(0), day(1)]

    def generate_batches(_):
        yield from [pa.record_batch({"number": [0] * 20_000, "day": days * 10_000})] * 2
        deadline, file_count = time.monotonic() + 60, 0
        while file_count < len(days) and time.monotonic() < deadline:
            time.sleep(0.05)
            file_count = len(list(Path(output_dir).rglob("part-*.parquet")))
        yield pa.record_batch({"number": [file_count], "day": days[:1]})

    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, SCHEMA)


def assert_written_without_sort(table):
    counts_df = table.rows().groupBy("day", "number").count()
    assert_rows(counts_df, [(day(0), 0, 20_000), (day(1), 0, 20_000), (day(0), 2, 1)])
    assert len(list_data_files(table.path)) == 2


def test_partitioned_write_streams_rows_without_sorting(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, ["day"])
    table.replace_partitions(
        make_rows_with_file_count(spark, str(tmp_path)), clustered=True
    )
    assert_written_without_sort(table)


def test_write_respects_session_config_and_preserves_session_state(spark, tmp_path):
    df = (
        spark.range(3, numPartitions=1)
        .toDF("number")
        .withColumn("day", F.lit(day(0)))
        .cache()
    )

    def write_and_get_codecs(table_name):
        table = PartitionedTable(spark, f"{tmp_path}/{table_name}", SCHEMA, ["day"])
        conf_before = spark.conf.getAll
        table.append(df, clustered=True)
        assert spark.conf.getAll == conf_before
        return [file.suffixes[-2] for file in list_data_files(table.path)]

    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
            assert write_and_get_codecs("chosen") == [".gz", ".gz"]
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert write_and_get_codecs("default") == [".zstd"]
    assert df.storageLevel.useMemory
    df.unpersist()


@pytest.mark.parametrize(("dates", "files_per_date"), [(2, 2), (6, 1)])
def test_restore_shuffles_only_to_avoid_small_files(
    warehouse, tmp_path, dates, files_per_date
):
    stops_df = warehouse.spark.range(0, 48_000, 1, 2).select(
        F.date_add(F.lit(day(0)), (F.col("id") % dates).cast("int")).alias(
            "schedule_date"
        ),
        F.md5(F.col("id").cast("string")).alias("location_key"),
    )
    stops_df.write.parquet(export_path(tmp_path, "stored_stops"))
    restore(warehouse, str(tmp_path), "stored_stops")
    assert len(list_data_files(warehouse.fact.path)) == dates * files_per_date
    agg_exprs = F.count("*"), F.sum(F.hash(*stops_df.columns))
    assert (
        warehouse.fact.rows().agg(*agg_exprs).first()
        == stops_df.agg(*agg_exprs).first()
    )


@pytest.mark.parametrize("as_batch", [False, True])
def test_bronze_appends_and_rewrites_stream_rows_without_sorting(
    spark, tmp_path, as_batch
):
    table = EvolvingTable(spark, f"{tmp_path}/table", SCHEMA, ["day"])
    df = make_rows_with_file_count(spark, str(tmp_path))
    if as_batch:
        table.write_batch(df, "merged", replacing=[day(0), day(1)], clustered=True)
    else:
        table.append(df, clustered=True)
    assert_written_without_sort(table)


def test_bytes_per_row_stays_stable_as_key_cardinality_grows(spark, tmp_path):
    def measure_bytes_per_row(num_keys):
        key_col = F.md5(F.pmod(F.hash("id"), F.lit(num_keys)).cast("string")).alias(
            "key"
        )
        table = PartitionedTable(spark, f"{tmp_path}/{num_keys}", record("key"))
        table.append(spark.range(0, 8 * num_keys, 1, 1).select(key_col), clustered=True)
        return (
            sum(file.stat().st_size for file in list_data_files(table.path))
            / table.rows().count()
        )

    assert measure_bytes_per_row(60_000) < 1.2 * measure_bytes_per_row(6_000)
