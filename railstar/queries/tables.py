"""Jobs for custom tables in addition to the warehouse's nine built-in tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from railstar.operators.calendar import distinct_days
from railstar.plans.custom import table_job
from railstar.plans.jobs import Run, run_jobs
from railstar.queries.common import create_scratch_warehouse, stop_count
from railstar.schemas import LOAD_DATE
from railstar.sources.exports import read_export
from railstar.tables.partitioned import PartitionedTable


def unpartitioned_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's schedules to a log table that uses the default settings.

    Runs every load date, reruns the last one (which appends its rows a second time), and finally
    runs a date with no input (which appends nothing).
    """
    schedules = read_export(spark, data_dir, "schedule_records")
    warehouse = create_scratch_warehouse(spark)
    load_dates = distinct_days(schedules, LOAD_DATE)

    def read_daily_load(day: date) -> DataFrame | None:
        return (
            schedules.filter(schedules[LOAD_DATE] == day) if day in load_dates else None
        )

    def build_log_entries(records: DataFrame) -> DataFrame:
        train_columns = ("cif_train_uid", "cif_stp_indicator", "atoc_code")
        validity_columns = ("schedule_start_date", "schedule_end_date")
        return records.select(
            "record_id", LOAD_DATE, *train_columns, *validity_columns, stop_count()
        )

    if not load_dates:
        return build_log_entries(schedules)
    log_table = PartitionedTable(spark, f"{warehouse.root}/logs/schedules")
    job = table_job(log_table, {"records": read_daily_load}, build_log_entries)
    for run in [
        *map(Run.of, load_dates),
        Run.again(load_dates[-1]),
        Run.of(load_dates[-1] + timedelta(1)),
    ]:
        run_jobs([job], run, warehouse.run_log)
    return log_table.rows()
