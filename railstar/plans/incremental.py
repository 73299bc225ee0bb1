"""Two strategies for updating stop counts incrementally, without a daily full fact table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from railstar import files
from railstar.functions.columns import any_not_null
from railstar.operators.sizing import estimate_task_count
from railstar.operators.star import star_sum
from railstar.plans.jobs import Job, Run
from railstar.plans.mart import (
    count_daily_stops,
    get_mart_dimensions,
    refresh_mart,
    overwrite_count_partitions,
)
from railstar.plans.warehouse import Warehouse
from railstar.schemas import DAILY_COUNTS_SCHEMA, STOP_TIMES, record
from railstar.tables.partitioned import PartitionedTable

INCREMENTAL_COUNTS_SCHEMA = record(DAILY_COUNTS_SCHEMA, run_number=IntegerType())
KEY_COUNTS_SCHEMA = record(
    "schedule_date_key",
    "location_key",
    schedule_date=DateType(),
    stops_count=LongType(),
)

# Dates are aggregated in spans. Longer spans give smaller files; more spans give a larger plan.
_DAYS_PER_SPAN = 14
_SPANS_PER_WRITE = 16


@dataclass(frozen=True)
class IncrementalMart:
    """Daily stop counts, loaded incrementally using the last processed date as a high-water mark.

    Assumes historical fact partitions never change. If they can, use ``FactSummary`` instead.
    """

    table: PartitionedTable

    def progress(self) -> tuple[int, date | None]:
        """Return the number of runs that found new dates and the last processed date."""
        markers = files.names(self.table.spark, self._progress_folder)
        return len(markers), date.fromisoformat(markers[-1]) if markers else None

    def extend(
        self, fact: PartitionedTable, locations: DataFrame, *, through: date = date.max
    ) -> list[date]:
        """Write counts for new dates up to and including ``through``, and return those dates.

        Progress is saved after the write, so an interrupted run is safe to retry.
        """
        run_count, watermark = self.progress()
        new_days = [
            day
            for day in fact.days()
            if (watermark is None or day > watermark) and day <= through
        ]
        if new_days:
            counts = count_daily_stops(fact.read_days(*new_days), locations)
            overwrite_count_partitions(
                self.table,
                counts.withColumn("run_number", F.lit(run_count + 1)),
                locations,
            )
            files.touch(
                self.table.spark, f"{self._progress_folder}/{new_days[-1].isoformat()}"
            )
        return new_days

    @property
    def _progress_folder(self) -> str:
        return f"{self.table.path}_progress"


def count_stops_by_key(fact: DataFrame) -> DataFrame:
    """Count timed stops per date and surrogate key pair in ``fact``, including zero counts."""
    *group_cols, count_col = KEY_COUNTS_SCHEMA.names
    return fact.groupBy(*group_cols).agg(
        F.count_if(any_not_null(STOP_TIMES)).alias(count_col)
    )


@dataclass(frozen=True)
class FactSummary:
    """An aggregate table of timed stops per date and surrogate keys, stored next to the fact table.

    Surrogate keys are immutable, so a date is only recomputed when its partition is rewritten,
    and the mart can be derived from the summary even after locations are renamed.
    """

    fact: PartitionedTable

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.fact.path}_summary"
        return PartitionedTable(
            self.fact.spark, path, KEY_COUNTS_SCHEMA, ["schedule_date"]
        )

    def update(self) -> list[date]:
        """Aggregate the fact partitions that changed since the last update and return their dates.

        Emptied or deleted partitions are removed from the summary. Partition versions are
        checkpointed after the write, so an interrupted update is safe to retry.
        """
        spark = self.fact.spark
        checkpoint_dir = f"{self.table.path}/_seen"
        checkpoints = files.names(spark, checkpoint_dir)
        previous_versions = (
            files.read_json(spark, f"{checkpoint_dir}/{checkpoints[-1]}")
            if checkpoints
            else {}
        )
        current_versions = {
            str(day): self.fact.version(day) for day in self.fact.days()
        }
        changed_days = (
            day
            for day in current_versions | previous_versions
            if current_versions.get(day) != previous_versions.get(day)
        )
        if stale_days := sorted(map(date.fromisoformat, changed_days)):
            stale_versions = {
                day: self.table.version(day)
                for day in set(stale_days) & set(self.table.days())
            }
            days_to_recompute = [
                day for day in stale_days if str(day) in current_versions
            ]
            for batch in _chunk_dates(
                days_to_recompute, _DAYS_PER_SPAN * _SPANS_PER_WRITE
            ):
                self._count(batch)
            if days_to_clear := [
                day
                for day, old_version in stale_versions.items()
                if self.table.version(day) == old_version
            ]:
                self.table.empty_days(days_to_clear)
            files.write_json(
                spark,
                f"{checkpoint_dir}/{files.generate_sortable_name()}.json",
                current_versions,
            )
        return stale_days

    def stops_count(self, dates: DataFrame, locations: DataFrame) -> DataFrame:
        """Compute the mart from the summary, matching a full rebuild as of the last ``update``."""
        counts = self.table.rows().filter(F.col("stops_count") > 0)
        return star_sum(
            counts, get_mart_dimensions(dates, locations), measure="stops_count"
        )

    def _count(self, days: Sequence[date]) -> None:
        """Recompute and overwrite the counts for ``days`` with a single shuffle.

        Each span is aggregated separately. Its tasks get an even share of the locations and only a
        few dates each, so the counts can be written without repartitioning by date.
        """
        span_dfs = (
            self.fact.read_days(*span) for span in _chunk_dates(days, _DAYS_PER_SPAN)
        )
        count_dfs = (
            count_stops_by_key(df).coalesce(estimate_task_count(df, least=2))
            for df in span_dfs
        )
        self.table.replace_partitions(
            reduce(DataFrame.union, count_dfs), clustered=True
        )


def _chunk_dates(days: Sequence[date], chunk_size: int) -> list[Sequence[date]]:
    return [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]


def summarized_mart_job(warehouse: Warehouse, *upstream: Job) -> Job:
    """Create an incremental variant of ``mart_job`` that reads and writes only changed dates."""
    summary = FactSummary(warehouse.fact)

    def load(_: Run, dates: DataFrame, locations: DataFrame) -> None:
        summary.update()
        refresh_mart(warehouse.mart, summary.stops_count(dates, locations))

    inputs = {
        "dates": lambda _: warehouse.dim_date.read(),
        "locations": lambda _: warehouse.dim_location.read(),
    }
    return Job(warehouse.mart.name, inputs, load, upstream)
