"""The daily pipeline, from the landing zone to the data mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from railstar.concurrency import run_concurrently
from railstar.plans.bronze import feed_job, build_upload_job
from railstar.plans.dimensions import build_dimension_job
from railstar.plans.fact import build_fact_job
from railstar.plans.incremental import summarized_mart_job
from railstar.plans.jobs import Job, Outcome, Run, run_jobs, resolve_dependencies
from railstar.plans.mart import mart_job
from railstar.plans.warehouse import FACT_TABLE, MART_TABLE, Warehouse
from railstar.schemas import LOCATION_TYPE, SCHEDULE_TYPE
from railstar.sources.landing import DATES_FILE, TRAIN_STATUS_FILE, LandingZone

Outcomes = dict[date, dict[str, Outcome]]


class DailyLoad:
    """The pipeline that loads ``warehouse`` from ``zone``; ``jobs`` maps table names to jobs.

    ``latest_extraction_only`` loads a day's schedules from only its latest complete extraction, so
    a second download doesn't duplicate fact rows, and skips truncated downloads.
    ``summarize_fact`` builds the mart from a ``FactSummary``, which is worthwhile once the fact
    table holds far more dates than a load overwrites.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        zone: LandingZone,
        *,
        latest_extraction_only: bool = False,
        summarize_fact: bool = False,
    ) -> None:
        build_feed_job = partial(
            feed_job,
            skip_truncated=latest_extraction_only,
            discover_fields=warehouse.discover_fields,
        )
        schedule = build_feed_job(
            warehouse.schedule,
            zone,
            SCHEDULE_TYPE,
            replace=True,
            latest_extraction_only=latest_extraction_only,
        )
        location = build_feed_job(
            warehouse.location, zone, LOCATION_TYPE, replace=False
        )
        calendar = build_upload_job(warehouse.date, zone, DATES_FILE)
        train_status = build_upload_job(warehouse.train_status, zone, TRAIN_STATUS_FILE)

        dim_location = build_dimension_job(
            warehouse.dim_location, warehouse.location, location
        )
        dim_date = build_dimension_job(warehouse.dim_date, warehouse.date, calendar)
        dim_status = build_dimension_job(
            warehouse.dim_train_status, warehouse.train_status, train_status
        )
        fact = build_fact_job(warehouse, schedule, dim_location, dim_date, dim_status)
        build_mart_job = summarized_mart_job if summarize_fact else mart_job
        mart = build_mart_job(warehouse, fact, dim_date, dim_location)

        self.warehouse = warehouse
        self.zone = zone
        self.jobs: dict[str, Job] = {
            job.name: job for job in resolve_dependencies([mart])
        }

    def run(
        self,
        day: date,
        tables: Sequence[str] = (MART_TABLE,),
        *,
        upstream: bool = True,
        again: bool = False,
    ) -> dict[str, Outcome]:
        """Load ``tables`` for run date ``day``, after their dependencies if ``upstream`` is set.

        Tables already completed for the day are skipped, so the same call resumes an interrupted
        run. It also picks up feed files that have since landed or been streamed, and refreshes
        their downstream tables. ``again`` forces a full rerun.
        """
        if unknown_tables := sorted(set(tables) - set(self.jobs)):
            raise ValueError(
                f"unknown tables {unknown_tables}; choose from {list(self.jobs)}"
            )
        run = Run.again(day) if again else Run.of(day)
        target_jobs = [self.jobs[name] for name in tables]
        return run_jobs(target_jobs, run, self.warehouse.run_log, upstream=upstream)

    def load_bronze(self, days: Sequence[date], tables: Sequence[str] = ()) -> Outcomes:
        """Load the given bronze tables (all by default) for several days.

        Days are loaded concurrently because their bronze loads are independent and one day's few
        gzip files can't saturate a cluster.
        """
        bronze_tables = [table.name for table in self.warehouse.bronze_tables]
        if invalid_tables := sorted(set(tables) - set(bronze_tables)):
            raise ValueError(
                f"{invalid_tables} aren't bronze tables; choose from {bronze_tables}"
            )
        runs = (partial(self.run, day, tables or bronze_tables) for day in days)
        return dict(zip(days, run_concurrently(self.warehouse.spark, *runs)))

    def load_days(self, days: Sequence[date]) -> Outcomes:
        """Load bronze for all ``days``, then the dimensions and fact table in date order."""
        outcomes = self.load_bronze(sorted(days))
        silver_tables = [
            *(dimension.name for dimension in self.warehouse.dimensions),
            FACT_TABLE,
        ]
        for day in outcomes:
            outcomes[day] |= self.run(day, silver_tables, upstream=False)
        return outcomes

    def catch_up(self, start: date, end: date) -> Outcomes:
        """Backfill bronze and silver for an inclusive date range, then refresh the mart once."""
        if start > end:
            raise ValueError(f"the range starts on {start}, after its end on {end}")
        outcomes = self.load_days(
            [start + timedelta(n) for n in range((end - start).days + 1)]
        )
        outcomes[end] |= self.run(end, [MART_TABLE], upstream=False, again=True)
        return outcomes
