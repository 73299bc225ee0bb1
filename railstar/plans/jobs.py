"""Define jobs that each load one table, and run them in dependency order.

To add a custom table, define it with ``custom.table_job`` or with a ``Job`` whose
``upstream`` lists existing jobs, and pass it to ``run_jobs``.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from railstar import files
from railstar.concurrency import inherit_job_group

log = logging.getLogger(__name__)


class Outcome(StrEnum):
    """The final status of a job in a run."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    FINISHED_BEFORE = "finished before"


class SharedInputs(ExitStack):
    """Expensive inputs shared across jobs. Each is opened once and closed when the run ends."""

    def __init__(self) -> None:
        super().__init__()
        self._opened: dict[Hashable, Any] = {}
        self._lock = threading.Lock()

    def open(self, key: Hashable, context_manager: AbstractContextManager) -> Any:
        """Return the cached input for ``key``, entering ``context_manager`` on a cache miss."""
        with self._lock:
            if key not in self._opened:
                self._opened[key] = self.enter_context(context_manager)
            return self._opened[key]


@dataclass(frozen=True)
class Run:
    """A pipeline run for the run date ``day``. Jobs never derive this date from the system clock.

    Appends and merges are idempotent per ``name``, so a run can be restarted at any point.
    """

    day: date
    name: str
    is_repeat: bool = False
    inputs: SharedInputs | None = field(default=None, compare=False)

    def shared(
        self, key: Hashable, context_manager: AbstractContextManager
    ) -> AbstractContextManager:
        """Share ``context_manager`` so it is entered only once across jobs that run together."""
        return (
            context_manager
            if self.inputs is None
            else nullcontext(self.inputs.open(key, context_manager))
        )

    @classmethod
    def of(cls, day: date) -> Run:
        """Create the regular run for ``day``. Restarting it resumes only unfinished work."""
        return cls(day, day.isoformat())

    @classmethod
    def again(cls, day: date) -> Run:
        """Create a forced rerun for ``day``, which reloads everything and repeats any appends."""
        return cls(day, f"{day.isoformat()}-{uuid.uuid4().hex}", is_repeat=True)


@dataclass(frozen=True, eq=False)
class Job:
    """A job that loads the table ``name``.

    Attributes:
        inputs: Maps each input name to a reader that takes a run date and returns a DataFrame, or
            None if there is no data.
        load: Computes and writes the rows, given the run and the inputs as keyword arguments.
            Returns ``Outcome.SKIPPED`` if it finds no data to load.
        upstream: The jobs that write the inputs.
        overwrites_other_days: Whether a run overwrites the output of other run dates, making the
            result depend on run order.
        has_news: Returns whether a run date has unprocessed input, even if the job has finished.
        revision: Returns a version string for a run date that changes whenever any writer changes
            its rows. A new revision causes downstream jobs to rerun.
    """

    name: str
    inputs: Mapping[str, Callable[[date], DataFrame | None]]
    load: Callable[..., Outcome | None]
    upstream: Sequence[Job] = ()
    overwrites_other_days: bool = True
    has_news: Callable[[date], bool] | None = None
    revision: Callable[[date], str] | None = None

    def reading(self, **overrides: DataFrame) -> Job:
        """Return a copy of this job with the named inputs overridden by the given DataFrames."""
        if unknown_inputs := sorted(set(overrides) - set(self.inputs)):
            raise ValueError(
                f"{self.name} has the inputs {list(self.inputs)}, not {unknown_inputs}"
            )
        readers = {name: lambda _, df=df: df for name, df in overrides.items()}
        return replace(self, inputs={**self.inputs, **readers})

    def run(self, run: Run) -> Outcome:
        """Run this job without its dependencies. Warn and skip the load if an input has no data."""
        inputs = {}
        for name, reader in self.inputs.items():
            inputs[name] = reader(run.day)
            if inputs[name] is None:
                log.warning(
                    "skipping %s for %s: no data in input %s", self.name, run.day, name
                )
                return Outcome.SKIPPED
        if self.load(run, **inputs) is Outcome.SKIPPED:
            log.warning("skipping %s for %s: no records", self.name, run.day)
            return Outcome.SKIPPED
        log.info("loaded %s for %s", self.name, run.day)
        return Outcome.LOADED


def resolve_dependencies(targets: Iterable[Job]) -> list[Job]:
    """Return the targets and their transitive dependencies, deduplicated, in topological order."""
    ordered_jobs = (
        job
        for target in targets
        for job in (*resolve_dependencies(target.upstream), target)
    )
    return list(dict.fromkeys(ordered_jobs))


@dataclass(frozen=True)
class RunLog:
    """A log of each run's finished jobs in completion order, stored as marker files."""

    spark: SparkSession
    path: str

    def has_finished(self, run: Run, job: Job) -> bool:
        """Return whether ``job`` has finished in this run and its output is still valid.

        A late-arriving file can invalidate the output in three ways: the job's revision changes,
        an upstream job finishes afterwards, or an earlier run date overwrites the table.
        """
        job_names = {dependency.name for dependency in resolve_dependencies([job])}
        finished_jobs = [name for name in self._entries(run.name) if name in job_names]
        if not finished_jobs or finished_jobs[-1] != job.name:
            return False
        if job.revision and not files.exists(
            self.spark, self._revision_marker(run, job)
        ):
            return False
        days_loaded = self._entries(f"tables/{job.name}")
        return not days_loaded or date.fromisoformat(days_loaded[-1]) >= run.day

    def record(self, run: Run, job: Job) -> None:
        """Mark ``job`` as finished and record its revision."""
        if job.overwrites_other_days:
            self._add_entry(f"tables/{job.name}", str(run.day))
        self._add_entry(run.name, job.name)
        if job.revision:
            files.touch(self.spark, self._revision_marker(run, job))

    def _revision_marker(self, run: Run, job: Job) -> str:
        return f"{self.path}/revisions/{run.name}/{job.name}/{job.revision(run.day)}"

    def _entries(self, subdir: str) -> list[str]:
        return [
            name.partition("-")[2]
            for name in files.names(self.spark, f"{self.path}/{subdir}")
        ]

    def _add_entry(self, subdir: str, entry: str) -> None:
        files.touch(
            self.spark, f"{self.path}/{subdir}/{len(self._entries(subdir)):06}-{entry}"
        )


def run_jobs(
    targets: Sequence[Job], run: Run, run_log: RunLog, *, upstream: bool = True
) -> dict[str, Outcome]:
    """Run ``targets``, plus their dependencies if ``upstream`` is set, and return each outcome.

    Each job runs once, as soon as its dependencies finish, so independent jobs run concurrently.
    A failure blocks only its downstream jobs and is raised after the remaining jobs finish.
    """
    jobs = [job for job in resolve_dependencies(targets) if upstream or job in targets]
    futures: dict[Job, Future[Outcome]] = {}

    def run_when_ready(job: Job) -> Outcome:
        for dependency in resolve_dependencies(job.upstream):
            if dependency in futures:
                futures[dependency].result()
        if run_log.has_finished(run, job) and not (
            job.has_news and job.has_news(run.day)
        ):
            return Outcome.FINISHED_BEFORE
        outcome = job.run(replace(run, inputs=shared_inputs))
        if outcome is Outcome.LOADED:
            # A late-arriving file that adds no rows to the table leaves its revision unchanged.
            if job.revision and run_log.has_finished(run, job):
                return Outcome.FINISHED_BEFORE
            run_log.record(run, job)
        return outcome

    with SharedInputs() as shared_inputs, ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        for job in jobs:
            futures[job] = pool.submit(
                inherit_job_group(run_log.spark, run_when_ready), job
            )
    return {job.name: future.result() for job, future in futures.items()}
