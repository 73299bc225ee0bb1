"""A bronze, silver and gold warehouse for rail timetables, built on Spark DataFrames."""

from railstar.operators.calendar import expand_calendar
from railstar.operators.latest import latest_per_key
from railstar.operators.nested import explode_children
from railstar.operators.scd import scd1_merge
from railstar.operators.star import resolve_key, star_count
from railstar.plans.custom import table_job
from railstar.plans.daily import DailyLoad
from railstar.plans.dimensions import Dimension
from railstar.plans.jobs import Job, Outcome, Run, run_jobs
from railstar.plans.warehouse import Warehouse
from railstar.sources.landing import LandingZone
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable

__version__ = "0.1.0"

__all__ = [
    "DailyLoad",
    "Dimension",
    "Job",
    "LandingZone",
    "Outcome",
    "PartitionedTable",
    "Run",
    "SnapshotTable",
    "Warehouse",
    "expand_calendar",
    "explode_children",
    "latest_per_key",
    "resolve_key",
    "run_jobs",
    "scd1_merge",
    "star_count",
    "table_job",
]
