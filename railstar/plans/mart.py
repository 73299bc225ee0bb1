"""Gold layer: rebuild or refresh stop counts per location and date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import any_not_null, quoted
from railstar.functions.dates import parse_strict_date
from railstar.operators.calendar import distinct_days
from railstar.operators.changes import diff_counts
from railstar.operators.sizing import fits_broadcast
from railstar.operators.star import select_dimension_attributes, star_count
from railstar.plans.jobs import Job, Outcome, Run
from railstar.plans.warehouse import Warehouse
from railstar.schemas import LOAD_DATE, STOP_TIMES, SURROGATE_KEY
from railstar.tables.partitioned import PartitionedTable
from railstar.workspace import intermediate_results, materialize


def filter_timed_stops(stops: DataFrame) -> DataFrame:
    """Return stops with a non-null arrival, departure or pass time."""
    return stops.filter(any_not_null(STOP_TIMES))


def get_location_names(locations: DataFrame) -> DataFrame:
    """Return ``location_key`` and the name as ``location``, excluding null names."""
    named_locations = locations.filter(F.col("description").isNotNull())
    return select_dimension_attributes(
        named_locations, "location_key", F.col("description").alias("location")
    )


def get_mart_dimensions(dates: DataFrame, locations: DataFrame) -> list[DataFrame]:
    """Return the mart's grouping dimensions: valid dates with their attributes, and location names."""
    attributes = [
        quoted(c) for c in dates.columns if c not in ("date", SURROGATE_KEY, LOAD_DATE)
    ]
    parsed_dates = select_dimension_attributes(
        dates,
        "schedule_date_key",
        parse_strict_date("date").alias("schedule_date"),
        *attributes,
    )
    return [
        parsed_dates.filter("schedule_date IS NOT NULL"),
        get_location_names(locations),
    ]


def stops_count(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the mart: timed stop counts per date and location name, with all date attributes.

    Locations with the same name are aggregated together. Fact rows are dropped if a key has no
    match in its dimension or if the matching date dimension row is not a valid date.
    """
    return star_count(
        filter_timed_stops(fact),
        get_mart_dimensions(dates, locations),
        count_as="stops_count",
    )


def count_daily_stops(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Count timed stops per location name and ``schedule_date``, without the date dimension."""
    location_names = get_location_names(locations)
    return star_count(
        filter_timed_stops(fact),
        [location_names],
        by=["schedule_date"],
        count_as="stops_count",
    )


def overwrite_count_partitions(
    mart: PartitionedTable, counts: DataFrame, locations: DataFrame
) -> None:
    """Overwrite the date partitions of ``mart`` that appear in ``counts``.

    ``locations`` is the dimension used to compute ``counts``; each date has at most one row per
    location. If it is small, no partition needs splitting and file-open overhead dominates, so
    the write is spread across all cores regardless of data volume.
    """
    is_small_dimension = fits_broadcast(locations)
    if is_small_dimension:
        counts = counts.repartition(
            mart.spark.sparkContext.defaultParallelism, "schedule_date"
        )
    mart.replace_partitions(counts, clustered=is_small_dimension)


def mart_job(warehouse: Warehouse, *upstream: Job) -> Job:
    """Create a job that aggregates the full fact table and overwrites matching mart partitions."""

    def load(_: Run, fact: DataFrame, dates: DataFrame, locations: DataFrame) -> None:
        overwrite_count_partitions(
            warehouse.mart, stops_count(fact, dates, locations), locations
        )

    inputs = {
        "fact": lambda _: warehouse.fact.read(),
        "dates": lambda _: warehouse.dim_date.read(),
        "locations": lambda _: warehouse.dim_location.read(),
    }
    return Job(warehouse.mart.name, inputs, load, upstream)


def rebuild_mart(warehouse: Warehouse, **overrides: DataFrame) -> Outcome:
    """Run the mart job without its upstream jobs. This is the CLI default.

    Pass ``fact``, ``dates`` or ``locations`` to use star schema tables from outside the warehouse.
    """
    # The mart doesn't depend on the run date, which is only used for logging.
    return mart_job(warehouse).reading(**overrides).run(Run.again(date.today()))


def refresh_mart(mart: PartitionedTable, new_counts: DataFrame) -> DataFrame:
    """Sync ``mart`` with ``new_counts`` by overwriting only the date partitions that differ.

    Unlike a full rebuild, this also clears partitions that no longer have rows, such as when
    location names become null. Returns the changed groups with their old and new counts.
    """
    with intermediate_results(mart.spark) as save:
        new_counts = save(new_counts)
        changes = materialize(diff_counts(mart.rows(), new_counts, "stops_count"))
        changed_days = distinct_days(changes, "schedule_date")
        updates = new_counts.filter(F.col("schedule_date").isin(changed_days))
        if changed_days:
            mart.replace_partitions(updates)
        if days_to_clear := set(changed_days) - set(
            distinct_days(updates, "schedule_date")
        ):
            mart.empty_days(days_to_clear)
    return changes


def refresh_stops_count(warehouse: Warehouse) -> DataFrame:
    """Apply ``refresh_mart`` to the warehouse's mart table."""
    dimensions = warehouse.dim_date.rows(), warehouse.dim_location.rows()
    return refresh_mart(warehouse.mart, stops_count(warehouse.fact.rows(), *dimensions))
