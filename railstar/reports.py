"""Registry of the reports and audits that can be run on a loaded warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.analytics import (
    audits,
    journeys,
    models,
    network,
    service,
    summaries,
    timetable,
    volumes,
)
from railstar.plans.fact import preview_refresh
from railstar.plans.validation import rule_counts
from railstar.plans.warehouse import Warehouse
from railstar.schemas import LINEAGE_SCHEMA


def _read_schedules(warehouse: Warehouse, load_slice: slice) -> DataFrame:
    bronze = warehouse.schedule
    schedules = bronze.read_days(*bronze.days()[load_slice])
    # record_id is only unique within a load and source file. Combined with those, it uniquely
    # identifies a record and orders records by arrival.
    return (bronze.rows() if schedules is None else schedules).withColumn(
        "record_id", F.struct(*LINEAGE_SCHEMA.names)
    )


_INPUT_READERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "all loads": lambda warehouse: _read_schedules(warehouse, slice(None)),
    "latest load": lambda warehouse: _read_schedules(warehouse, slice(-1, None)),
    "dates": lambda warehouse: warehouse.dim_date.rows(),
    "locations": lambda warehouse: warehouse.dim_location.rows(),
    "statuses": lambda warehouse: warehouse.dim_train_status.rows(),
    "fact": lambda warehouse: warehouse.fact.rows(),
    "mart": lambda warehouse: warehouse.mart.rows(),
}
_DIMENSIONS = ("dates", "locations", "statuses")


class Report:
    """A DataFrame transformation and the named warehouse tables it takes as inputs."""

    def __init__(self, compute: Callable[..., DataFrame], *inputs: str) -> None:
        self.compute = compute
        self.readers = [_INPUT_READERS[name] for name in inputs]
        self.summary = compute.__doc__.splitlines()[0].replace("``", "")

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Read the inputs from ``warehouse`` and compute the report."""
        return self.compute(*(read(warehouse) for read in self.readers))


REPORTS = {
    "busiest-locations": Report(volumes.busiest_locations, "mart"),
    "calendar-rollup": Report(volumes.calendar_rollup, "mart"),
    "daily-trend": Report(volumes.daily_trend, "mart"),
    "weekday-profile": Report(volumes.weekday_profile, "mart"),
    "hourly-calls": Report(volumes.hourly_calls, "fact", "dates"),
    "headways": Report(service.departure_headways, "fact"),
    "connections": Report(service.interchange_connections, "fact"),
    "platform-conflicts": Report(service.platform_conflicts, "fact"),
    "service-gaps": Report(service.service_gaps, "fact"),
    "dwell-times": Report(summaries.dwell_percentiles, "fact"),
    "hot-locations": Report(summaries.hot_locations, "fact"),
    "star-integrity": Report(audits.star_integrity, "fact", *_DIMENSIONS),
    "reconciliation": Report(audits.reconcile_mart, "fact", "dates", "locations"),
    "rejected-stops": Report(audits.rejected_stops, "latest load", *_DIMENSIONS),
    "unknown-codes": Report(audits.unknown_codes, "latest load", "locations"),
    "calendar-coverage": Report(audits.calendar_coverage, "latest load", "dates"),
    "broken-rules": Report(rule_counts, "latest load", "statuses"),
    "refresh-preview": Report(preview_refresh, "fact", "latest load", *_DIMENSIONS),
    "effective-timetable": Report(timetable.effective_timetable, "latest load"),
    "effective-stops": Report(timetable.effective_stop_counts, "latest load"),
    "revisions": Report(timetable.schedule_revisions, "all loads"),
    "journeys": Report(journeys.journey_summaries, "latest load"),
    "peak-trains": Report(journeys.peak_trains, "latest load"),
    "direct-services": Report(network.direct_services, "latest load"),
    "link-traffic": Report(network.link_traffic, "latest load"),
    "running-times": Report(network.running_times, "latest load"),
    "networks": Report(network.separate_networks, "latest load"),
    "importance": Report(network.location_importance, "latest load"),
    "forecast-backtest": Report(models.backtest_forecast, "fact"),
    "location-clusters": Report(models.cluster_locations, "fact"),
    "status-proposals": Report(models.propose_statuses, "latest load", "statuses"),
}
