"""Graph queries on the rail network derived from the bronze schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstar.analytics import network
from railstar.queries.common import get_latest_load_date
from railstar.schemas import LOAD_DATE
from railstar.sources.exports import read_export


def direct_service_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct trains for each directly connected origin-destination pair."""
    return network.direct_services(read_export(spark, data_dir, "schedule_records"))


def link_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekly movements over each link between consecutive stops."""
    return network.link_traffic(read_export(spark, data_dir, "schedule_records"))


def link_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled running times on each link to detect padding or data entry errors."""
    return network.running_times(read_export(spark, data_dir, "schedule_records"))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rail network."""
    return network.separate_networks(read_export(spark, data_dir, "schedule_records"))


def location_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each location by twenty iterations of weighted PageRank over consecutive stops."""
    return network.location_importance(read_export(spark, data_dir, "schedule_records"))


def fewest_trains_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of trains needed to reach each location from the busiest one."""
    schedules = read_export(spark, data_dir, "schedule_records")
    return network.compute_min_rides(
        schedules, network.find_busiest_location(schedules)
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest arrivals when leaving the busiest location at 06:00 on the latest load date.

    Routes use only the schedules from that load.
    """
    schedules = read_export(spark, data_dir, "schedule_records")
    latest_date = get_latest_load_date(schedules)
    latest_load = schedules.filter(schedules[LOAD_DATE] == latest_date)
    return network.compute_earliest_arrivals(
        latest_load, network.find_busiest_location(schedules), latest_date
    )
