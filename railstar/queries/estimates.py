"""Approximate aggregations of the fact table and ML models trained on warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstar.analytics import models, summaries
from railstar.sources.exports import read_export, read_exports
from railstar.workspace import materialize, new_scratch_path


def approx_trains_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per location and week, then estimate weekly and total distinct trains."""
    sketches = summaries.train_sketches(read_export(spark, data_dir, "stored_stops"))
    return summaries.estimate_distinct_trains(
        materialize(sketches, new_scratch_path(spark, "train-sketches"))
    )


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of station dwell time per operator."""
    return summaries.dwell_percentiles(read_export(spark, data_dir, "stored_stops"))


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot location keys (at least 0.1% of fact rows), which may skew a shuffle."""
    return summaries.hot_locations(read_export(spark, data_dir, "stored_stops"))


def stops_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest per-location stop forecasts on the last 14 fact dates, training on earlier weeks."""
    return models.backtest_forecast(read_export(spark, data_dir, "stored_stops"))


def train_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unknown train statuses with a classifier fitted on the other schedule fields."""
    schedules, statuses = read_exports(
        spark, data_dir, "schedule_records", "stored_statuses"
    )
    return models.propose_statuses(schedules, statuses)


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by the time-of-day distribution of their departures."""
    return models.cluster_locations(read_export(spark, data_dir, "stored_stops"))
