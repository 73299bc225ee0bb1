"""Accuracy tests for sketches and for models evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from railstar.analytics import models, summaries
from railstar.queries import estimates
from railstar.queries.estimates_sql import EXACT_DAILY_STOPS, EXACT_TRAINS_PER_LOCATION
from tests.samples import bronze_schedules, day, schedule, stop, table
from tests.support import assert_rows, collect_row_counts, run_sql


@pytest.fixture
def larger_exports(data_root):
    return f"{data_root}/sf0.01"


def run_sql_as_dict(sql, data_dir):
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


@pytest.mark.parametrize("tables", ["larger", "awkward", "empty"])
def test_approx_train_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_exports")
    exact = run_sql_as_dict(EXACT_TRAINS_PER_LOCATION, data_dir)
    rows = estimates.approx_trains_per_location(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {row[:2]: row.trains for row in rows} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    fact_df = spark.range(400_000).selectExpr(
        "'hub' AS location_key",
        "date_add(DATE '2025-03-03', int(id / 200000) * 7) AS schedule_date",
        "string(id % 300000) AS cif_train_uid",
    )
    sketches_df = summaries.train_sketches(fact_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 9000
    actual = {
        row.week_start: row.trains
        for row in summaries.estimate_distinct_trains(sketches_df).collect()
    }
    assert actual == pytest.approx(
        {day(0): 200_000, day(7): 200_000, None: 300_000}, rel=0.05
    )


def test_forecast_outperforms_location_mean_baseline(spark, larger_exports):
    counts = run_sql_as_dict(EXACT_DAILY_STOPS, larger_exports)
    days = sorted({dt for _, dt in counts})
    means = {
        key: np.mean([counts.get((key, dt), 0) for dt in days[:-14]])
        for key in {key for key, dt in counts if dt in days[:-14]}
    }
    rows = estimates.stops_count_forecast(spark, larger_exports).collect()
    expected = [
        (key, dt, counts.get((key, dt), 0)) for key in means for dt in days[-14:]
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    error = sum(abs(row.actual - row.predicted) for row in rows)
    assert error <= 0.8 * sum(abs(row.actual - means[row.location_key]) for row in rows)


def test_forecast_ignores_outliers_and_held_out_days(spark):
    stops = {
        ("a", 0): 2,
        ("a", 7): 40,
        ("a", 14): 3,
        ("a", 21): 99,
        ("b", 7): 5,
        ("new", 21): 1,
    }
    rows = [
        {"location_key": key, "schedule_date": day(offset), "pass": "0900"}
        for (key, offset), count in stops.items()
        for _ in range(count)
    ]
    forecast_df = models.backtest_forecast(
        table(spark, "stored_stops", rows), held_out_days=1
    )
    assert_rows(forecast_df, [("a", day(21), 99, 3.0), ("b", day(21), 0, 0.0)])


def test_forecast_uses_full_history_weighted_by_half_life(spark):
    rows = [
        {"location_key": "a", "schedule_date": day(7 * week), "pass": "0900"}
        for week in range(12)
        for _ in range(4 if week < 7 else 1)
    ]
    fact_df = table(spark, "stored_stops", rows)
    history = [day(7 * week) for week in range(12)]
    for half_life, expected in [(10_000, 4.0), (21, 1.0)]:
        forecast_df = models.forecast_stops(fact_df, history, [day(84)], half_life)
        assert_rows(forecast_df, [("a", day(84), 0, expected)])


def test_classifier_outperforms_majority_class_baseline_on_test_split(
    spark, larger_exports
):
    predictions = estimates.train_status_classifier(spark, larger_exports).toPandas()
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert predictions.record_id.is_unique and len(test) >= 300
    assert predictions.predicted.isin(set(train.label)).all()
    majority_class = train.label.mode()[0]
    assert (test.predicted != test.label).mean() <= 0.7 * (
        test.label != majority_class
    ).mean()


def test_classifier_fits_on_training_split_only(spark):
    route = [stop("A", None, "0600")]
    statuses_df = table(
        spark, "stored_statuses", [{"code": code} for code in ("P", "F", None)]
    )
    trains = [
        ("T11", "P"),
        (None, "P"),
        ("T10", "F"),
        ("T15", "F"),
        ("T25", "F"),
        ("T20", "p"),
    ]
    records = [
        schedule(train_uid, route, train_status=status) for train_uid, status in trains
    ]
    schedules_df = bronze_schedules(spark, *records, schedule("T12", []))
    assert_rows(
        models.propose_statuses(schedules_df, statuses_df).drop("record_id"),
        [("train", "P", "P")] * 2
        + [("test", "F", "P")] * 3
        + [("unlabelled", None, "P")],
    )


@pytest.mark.parametrize("tables", ["larger", "awkward"])
def test_clusters_explain_departure_profile_variance(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_exports")
    stops = run_sql(
        "SELECT location_key, public_departure FROM stored_stops", data_dir
    ).to_pandas()
    valid = stops[
        stops.public_departure.str.fullmatch("([01][0-9]|2[0-3])[0-5][0-9]", na=False)
    ]
    time_band = valid.public_departure.astype(int) // 400
    band_counts = (
        valid.groupby(["location_key", time_band]).size().unstack(fill_value=0)
    )
    profiles = band_counts.div(band_counts.sum(axis=1), axis=0)

    actual = estimates.location_profile_clusters(spark, data_dir).toPandas()
    actual = actual.set_index("location_key").sort_index()
    assert actual.departures.to_dict() == band_counts.sum(axis=1).to_dict()
    assert set(actual.cluster) <= set(range(5))
    sq_dists = (
        (profiles - profiles.groupby(actual.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(actual.distance**2) == pytest.approx(list(sq_dists))
    assert sq_dists.sum() <= 0.6 * ((profiles - profiles.mean()) ** 2).sum().sum()


def test_identical_profiles_form_a_single_cluster(spark):
    rows = [{"location_key": key, "public_departure": "0600"} for key in "aabc"]
    clusters_df = models.cluster_locations(table(spark, "stored_stops", rows))
    assert collect_row_counts(clusters_df, "cluster", "distance") == {(0, 0.0): 3}


@pytest.mark.parametrize(
    "job",
    [
        estimates.stops_count_forecast,
        estimates.train_status_classifier,
        estimates.location_profile_clusters,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_exports, job):
    assert job(spark, empty_exports).isEmpty()
