"""Models fitted on the warehouse: a stop forecast, a status classifier and location clusters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.concurrency import run_concurrently
from railstar.functions.columns import with_pushdown_barrier, list_length
from railstar.functions.dates import MINUTES_PER_DAY, minute_of_day
from railstar.operators.calendar import distinct_days
from railstar.operators.star import join_dimension
from railstar.plans.mart import filter_timed_stops
from railstar.schemas import STOP_LIST
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import materialize

FORECAST_SCHEMA = (
    "location_key string, schedule_date date, actual bigint, predicted double"
)
OTHER_WEEKDAY_WEIGHT = 0.01
TIME_BUCKETS_PER_DAY = 6


def forecast_stops(
    fact: DataFrame,
    history: Sequence[date],
    horizon: Sequence[date],
    half_life_days: float = 21,
) -> DataFrame:
    """Forecast timed stop counts on each ``horizon`` day for locations served during ``history``.

    The forecast is a weighted median of the location's daily counts over ``history``. A day's
    weight halves every ``half_life_days``, and weekdays other than the target's are heavily
    downweighted. It therefore adapts to timetable changes within weeks but is robust to holidays
    and duplicate loads. ``actual`` is the day's count in the fact table; only ``history`` days are
    used for the forecast.
    """
    if not history or not horizon:
        return create_local_dataframe(fact.sparkSession, [], FORECAST_SCHEMA)
    schedule_date = F.col("schedule_date")
    daily_counts = (
        filter_timed_stops(fact).groupBy("location_key", schedule_date).count()
    )
    entries = F.collect_list(F.struct(schedule_date, "count"))
    series = daily_counts.groupBy("location_key").agg(
        F.map_from_entries(entries).alias("counts"),
        F.bool_or(schedule_date.isin(history)).alias("served"),
    )

    def get_stop_count(day: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", day), F.lit(0))

    def compute_weight(obs: Column) -> Column:
        decay = F.pow(0.5, F.datediff(F.lit(max(history)), obs.day) / half_life_days)
        is_same_weekday = F.weekday(obs.day) == F.weekday(schedule_date)
        return F.when(is_same_weekday, decay).otherwise(decay * OTHER_WEEKDAY_WEIGHT)

    def update_median(acc: Column, obs: Column) -> Column:
        next_acc = F.struct(
            (acc.left - compute_weight(obs)).alias("left"), obs.stops.alias("stops")
        )
        return F.when(acc.left > 0, next_acc).otherwise(acc)

    def build_observation(day: Column) -> Column:
        return F.struct(get_stop_count(day).alias("stops"), day.alias("day"))

    sorted_observations = F.sort_array(
        F.transform(F.lit(list(history)), build_observation)
    )
    served_locations = series.filter("served").select(
        "*", with_pushdown_barrier(past=sorted_observations)
    )
    half_weight = (
        F.aggregate("past", F.lit(0.0), lambda acc, obs: acc + compute_weight(obs)) / 2
    )
    initial_acc = F.struct(
        half_weight.alias("left"), F.lit(0).cast("long").alias("stops")
    )
    median = F.aggregate("past", initial_acc, update_median).stops.cast("double")
    return served_locations.withColumn(
        "schedule_date", F.explode(F.lit(list(horizon)))
    ).select(
        "location_key",
        schedule_date,
        get_stop_count(schedule_date).alias("actual"),
        median.alias("predicted"),
    )


def backtest_forecast(fact: DataFrame, held_out_days: int = 14) -> DataFrame:
    """Forecast the last ``held_out_days`` dates in the fact table from the earlier dates."""
    days = distinct_days(fact, "schedule_date")
    return forecast_stops(fact, days[:-held_out_days], days[-held_out_days:])


def _status_features() -> dict[str, Column]:
    """Return the categorical features for predicting train status.

    The first character of a signalling id is the train class.
    """
    train_class = F.substring("schedule_segment.signalling_id", 1, 1)
    has_public_departure = F.exists(
        f"{STOP_LIST}.public_departure", lambda time: time.isNotNull()
    )
    features = {
        "train_class": train_class,
        "indicator": F.col("cif_stp_indicator"),
        "class_and_indicator": F.concat(train_class, F.lit("/"), "cif_stp_indicator"),
        "power": F.col("schedule_segment.cif_power_type"),
        "speed": F.col("schedule_segment.cif_speed"),
        "public": has_public_departure.cast("string"),
    }
    return {
        name: F.coalesce(value, F.lit("<none>")) for name, value in features.items()
    }


def fit_status_model(examples: DataFrame) -> PipelineModel:
    """Fit naive Bayes on rows with the status features and a ``label``, weighted by ``count``."""
    label_indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(
        examples
    )
    stages = [
        FeatureHasher(
            inputCols=list(_status_features()), outputCol="features", numFeatures=4096
        ),
        NaiveBayes(labelCol="label_index", weightCol="count", smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def propose_statuses(schedules: DataFrame, statuses: DataFrame) -> DataFrame:
    """Predict the status of every schedule that has stops.

    ``label`` is the schedule's status if it exists in the dimension. Trains whose id ends in 0 or 5
    form the ``test`` split, so copies of a test schedule can't leak into training. ``predicted`` is
    null if there is no training data. The features have few distinct combinations, so the model is
    fitted on their counts and scores each combination once.
    """
    known_statuses = statuses.select(
        F.col("code").alias("train_status"), F.col("code").alias("label")
    )
    with_stops = schedules.filter(list_length(f"{STOP_LIST}.public_departure") > 0)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.substring("cif_train_uid", -1, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    features = _status_features()
    labelled = join_dimension(
        with_stops, known_statuses.distinct(), "train_status", "left"
    )
    dataset = labelled.withColumns({"split": split, **features})

    training_label = F.when(F.col("split") == "train", F.col("label")).alias("label")
    feature_counts = materialize(dataset.groupBy(*features, training_label).count())
    examples = feature_counts.dropna(subset="label")
    combinations = feature_counts.select(*features).distinct()
    if examples.isEmpty():
        scored = combinations.withColumn("predicted", F.lit(None).cast("string"))
    else:
        scored = fit_status_model(examples).transform(combinations)
    predictions = join_dimension(
        dataset, scored.select(*features, "predicted"), list(features)
    )
    return predictions.select("record_id", "split", "label", "predicted")


def build_departure_profiles(fact: DataFrame) -> DataFrame:
    """Count ``departures`` per location; ``profile`` holds the share in each equal time bucket."""
    time_bucket = (
        minute_of_day("public_departure") * TIME_BUCKETS_PER_DAY / MINUTES_PER_DAY
    ).cast("int")
    departures = fact.select(
        "location_key", with_pushdown_barrier(band=time_bucket)
    ).dropna(subset="band")
    shares = [
        F.count_if(F.col("band") == bucket) / F.count("*")
        for bucket in range(TIME_BUCKETS_PER_DAY)
    ]
    return departures.groupBy("location_key").agg(
        F.count("*").alias("departures"), F.array(*shares).alias("profile")
    )


def cluster_locations(
    fact: DataFrame, clusters: int = 5, *, starts: int = 3
) -> DataFrame:
    """Cluster locations by departure profile with k-means; ``distance`` is to the centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of ``starts`` runs is used.
    """
    profiles = materialize(build_departure_profiles(fact))
    if len(profiles.select("profile").distinct().take(2)) < 2:
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        estimators = (
            KMeans(k=clusters, seed=seed, predictionCol="cluster")
            for seed in range(starts)
        )
        models = run_concurrently(
            fact.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    # Recompute the centroids, because the model's centres lag one iteration behind its assignments.
    shares = [F.col("profile")[bucket] for bucket in range(TIME_BUCKETS_PER_DAY)]
    centroids = assignments.groupBy("cluster").agg(
        F.array(*map(F.avg, shares)).alias("mean")
    )
    squared_diffs = [
        (share - F.col("mean")[bucket]) ** 2 for bucket, share in enumerate(shares)
    ]
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "location_key",
        "departures",
        "cluster",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )
