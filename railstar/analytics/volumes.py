"""Train stop volumes by location and time.

Functions that take ``counts`` expect stop counts per ``schedule_date`` and ``location``, from
either the stored mart or ``plans.mart.count_daily_stops``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstar.functions.dates import hour_of, iso_weekday, minute_of_day, week_start
from railstar.functions.evolution import conform_to_schema
from railstar.operators.star import select_dimension_attributes, join_dimension
from railstar.plans.warehouse import FACT_TABLE
from railstar.schemas import SURROGATE_KEY, record
from railstar.tables.catalog import Database

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Pre-aggregate each train's calls by week before joining the large location dimension. The two
# grouping sets then produce one row per train and one per location name for the distinct counts.
WEEKLY_STOPS_BY_STATUS_AND_OPERATOR = """
WITH statuses AS (
    SELECT surrogate_key, code, min(description) OVER (PARTITION BY code) AS description
    FROM {statuses}
),
calls AS (
    SELECT d.iso_week, f.train_status_key, f.atoc_code, f.cif_train_uid, f.location_key,
           count(*) AS stops
    FROM {fact} f
    JOIN {dates} d ON d.surrogate_key = f.schedule_date_key
    WHERE f.public_arrival IS NOT NULL OR f.public_departure IS NOT NULL OR f.pass IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT c.iso_week, s.code AS status_code, c.atoc_code, s.description AS status,
           c.cif_train_uid AS train, l.description AS location,
           grouping(c.cif_train_uid) = 0 AS per_train, sum(c.stops) AS stops
    FROM calls c
    JOIN statuses s ON s.surrogate_key = c.train_status_key
    JOIN {locations} l ON l.surrogate_key = c.location_key
    GROUP BY c.iso_week, s.code, c.atoc_code, s.description,
             GROUPING SETS ((c.cif_train_uid), (l.description))
)
SELECT iso_week, status_code, atoc_code, status,
       sum(stops) FILTER (WHERE per_train) AS stops_count,
       count(train) AS trains,
       count(location) AS locations
FROM members
GROUP BY ALL
"""


def weekly_stops_by_status_and_operator(database: Database) -> DataFrame:
    """Count timed stops, trains and location names per ISO week, status and operator using SQL."""
    tables = {
        "fact": FACT_TABLE,
        "dates": "dim_date",
        "statuses": "dim_train_status",
        "locations": "dim_location",
    }
    table_names = {
        placeholder: database.table_name(table) for placeholder, table in tables.items()
    }
    return database.spark.sql(WEEKLY_STOPS_BY_STATUS_AND_OPERATOR.format(**table_names))


def calendar_rollup(counts: DataFrame) -> DataFrame:
    """Roll up stops and active days by week, month and all time; null location is network-wide."""
    day = F.col("schedule_date")
    location = F.col("location")
    # Treating the network as another location makes each row one active day, avoiding a distinct.
    daily_totals = counts.groupingSets([[day, location], [day]], day, location).agg(
        F.sum("stops_count").alias("stops_count")
    )
    period_starts = {
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        daily_totals.select(F.inline(F.array(*periods)), location, "stops_count")
        .groupBy("period", "period_start", location)
        .agg(
            F.sum("stops_count").alias("stops_count"), F.count("*").alias("active_days")
        )
    )


def busiest_locations(counts: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` locations and their share of its stops, breaking ties by name.

    The rank filter is applied separately, so that each task shuffles only its top rows per day.
    """
    window = Window.partitionBy("schedule_date").orderBy(
        F.desc("stops_count"), "location"
    )
    ranked = counts.withColumn("position", F.row_number().over(window))
    totals = counts.groupBy("schedule_date").agg(F.sum("stops_count").alias("total"))
    busiest = ranked.filter(F.col("position") <= top).join(
        totals.hint("merge"), "schedule_date"
    )
    share = (F.col("stops_count") / F.col("total")).alias("share")
    return busiest.select("schedule_date", "position", "location", "stops_count", share)


def weekday_profile(counts: DataFrame) -> DataFrame:
    """Pivot each location's stop counts by weekday, adding the total and the weekend share."""
    weekday = iso_weekday("schedule_date")
    stops = F.col("stops_count")
    weekday_sums = [
        F.sum(F.when(weekday == number, stops).otherwise(0)).alias(name)
        for number, name in enumerate(WEEKDAYS, start=1)
    ]
    profile = counts.groupBy("location").agg(*weekday_sums, F.sum(stops).alias("total"))
    weekend_stops = F.col("saturday") + F.col("sunday")
    return profile.withColumn("weekend_share", weekend_stops / F.col("total"))


def daily_trend(counts: DataFrame) -> DataFrame:
    """Return each daily count with its 7-day rolling mean and the count from a week earlier.

    Missing days count as 0. Each location's window partition has one row per day.
    """
    window = Window.partitionBy("location").orderBy("day_number")
    stops = F.sum("stops_count")
    return (
        counts.withColumn("day_number", F.unix_date("schedule_date"))
        .select(
            "location",
            "schedule_date",
            "stops_count",
            (stops.over(window.rangeBetween(-6, 0)) / 7).alias("mean_7d"),
            F.coalesce(stops.over(window.rangeBetween(-7, -7)), F.lit(0)).alias(
                "week_ago_count"
            ),
        )
        .withColumn("week_ratio", F.try_divide("stops_count", "week_ago_count"))
    )


def hourly_calls(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Count arrivals, departures and passes with valid times per location, day type and hour.

    If the date dimension has no ``day_type`` column, the day type is null for all rows.
    """
    minutes = {
        "arrivals": minute_of_day("public_arrival"),
        "departures": minute_of_day("public_departure"),
        "passes": minute_of_day("pass", half_minutes=True),
    }
    dates = conform_to_schema(dates, record(SURROGATE_KEY, "day_type"))
    day_types = select_dimension_attributes(dates, "schedule_date_key", "day_type")
    events = join_dimension(fact, day_types, "schedule_date_key", "left").select(
        "location_key",
        "day_type",
        F.posexplode(F.array(*minutes.values())).alias("kind", "minute"),
    )
    return (
        events.filter(F.col("minute").isNotNull())
        .groupBy("location_key", "day_type", hour_of("minute").alias("hour_of_day"))
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(minutes)
            )
        )
    )
