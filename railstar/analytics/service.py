"""Service reports per location: headways, connections, platform conflicts and closures.

A hub can have millions of calls a day, but a day has only 1,440 minutes. These reports therefore
pre-aggregate calls by minute and avoid pairwise comparisons of trains; every window and array is
bounded by the number of minutes or dates. Times don't wrap at midnight; invalid times are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.functions.columns import any_not_null, with_pushdown_barrier
from railstar.functions.dates import format_clock_time, minute_of_day
from railstar.operators.calendar import number_days

_LOCATION_DAY_KEYS = ("location_key", "schedule_date")
_PLATFORM_DAY_KEYS = (*_LOCATION_DAY_KEYS, "platform")
_TRAIN_ID_COLUMN = "cif_train_uid"


def _public_calls(fact: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the arrival and departure minutes, dropping stops with neither."""
    minutes = with_pushdown_barrier(
        arrival=minute_of_day("public_arrival"),
        departure=minute_of_day("public_departure"),
    )
    return fact.select(*columns, minutes).filter(any_not_null(["arrival", "departure"]))


def departure_headways(fact: DataFrame) -> DataFrame:
    """Compute the first and last departure and the max and median headway per location and day.

    Departures are deduplicated by train and minute; two trains in one minute have a headway of 0.
    """
    departures = (
        fact.select(
            *_LOCATION_DAY_KEYS,
            _TRAIN_ID_COLUMN,
            with_pushdown_barrier(minute=minute_of_day("public_departure")),
        )
        .filter(F.col("minute").isNotNull())
        .distinct()
    )
    daily = departures.groupBy(*_LOCATION_DAY_KEYS).agg(
        F.count("*").alias("departures"),
        F.sort_array(F.collect_set("minute")).alias("minutes"),
    )
    nonzero_gaps = F.size("minutes") - 1
    later = F.slice("minutes", 2, nonzero_gaps)
    earlier = F.slice("minutes", 1, nonzero_gaps)
    daily = daily.withColumn(
        "waits", F.sort_array(F.zip_with(later, earlier, lambda b, a: b - a))
    )

    total_gaps = F.col("departures") - 1
    zero_gaps = total_gaps - nonzero_gaps

    def gap_at(rank: Column) -> Column:
        return F.when(rank < zero_gaps, 0).otherwise(
            F.get("waits", (rank - zero_gaps).cast("int"))
        )

    median = (
        gap_at(F.floor((total_gaps - 1) / 2)) + gap_at(F.floor(total_gaps / 2))
    ) / 2
    return daily.select(
        *_LOCATION_DAY_KEYS,
        "departures",
        format_clock_time(F.array_min("minutes")).alias("first_departure"),
        format_clock_time(F.array_max("minutes")).alias("last_departure"),
        F.when(total_gaps > 0, gap_at(total_gaps - 1)).alias("max_gap"),
        F.when(total_gaps > 0, median).alias("median_gap"),
    )


def interchange_connections(
    fact: DataFrame, *, change_time: int = 5, longest_wait: int = 60
) -> DataFrame:
    """Compute total arrivals, arrivals with a connection and their mean wait per location and day.

    A connection is the first departure of another train at least ``change_time`` minutes after the
    arrival, provided it is at most ``longest_wait`` minutes after.
    """
    minute = F.col("minute")
    departures = F.col("departures")
    departs = departures > 0
    desc_window = Window.partitionBy(*_LOCATION_DAY_KEYS).orderBy(minute.desc())
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    inclusive_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)

    minute_counts = _aggregate_trains_by_minute(fact, change_time).withColumns(
        {
            "next_minute": F.last(F.when(departs, minute), True).over(later_window),
            "next_departures": F.last(F.when(departs, departures), True).over(
                later_window
            ),
        }
    )
    next_minute = F.col("next_minute")
    next_departures = F.col("next_departures")
    first_minute = F.when(departs, minute).otherwise(next_minute)
    first_departures = F.when(departs, departures).otherwise(next_departures)

    # Arrivals ready to transfer in the same minute share the first departure, unless the only train
    # departing then is the arriving train itself. That arrival waits for a different train.
    is_own_train = (first_departures == 1) & F.col("own_departure").eqNullSafe(
        first_minute
    )
    same_train_next = (next_departures == 1) & F.col("leaves_again").eqNullSafe(
        next_minute
    )
    other_train_minute = F.last(
        F.when(departs & ~same_train_next, next_minute), True
    ).over(inclusive_window)

    waits = minute_counts.select(
        *_LOCATION_DAY_KEYS,
        "arrivals",
        is_own_train.cast("int").alias("stranded"),
        (first_minute - minute + change_time).alias("wait"),
        (other_train_minute - minute + change_time).alias("stranded_wait"),
    ).filter(F.col("arrivals") > 0)

    wait = F.col("wait")
    delayed_wait = F.col("stranded_wait")
    direct = F.when(wait <= longest_wait, F.col("arrivals") - F.col("stranded"))
    delayed = F.when(delayed_wait <= longest_wait, F.col("stranded"))

    def sum_all(*columns: Column) -> Column:
        return F.sum(sum(F.coalesce(column, F.lit(0)) for column in columns))

    connected = sum_all(direct, delayed)
    return waits.groupBy(*_LOCATION_DAY_KEYS).agg(
        F.sum("arrivals").alias("arrivals"),
        connected.alias("connected"),
        F.try_divide(sum_all(direct * wait, delayed * delayed_wait), connected).alias(
            "mean_wait"
        ),
    )


def _aggregate_trains_by_minute(fact: DataFrame, change_time: int) -> DataFrame:
    """Count arrivals (offset by ``change_time``) and departures per location, day and minute.

    ``own_departure`` is the earliest departure of an arriving train at or after this minute, and
    ``leaves_again`` is the earliest later departure of a departing train. They identify a minute's
    only departing train without carrying its ID through the aggregation.
    """
    calls = _public_calls(
        fact.filter(F.col(_TRAIN_ID_COLUMN).isNotNull()),
        *_LOCATION_DAY_KEYS,
        _TRAIN_ID_COLUMN,
    )
    trains = calls.groupBy(*_LOCATION_DAY_KEYS, _TRAIN_ID_COLUMN).agg(
        F.collect_set(F.col("arrival") + change_time).alias("ready"),
        F.collect_set("departure").alias("leaving"),
    )
    minute = F.col("minute")
    is_ready = F.array_contains("ready", minute)
    departs = F.array_contains("leaving", minute)
    events = trains.withColumn(
        "minute", F.explode(F.array_union("ready", "leaving"))
    ).withColumn(
        "later", F.array_min(F.filter("leaving", lambda departure: departure > minute))
    )
    return events.groupBy(*_LOCATION_DAY_KEYS, minute).agg(
        F.count_if(is_ready).alias("arrivals"),
        F.count_if(departs).alias("departures"),
        F.min(F.when(is_ready & departs, minute).when(is_ready, F.col("later"))).alias(
            "own_departure"
        ),
        F.min(F.when(departs, F.col("later"))).alias("leaves_again"),
    )


def platform_conflicts(fact: DataFrame) -> DataFrame:
    """Count overlapping occupation pairs and find the first conflict per platform and day.

    A train occupies its platform from arrival through departure; it can't conflict with itself.
    A pair is counted in the minute its later occupation starts, using a running count of active
    occupations. Platforms with fewer than two occupations on a day are omitted.
    """
    calls = _public_calls(
        fact.dropna(subset=[_TRAIN_ID_COLUMN, "platform"]),
        *_PLATFORM_DAY_KEYS,
        _TRAIN_ID_COLUMN,
    )
    start = F.coalesce("arrival", "departure")
    end = F.coalesce("departure", "arrival")
    occupations = (
        calls.filter(start <= end)
        .select(
            *_PLATFORM_DAY_KEYS,
            _TRAIN_ID_COLUMN,
            start.alias("start"),
            end.alias("end"),
        )
        .distinct()
    )
    start_event = F.struct(F.col("start").alias("minute"), F.lit(1).alias("step"))
    end_event = F.struct((F.col("end") + 1).alias("minute"), F.lit(-1).alias("step"))
    events = occupations.select(
        *_PLATFORM_DAY_KEYS, _TRAIN_ID_COLUMN, F.inline(F.array(start_event, end_event))
    )

    def running_total(*partition_by: str, order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0))

    is_start = F.col("step") == 1
    same_train_active = running_total(
        *_PLATFORM_DAY_KEYS, _TRAIN_ID_COLUMN, order_by=["minute", "step"]
    )
    minute_counts = (
        events.withColumn(
            "own_pairs", F.when(is_start, same_train_active - 1).otherwise(0)
        )
        .groupBy(*_PLATFORM_DAY_KEYS, "minute")
        .agg(
            F.count_if(is_start).alias("begun"),
            F.sum("step").alias("step"),
            F.sum("own_pairs").alias("own_pairs"),
        )
    )
    started = F.col("begun")
    already_active = running_total(*_PLATFORM_DAY_KEYS, order_by=["minute"]) - started
    pairs = (
        started * already_active
        + F.shiftright(started * (started - 1), 1)
        - F.col("own_pairs")
    )
    return (
        minute_counts.withColumn("pairs", pairs)
        .groupBy(*_PLATFORM_DAY_KEYS)
        .agg(
            F.sum(started).alias("occupations"),
            F.sum("pairs").alias("conflicts"),
            format_clock_time(F.min(F.when(F.col("pairs") > 0, F.col("minute")))).alias(
                "first_conflict"
            ),
        )
        .filter(F.col("occupations") >= 2)
    )


def service_gaps(fact: DataFrame) -> DataFrame:
    """Find the gaps between consecutive dates with public service at each location.

    ``loaded_days`` counts the gap's dates that have any row in the fact table, so 0 indicates a
    missing load rather than a closure.
    """
    public_stops = fact.filter(any_not_null(["public_arrival", "public_departure"]))
    loaded = number_days(fact, "schedule_date").select("schedule_date", "day_number")
    window = Window.partitionBy("location_key").orderBy("schedule_date")
    previous_date = F.lag("schedule_date").over(window)
    days = (
        public_stops.select(*_LOCATION_DAY_KEYS)
        .distinct()
        .join(F.broadcast(loaded), "schedule_date")
    )
    return days.select(
        "location_key",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("schedule_date", 1).alias("gap_end"),
        (F.datediff("schedule_date", previous_date) - 1).alias("gap_days"),
        (F.col("day_number") - F.lag("day_number").over(window) - 1).alias(
            "loaded_days"
        ),
    ).filter(F.col("gap_days") > 0)
