"""Graph analytics and routing over the rail network derived from schedule stop lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import any_not_null, with_pushdown_barrier
from railstar.functions.dates import MINUTES_PER_DAY, minute_of_day, parse_working_time
from railstar.operators.calendar import (
    expand_weeks,
    runs_on,
    with_running_span,
    with_validity,
)
from railstar.operators.graph import (
    connected_components,
    shortest_path_costs,
    page_rank,
)
from railstar.operators.latest import latest_per_key
from railstar.operators.nested import (
    adjacent_pairs,
    project_nested_fields,
    explode_children,
)
from railstar.operators.star import join_dimension
from railstar.schemas import RECORD_ORDER, SCHEDULE_KEY, SCHEDULE_VALIDITY, STOP_LIST
from railstar.workspace import intermediate_results, materialize

_TIPLOC_CODES_PATH = f"{STOP_LIST}.tiploc_code"


def _build_edges(df: DataFrame, codes: Column, *passthrough_cols: str) -> DataFrame:
    """Return a ``source``, ``target`` row for each pair of adjacent codes, excluding self-loops."""
    pairs = df.select(
        *passthrough_cols, F.inline(adjacent_pairs(codes, "source", "target"))
    )
    return pairs.filter(F.col("source") != F.col("target"))


def _explode_stop_nodes(schedules: DataFrame) -> DataFrame:
    return schedules.select(F.explode(_TIPLOC_CODES_PATH).alias("node")).dropna()


def _stop_codes_with_time(time_field: str) -> Column:
    """Return a schedule's stop codes in travel order, with null where ``time_field`` is null."""
    return F.zip_with(
        _TIPLOC_CODES_PATH,
        f"{STOP_LIST}.{time_field}",
        lambda code, t: F.when(t.isNotNull(), code),
    )


def _calling_pattern() -> list[Column]:
    return [
        _stop_codes_with_time("public_departure").alias("boarding"),
        _stop_codes_with_time("public_arrival").alias("alighting"),
    ]


def _get_latest_schedules(schedules: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record of each schedule, with its validity fields and ``columns``."""
    required_cols = dict.fromkeys([*SCHEDULE_KEY, *RECORD_ORDER, *SCHEDULE_VALIDITY])
    return latest_per_key(
        schedules.select(*required_cols, *columns), SCHEDULE_KEY, RECORD_ORDER
    )


def link_traffic(schedules: DataFrame) -> DataFrame:
    """Count weekly movements and operators on each link between consecutive stops."""
    latest = _get_latest_schedules(
        schedules, "atoc_code", F.col(_TIPLOC_CODES_PATH).alias("codes")
    )
    weeks = expand_weeks(with_validity(latest, *SCHEDULE_VALIDITY))
    return (
        _build_edges(weeks, F.col("codes"), "week_start", "running_days", "atoc_code")
        .groupBy(
            F.col("source").alias("from_code"),
            F.col("target").alias("to_code"),
            "week_start",
        )
        .agg(
            F.sum(F.bit_count("running_days")).alias("movements"),
            F.count_distinct("atoc_code").alias("operators"),
        )
    )


def running_times(schedules: DataFrame) -> DataFrame:
    """Return the fastest, median and slowest working time for each link between consecutive stops.

    Time is measured from departing or passing one stop to arriving at or passing the next, wrapping
    at midnight. It has 2,880 possible values, which bounds the exact median's aggregation state.
    """
    stops = project_nested_fields(
        STOP_LIST, ["tiploc_code", "arrival", "departure", "pass"]
    ).alias("stops")
    pairs = F.inline(adjacent_pairs(F.col("stops"), "here", "there"))
    departure_time = F.coalesce(
        parse_working_time("here.departure"), parse_working_time("here.pass")
    )
    arrival_time = F.coalesce(
        parse_working_time("there.arrival"), parse_working_time("there.pass")
    )
    leg = with_pushdown_barrier(
        from_code=F.col("here.tiploc_code"),
        to_code=F.col("there.tiploc_code"),
        minutes=F.pmod(arrival_time - departure_time, F.lit(MINUTES_PER_DAY)),
    )
    legs = _get_latest_schedules(schedules, stops).select(pairs).select(leg)
    return (
        legs.filter("from_code != to_code AND minutes IS NOT NULL")
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("timings"),
            F.min("minutes").alias("fastest"),
            F.median("minutes").alias("median"),
            F.max("minutes").alias("slowest"),
        )
    )


def direct_services(schedules: DataFrame) -> DataFrame:
    """Count the schedules and runs that offer a direct passenger service between two locations.

    Schedules are first aggregated by calling pattern. Location pairs are then generated once per
    pattern from its own stop list, which avoids a self-join.
    """
    latest = with_running_span(
        _get_latest_schedules(schedules, *_calling_pattern()), *SCHEDULE_VALIDITY
    )
    aggregations = [
        F.sum("schedules").alias("schedules"),
        F.sum("runs").alias("runs"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    schedule_counts = latest.withColumn("schedules", (F.col("runs") > 0).cast("int"))
    patterns = (
        schedule_counts.groupBy("boarding", "alighting")
        .agg(*aggregations)
        .filter(F.col("runs") > 0)
    )

    first_boarding = F.array_position("boarding", F.col("from_code")).cast("int")
    later_stops = F.slice("alighting", first_boarding + 1, F.size("alighting"))
    return (
        patterns.withColumn("from_code", F.explode(F.array_distinct("boarding")))
        .withColumn("to_code", F.explode(F.array_distinct(later_stops)))
        .filter(F.col("from_code") != F.col("to_code"))
        .groupBy("from_code", "to_code")
        .agg(*aggregations)
    )


def separate_networks(schedules: DataFrame) -> DataFrame:
    """Return each location's connected ``component``, named by its smallest code, and its size.

    All stops of a schedule are linked to one of them, so even a long route takes a single hop.
    """
    routes = schedules.select(
        F.col(_TIPLOC_CODES_PATH).alias("codes"),
        F.array_min(_TIPLOC_CODES_PATH).alias("source"),
    )
    labels = connected_components(
        routes.select("source", F.explode("codes").alias("target"))
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    # One component usually holds most locations, which makes its label a hot key.
    members = join_dimension(labels, materialize(components), "label")
    return members.select(
        F.col("node").alias("tiploc_code"), "component", "component_size"
    )


def location_importance(schedules: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each location's PageRank, weighting links by the number of schedules using them."""
    links = _build_edges(schedules, F.col(_TIPLOC_CODES_PATH)).groupBy(
        "source", "target"
    )
    scores = page_rank(links.agg(F.count("*").alias("weight")), iterations=iterations)
    return scores.withColumnRenamed("node", "tiploc_code")


def find_busiest_location(schedules: DataFrame) -> DataFrame:
    """Return the ``tiploc_code`` with the most stops, breaking ties by the smallest code."""
    ranking = (
        _explode_stop_nodes(schedules)
        .groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
    )
    return ranking.limit(1).select(F.col("node").alias("tiploc_code"))


def compute_min_rides(schedules: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum rides from any of ``origins`` to each location, or null if unreachable.

    Dates and times are ignored. Each iteration boards every calling pattern at its first reached
    stop and alights at all later ones, which avoids enumerating every pair of stops.
    """
    patterns = schedules.groupBy(*_calling_pattern()).agg(
        F.min("record_id").alias("trip")
    )
    with intermediate_results(schedules.sparkSession) as checkpoint:
        patterns = checkpoint(patterns)
        boardings = patterns.select(
            "trip", F.posexplode("boarding").alias("index", "node")
        )

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boarded = boardings.join(frontier, "node").groupBy("trip")
            boarded = boarded.agg(
                F.min("index").alias("index"), F.min("cost").alias("cost")
            )
            later_stops = F.slice("alighting", F.col("index") + 2, F.size("alighting"))
            rides = patterns.join(boarded, "trip").withColumn("cost", F.col("cost") + 1)
            return rides.select(F.explode(later_stops).alias("node"), "cost").dropna()

        source_nodes = origins.select(
            F.col("tiploc_code").alias("node"), F.lit(0).alias("cost")
        )
        min_rides = shortest_path_costs(source_nodes, expand_frontier)
    locations = (
        _explode_stop_nodes(schedules).distinct().join(min_rides, "node", "left")
    )
    return locations.withColumnsRenamed(
        {"node": "tiploc_code", "cost": "trains_needed"}
    )


def compute_earliest_arrivals(
    schedules: DataFrame,
    origins: DataFrame,
    day: date | None,
    *,
    leave_at: int = 6 * 60,
    change_time: int = 5,
) -> DataFrame:
    """Return the earliest arrival minute on ``day`` from ``origins`` to each other location.

    Journeys start at or after minute ``leave_at``, and each transfer takes ``change_time`` minutes.
    Rides that arrive at an earlier clock time than they depart are excluded.
    """
    active_schedules = schedules.filter(
        runs_on(F.lit(day).cast("date"), *SCHEDULE_VALIDITY)
    )
    fields = ["tiploc_code", "public_arrival", "public_departure"]
    stops = explode_children(
        active_schedules, STOP_LIST, fields, ["record_id"], position_as="position"
    )
    calls = stops.select(
        F.col("record_id").alias("trip"),
        "position",
        F.col("tiploc_code").alias("node"),
        with_pushdown_barrier(
            arrival=minute_of_day("public_arrival"),
            departure=minute_of_day("public_departure"),
        ),
    ).filter(F.col("node").isNotNull() & any_not_null(["arrival", "departure"]))

    def precedes_arrival(boarding: Column) -> Column:
        is_earlier_stop = boarding["position"] < F.col("position")
        return is_earlier_stop & (boarding["departure"] <= F.col("arrival"))

    with intermediate_results(schedules.sparkSession) as checkpoint:
        calls = checkpoint(calls)

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            candidate_calls = calls.join(frontier, "node")
            feasible_departures = candidate_calls.filter(
                F.col("departure") >= F.col("cost") + change_time
            )
            boarded = feasible_departures.groupBy("trip").agg(
                F.collect_list(F.struct("position", "departure")).alias("boardings")
            )
            arrivals = calls.join(boarded, "trip").filter(
                F.exists("boardings", precedes_arrival)
            )
            return arrivals.select("node", F.col("arrival").alias("cost"))

        # Seed origins at leave_at - change_time so boarding is possible from leave_at. No ride can
        # arrive that early if change_time is positive, but exclude origins explicitly to be safe.
        source_nodes = checkpoint(origins.select(F.col("tiploc_code").alias("node")))
        earliest_arrivals = shortest_path_costs(
            source_nodes.withColumn("cost", F.lit(leave_at - change_time)),
            expand_frontier,
        )
        destinations = materialize(
            earliest_arrivals.join(source_nodes, "node", "left_anti")
        )
    return destinations.withColumnsRenamed(
        {"node": "tiploc_code", "cost": "arrival_minute"}
    )
