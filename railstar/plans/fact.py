"""Silver layer: the fact table, with one row per train, stop and running date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import list_length, quoted
from railstar.functions.dates import parse_strict_date
from railstar.operators.calendar import (
    VALIDITY_COLUMNS,
    count_per_day,
    date_span,
    distinct_days,
    expand_days,
    expand_weeks,
    with_validity,
)
from railstar.operators.changes import diff_counts
from railstar.operators.nested import explode_children
from railstar.operators.sizing import fits_broadcast, repartition_by_date
from railstar.operators.star import resolve_key
from railstar.plans.jobs import Job, Run
from railstar.plans.warehouse import Warehouse
from railstar.schemas import (
    FACT_SCHEMA,
    SCHEDULE_VALIDITY,
    STOP_DETAILS,
    STOP_LIST,
    SURROGATE_KEY,
)
from railstar.tables.partitioned import PartitionedTable
from railstar.workspace import materialize

_TRAIN = ("cif_train_uid", "cif_stp_indicator", "atoc_code")

# Opening and closing a week's seven files takes about as long as writing this many rows.
_ROWS_PER_WEEK_OF_FILES = 20_000

# Each hash is eight bytes, but uses several times that in a hash table.
_MOST_BROADCAST_HASHES = 500_000
_HASHES_PER_TASK = 2_000_000


def build_scheduled_stops(
    schedules: DataFrame, dates: DataFrame, locations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Build fact rows from bronze ``schedules``, keeping those that match all three dimensions.

    Cancellations and overlays are kept alongside the schedules they replace. The output is
    partitioned for writing: partitions are evenly sized and span as few weeks as possible, even
    when weeks are skewed. This takes a single shuffle, of the weekly rows before daily expansion.

    The location key is a random string that would be about half of the shuffled data, so it is
    joined afterwards. A non-broadcast join must come first, or its shuffle would undo the balancing.
    """
    clipped_df = clip_to_calendar(schedules, dates)
    stops_df = _explode_stops_with_status(
        clipped_df, statuses, keep=[*_TRAIN, "record_id"]
    )

    def expand_and_repartition(df: DataFrame) -> DataFrame:
        return repartition_by_date(
            expand_weeks(df), _estimate_rows_per_week(clipped_df), salt="record_id"
        )

    if fits_broadcast(locations.select("tiploc_code", SURROGATE_KEY)):
        weekly_df = _join_location_keys(expand_and_repartition(stops_df), locations)
    else:
        weekly_df = expand_and_repartition(_join_location_keys(stops_df, locations))
    return join_date_keys(expand_days(weekly_df, "schedule_date"), dates).selectExpr(
        *FACT_SCHEMA.names
    )


def _estimate_rows_per_week(clipped_df: DataFrame) -> DataFrame:
    """Estimate each week's row count from stop list lengths, plus a fixed file overhead."""
    stop_counts_df = clipped_df.select(
        *VALIDITY_COLUMNS, list_length(f"{STOP_LIST}.tiploc_code").alias("stops")
    )
    row_count = F.sum(F.col("stops") * F.bit_count("running_days"))
    return (
        expand_weeks(stop_counts_df)
        .groupBy("week_start")
        .agg(row_count + _ROWS_PER_WEEK_OF_FILES)
    )


def clip_to_calendar(schedules: DataFrame, dates: DataFrame) -> DataFrame:
    """Parse each schedule's validity period and clip it to the date dimension's range."""
    calendar_range = date_span(dates, parse_strict_date("date"))
    return with_validity(schedules, *SCHEDULE_VALIDITY, within=calendar_range)


def build_weekly_stops(
    clipped_df: DataFrame,
    locations: DataFrame,
    statuses: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the fact at weekly grain: one row per schedule, stop and week, with no date key.

    ``clipped_df`` comes from ``clip_to_calendar``. Keys are resolved before date expansion to
    minimize join input: the status once per schedule and the location once per stop.
    """
    return expand_weeks(
        _join_location_keys(
            _explode_stops_with_status(clipped_df, statuses, keep), locations
        )
    )


def _explode_stops_with_status(
    clipped_df: DataFrame, statuses: DataFrame, keep: Sequence[str]
) -> DataFrame:
    matched_df = resolve_key(
        clipped_df,
        statuses,
        on="train_status",
        natural_key="code",
        key_as="train_status_key",
    )
    parent_cols = [*keep, "train_status_key", *VALIDITY_COLUMNS]
    return explode_children(
        matched_df, STOP_LIST, ["tiploc_code", *STOP_DETAILS], parent_cols
    )


def _join_location_keys(stops_df: DataFrame, locations: DataFrame) -> DataFrame:
    matched_df = resolve_key(
        stops_df, locations, on="tiploc_code", key_as="location_key"
    )
    return matched_df.drop("tiploc_code")


def join_date_keys(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the date dimension's surrogate key for ``schedule_date``, dropping unmatched rows."""
    return resolve_key(
        df,
        dates,
        on="schedule_date",
        natural_key=parse_strict_date("date"),
        key_as="schedule_date_key",
    )


def preview_refresh(
    fact: DataFrame,
    schedules: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Dry-run a load of ``schedules`` and return each date's fact row count before and after.

    Even a single row overwrites a whole date partition, so a truncated feed can remove most of a
    day's data. ``action`` is ``added``, ``replaced`` or ``kept``. No fact rows are generated.
    """
    weekly_df = build_weekly_stops(
        clip_to_calendar(schedules, dates), locations, statuses
    )
    new_counts_df = join_date_keys(
        count_per_day(weekly_df, [], "schedule_date", "loaded"), dates
    )
    existing_counts_df = fact.groupBy("schedule_date").agg(F.count("*").alias("stored"))
    action = F.when(F.col("stored").isNull(), "added").when(
        F.col("loaded").isNull(), "kept"
    )
    return existing_counts_df.join(new_counts_df, "schedule_date", "full").select(
        "schedule_date",
        action.otherwise("replaced").alias("action"),
        F.coalesce("stored", F.lit(0)).alias("rows_before"),
        F.coalesce("loaded", "stored").alias("rows_after"),
    )


def build_fact_job(warehouse: Warehouse, *upstream: Job) -> Job:
    """Build a job that overwrites the fact partition of each date the day's schedules run on."""

    def load(_: Run, **input_dfs: DataFrame) -> None:
        warehouse.fact.replace_partitions(
            build_scheduled_stops(**input_dfs), clustered=True
        )

    inputs = {
        "schedules": warehouse.schedule.read_days,
        "dates": lambda _: warehouse.dim_date.read(),
        "locations": lambda _: warehouse.dim_location.read(),
        "statuses": lambda _: warehouse.dim_train_status.read(),
    }
    return Job(warehouse.fact.name, inputs, load, upstream)


def deduplicate_partitions(table: PartitionedTable) -> list[date]:
    """Remove duplicate rows by rewriting the affected date partitions; return their dates.

    The first pass shuffles only a hash per row. Rows that share a hash are then shuffled and
    compared in full, while the rest are copied without a shuffle. A partition is fully shuffled
    only if it has too many duplicate hashes to broadcast. If interrupted, run it again to finish.
    """
    df = table.read()
    if df is None:
        return []
    [date_col], digest = table.partition_by, F.xxhash64(*map(quoted, df.columns))
    with table.draft() as scratch, table.draft() as draft:
        duplicate_hashes_df = materialize(
            _find_duplicate_hashes(df, date_col, digest), scratch.path
        )
        hash_counts = dict(
            duplicate_hashes_df.groupBy(date_col).count().dropna().collect()
        )
        if not hash_counts:
            return []
        for days in _batch_dates_by_size(hash_counts, _MOST_BROADCAST_HASHES):
            candidates_df = table.read_days(*days)
            if sum(map(hash_counts.get, days)) <= _MOST_BROADCAST_HASHES:
                hashes_df = F.broadcast(
                    duplicate_hashes_df.filter(F.col(date_col).isin(days)).select(
                        "_hash"
                    )
                )
                join_condition = digest == F.col("_hash")
                draft.append(
                    candidates_df.join(hashes_df, join_condition, "left_anti"),
                    clustered=True,
                )
                candidates_df = candidates_df.join(
                    hashes_df, join_condition, "left_semi"
                )
            draft.append(candidates_df.distinct())
        count_dfs = (
            side.groupBy(date_col).count()
            for side in (table.read_days(*hash_counts), draft.rows())
        )
        changed_days = distinct_days(diff_counts(*count_dfs, "count"), date_col)
        table.exchange_days(draft, changed_days)
    return changed_days


def _find_duplicate_hashes(df: DataFrame, day: str, digest: Column) -> DataFrame:
    """Return the (``day``, ``_hash``) pairs that occur in more than one row.

    Nearly all hashes are unique, so map-side aggregation would only waste task memory.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, df.count() // _HASHES_PER_TASK + 1)
    hashes_df = df.select(day, digest.alias("_hash")).repartition(num_tasks, "_hash")
    return hashes_df.groupBy(day, "_hash").count().filter("count > 1").drop("count")


def _batch_dates_by_size(sizes: Mapping[date, int], limit: int) -> list[list[date]]:
    """Batch dates in order, up to a total size of ``limit``; an oversized date is its own batch."""
    batches, remaining_capacity = [], 0
    for day, size in sorted(sizes.items()):
        if size > remaining_capacity:
            batches.append([])
            remaining_capacity = limit
        batches[-1].append(day)
        remaining_capacity -= size
    return batches
