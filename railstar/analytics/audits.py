"""Data quality audits that show where and why rows are lost between landing and the mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from railstar import files
from railstar.functions.columns import (
    all_null,
    with_pushdown_barrier,
    is_blank,
    list_length,
)
from railstar.functions.dates import parse_strict_date
from railstar.functions.json import parse_json_members, parse_strict_json
from railstar.operators.calendar import (
    VALIDITY_COLUMNS,
    expand_days,
    expand_weeks,
    build_calendar,
    with_validity,
)
from railstar.operators.nested import explode_children
from railstar.operators.star import (
    select_dimension_attributes,
    join_dimension,
    find_orphan_keys,
)
from railstar.schemas import (
    END_TYPE,
    HEADER_TYPE,
    LOAD_DATE,
    LOCATION_TYPE,
    SCHEDULE_TYPE,
    SCHEDULE_VALIDITY,
    STOP_LIST,
    STOP_TIMES,
    record,
)
from railstar.sources import feed
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import LandingZone
from railstar.sources.raw_files import read_recoverable_lines
from railstar.workspace import materialize


def audit_files(zone: LandingZone, paths: Sequence[str]) -> DataFrame:
    """Count lines, records and malformed lines per ``path``, and flag whether it is ``complete``.

    A complete file has a header record, an end marker and a valid gzip stream. Returns one row per
    file regardless of its name, even if it is empty or corrupt.
    """
    standard_paths = [
        p for p in paths if p.endswith(".gz") and files.is_visible(p.rpartition("/")[2])
    ]
    try:
        return materialize(
            _audit_paths(zone, standard_paths, sorted(set(paths) - set(standard_paths)))
        )
    except feed.JOB_FAILURES as error:
        if not feed.is_read_failure(error):
            raise
    return materialize(_audit_paths(zone, [], paths))


def _audit_paths(
    zone: LandingZone, standard_paths: Sequence[str], fallback_paths: Sequence[str]
) -> DataFrame:
    lines = feed.repartition_large_files(feed.read_files(zone, standard_paths))
    lines = lines.select(
        "source_file", "line", F.lit(None).cast("string").alias("fault")
    )
    if fallback_paths:
        lines = lines.union(
            read_recoverable_lines(zone.spark, zone.root, fallback_paths)
        )
    schema = record(
        SCHEDULE_TYPE, LOCATION_TYPE, HEADER_TYPE, **{END_TYPE: BooleanType()}
    )
    values = F.col("values")
    has_header_and_end_marker = (F.count(values[HEADER_TYPE]) > 0) & (
        F.count_if(values[END_TYPE]) > 0
    )
    # Add a placeholder row with a null line per file so that empty files appear in the result.
    placeholders = create_local_dataframe(
        zone.spark, zip([*standard_paths, *fallback_paths]), "source_file string"
    )
    parsed = lines.select(
        "*", with_pushdown_barrier(values=parse_strict_json("line", schema))
    )
    rows = parsed.unionByName(placeholders, allowMissingColumns=True)
    return rows.groupBy(F.col("source_file").alias("path")).agg(
        F.count("line").alias("line_count"),
        F.count(values[SCHEDULE_TYPE]).alias("schedules"),
        F.count(values[LOCATION_TYPE]).alias("locations"),
        F.count_if(values.isNull() & ~is_blank("line")).alias("malformed"),
        (has_header_and_end_marker & (F.count("fault") == 0)).alias("complete"),
    )


def profile_field_usage(lines: DataFrame) -> DataFrame:
    """Count field usage per record type and ``landing_day``, with each field's first-seen date.

    No schema is assumed: any top-level key that holds an object is a record type. Duplicate keys
    within a line count once, using the last value.
    """
    records = lines.select("landing_day", F.inline(parse_json_members("line"))).filter(
        "is_object"
    )
    fields = records.select(
        "landing_day",
        F.col("key").alias("record_type"),
        F.explode(parse_json_members("value")).alias("field"),
    )
    field_name = F.col("field.key").alias("field_name")
    usage = fields.groupBy("landing_day", "record_type", field_name).agg(
        F.count("*").alias("present"), F.count("field.value").alias("non_null")
    )
    field_window = Window.partitionBy("record_type", "field_name")
    return usage.withColumn("first_seen", F.min("landing_day").over(field_window))


def find_invalid_associations(
    associations: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Find associations that conflict with the schedules of the same ``landing_day``.

    An association states that two trains join, divide or follow on at a location. Returns one row
    per association and invalid train. ``problem`` is ``unknown_train`` if the train has no
    schedule, or ``not_calling`` if none of its schedules includes the location.
    """
    train_key = ["landing_day", "cif_train_uid"]
    stop_location = F.explode_outer(f"{STOP_LIST}.tiploc_code").alias("location")
    calls = materialize(schedules.select(*train_key, stop_location).distinct())
    trains = materialize(
        calls.select(*train_key, F.lit("not_calling").alias("problem")).distinct()
    )

    uid_cols = ("main_train_uid", "assoc_train_uid")
    distinct_associations = associations.select(
        "landing_day", *uid_cols, "category", "location"
    ).distinct()
    associated_trains = distinct_associations.withColumn(
        "cif_train_uid", F.explode(F.array_distinct(F.array(*uid_cols)))
    )
    unmatched = associated_trains.join(
        calls, [*train_key, "location"], "left_anti"
    ).join(trains, train_key, "left")
    return unmatched.select(*associated_trains.columns, "problem").fillna(
        "unknown_train", "problem"
    )


def unknown_codes(schedules: DataFrame, locations: DataFrame) -> DataFrame:
    """Return stop codes missing from the location dimension, with stop counts and suggested fixes.

    ``suggested_code`` is the smallest known code that differs only in case or padding, if any.
    """
    stops = schedules.select(
        F.explode(f"{STOP_LIST}.tiploc_code").alias("tiploc_code")
    ).dropna()
    stop_counts = stops.groupBy("tiploc_code").agg(F.count("*").alias("stops"))
    unknown = join_dimension(
        stop_counts, locations.select("tiploc_code"), "tiploc_code", "left_anti"
    )
    normalized_code = F.upper(F.trim("tiploc_code")).alias("plain")
    suggestions = locations.groupBy(normalized_code).agg(
        F.min("tiploc_code").alias("suggested_code")
    )
    return join_dimension(
        unknown.select("*", normalized_code), suggestions, "plain", "left"
    ).drop("plain")


def calendar_coverage(schedules: DataFrame, dates: DataFrame) -> DataFrame:
    """Build a calendar over all valid schedule bounds; ``is_stored`` flags days in ``dates``."""
    bounds = F.array(
        parse_strict_date("schedule_start_date"), parse_strict_date("schedule_end_date")
    )
    stored_dates = dates.select(parse_strict_date("date"), F.lit(True)).toDF(
        "calendar_date", "is_stored"
    )
    calendar = build_calendar(schedules.select(F.explode(bounds)))
    coverage = join_dimension(
        calendar, stored_dates.distinct(), "calendar_date", "left"
    )
    return coverage.fillna(False, "is_stored")


def rejected_stops(
    schedules: DataFrame, dates: DataFrame, locations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count rejected fact rows and their source records per load, reason and missing value.

    The reason is the first dimension lookup that fails, in the order date, location, status.
    Counts are computed as stops times dates, so the rejected fact rows are never generated.
    """
    known_dates = dates.select(parse_strict_date("date").alias("schedule_date"))
    location_codes = locations.select("tiploc_code")
    status_codes = statuses.select(F.col("code").alias("train_status"))
    schedule_ranges = with_validity(schedules, *SCHEDULE_VALIDITY).withColumnRenamed(
        LOAD_DATE, "load_date"
    )
    record_cols = ("load_date", "record_id", *VALIDITY_COLUMNS)

    def expand_and_join_dates(df: DataFrame, how: str) -> DataFrame:
        daily_rows = expand_days(expand_weeks(df), "schedule_date")
        return join_dimension(daily_rows, known_dates, "schedule_date", how)

    def build_rejection(reason: str, value_col: str) -> Column:
        # Use a single struct so the aggregation can't reuse the partitioning of the join on the
        # code. Otherwise Spark would preserve that partitioning instead of splitting the hub
        # location's skewed partition.
        missing_value = F.col(value_col).cast("string").alias("missing_value")
        return F.struct(F.lit(reason).alias("reason"), missing_value).alias("loss")

    def count_rejected_stops(
        records: DataFrame, how: str, rejection: Column
    ) -> DataFrame:
        stops = explode_children(
            records, STOP_LIST, ["tiploc_code"], [*record_cols, "train_status"]
        )
        rejected = join_dimension(stops, location_codes, "tiploc_code", how)
        return rejected.groupBy(*record_cols, rejection).agg(
            F.count("*").alias("stops")
        )

    stop_counts = schedule_ranges.select(
        *record_cols, list_length(f"{STOP_LIST}.tiploc_code").alias("stops")
    )
    date_rejections = expand_and_join_dates(
        stop_counts.filter(F.col("stops") > 0), "left_anti"
    ).select(
        "load_date", build_rejection("date", "schedule_date"), "record_id", "stops"
    )
    unknown_status_records = join_dimension(
        schedule_ranges, status_codes, "train_status", "left_anti"
    )
    stop_rejections = count_rejected_stops(
        schedule_ranges, "left_anti", build_rejection("location", "tiploc_code")
    ).union(
        count_rejected_stops(
            unknown_status_records,
            "left_semi",
            build_rejection("status", "train_status"),
        )
    )
    per_record = expand_and_join_dates(stop_rejections, "left_semi").groupBy(
        "load_date", "loss", "record_id"
    )
    return (
        date_rejections.unionByName(per_record.agg(F.sum("stops").alias("stops")))
        .groupBy("load_date", "loss.reason", "loss.missing_value")
        .agg(F.sum("stops").alias("lost_rows"), F.count("*").alias("records"))
    )


def star_integrity(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return orphaned surrogate keys in the fact table, with their row counts and date ranges."""
    return find_orphan_keys(
        fact,
        {
            "schedule_date_key": dates,
            "location_key": locations,
            "train_status_key": statuses,
        },
        F.count("*").alias("fact_rows"),
        F.min("schedule_date").alias("first_date"),
        F.max("schedule_date").alias("last_date"),
    )


def reconcile_mart(
    fact: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Break down each date's fact rows into orphaned, untimed, unnamed and counted in the mart."""
    row_counts = fact.groupBy("schedule_date", "schedule_date_key", "location_key").agg(
        F.count("*").alias("rows"), F.count_if(all_null(STOP_TIMES)).alias("untimed")
    )
    date_flags = select_dimension_attributes(
        dates, "schedule_date_key", F.lit(True).alias("dated")
    )
    location_flags = select_dimension_attributes(
        locations, "location_key", F.col("description").isNotNull().alias("named")
    )
    row_counts = join_dimension(row_counts, date_flags, "schedule_date_key", "left")
    row_counts = join_dimension(row_counts, location_flags, "location_key", "left")

    total, untimed = F.col("rows"), F.col("untimed")
    is_matched = F.col("dated").isNotNull() & F.col("named").isNotNull()
    category_counts = {
        "orphan_rows": F.when(~is_matched, total),
        "untimed_rows": F.when(is_matched, untimed),
        "unnamed_rows": F.when(is_matched & ~F.col("named"), total - untimed),
        "counted_rows": F.when(is_matched & F.col("named"), total - untimed),
    }
    return row_counts.groupBy("schedule_date").agg(
        F.sum(total).alias("fact_rows"),
        *(
            F.sum(count.otherwise(0)).alias(name)
            for name, count in category_counts.items()
        ),
    )
