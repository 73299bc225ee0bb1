"""Validate bronze schedules against the feed's rules and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import matching_labels, list_length
from railstar.functions.dates import minute_of_day, parse_strict_date
from railstar.operators.sizing import ensure_parallelism
from railstar.operators.star import join_dimension
from railstar.schemas import STOP_LIST

CLEAN, QUARANTINE = "clean", "quarantine"


def with_rule_violations(schedules: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the validation rules that each record violates.

    Cancellations are exempt from the ``unknown_status`` and ``no_stops`` rules.
    """
    start_date = parse_strict_date("schedule_start_date")
    end_date = parse_strict_date("schedule_end_date")
    not_cancelled = ~F.col("cif_stp_indicator").eqNullSafe("C")
    rules = {
        "missing_uid": F.coalesce("cif_train_uid", F.lit("")) == "",
        "bad_start": start_date.isNull(),
        "bad_end": end_date.isNull(),
        "reversed_range": start_date > end_date,
        "bad_mask": ~F.coalesce("schedule_days_runs", F.lit("")).rlike(r"\A[01]{7}\z"),
        "bad_time": _has_invalid_time("public_arrival")
        | _has_invalid_time("public_departure"),
        "unknown_status": not_cancelled & F.col("_known_status").isNull(),
        "no_stops": not_cancelled & (list_length(STOP_LIST) == 0),
    }
    status_codes = statuses.select(
        F.col("code").alias("train_status"), F.lit(True).alias("_known_status")
    )
    records = ensure_parallelism(schedules, "record_id")
    joined_df = join_dimension(records, status_codes.distinct(), "train_status", "left")
    return joined_df.select(
        *schedules.columns, matching_labels(rules).alias("broken_rules")
    )


def rule_counts(schedules: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count violations per train operator and validation rule."""
    violations = with_rule_violations(schedules, statuses).withColumn(
        "rule", F.explode("broken_rules")
    )
    return violations.groupBy("atoc_code", "rule").agg(F.count("*").alias("records"))


def _has_invalid_time(field: str) -> Column:
    return F.exists(
        f"{STOP_LIST}.{field}", lambda t: t.isNotNull() & minute_of_day(t).isNull()
    )


def quarantine_schedules(
    schedules: DataFrame, statuses: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantine tables under the new directory ``path``, and read both back.

    The tables are two partitions of a single write, so each record is validated once and lands
    in exactly one table, even if the job fails or its input changes mid-run.
    """
    spark = schedules.sparkSession
    validated_df = with_rule_violations(schedules, statuses)
    target_table = F.when(F.size("broken_rules") > 0, QUARANTINE).otherwise(CLEAN)
    routed_df = validated_df.withColumn("table", target_table)
    routed_df.write.partitionBy("table").parquet(path)
    stored_df = spark.read.schema(routed_df.schema).parquet(path)
    clean_df = stored_df.filter(F.col("table") == CLEAN).drop("table", "broken_rules")
    return clean_df, stored_df.filter(F.col("table") == QUARANTINE).drop("table")
