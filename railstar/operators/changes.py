"""Change detection between two versions of a table or across a series of full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstar.functions.columns import matching_labels, quoted
from railstar.operators.calendar import number_days
from railstar.operators.scd import full_outer_join_by_key


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Classify each key as ``new``, ``absent``, ``changed`` or ``unchanged``.

    Returns the keys, ``change``, ``changed_columns`` (an array, for changed rows only) and each
    side's row as the structs ``old`` and ``new``.
    """
    old_row, new_row = F.col("old"), F.col("new")
    changed_cols = matching_labels(
        {name: ~old_row[name].eqNullSafe(new_row[name]) for name in attributes}
    )
    change_type = (
        F.when(old_row.isNull(), "new")
        .when(new_row.isNull(), "absent")
        .when(F.size(changed_cols) > 0, "changed")
        .otherwise("unchanged")
    )
    return full_outer_join_by_key(old_df, new_df, keys).select(
        *(F.coalesce(new_row[key], old_row[key]).alias(key) for key in keys),
        change_type.alias("change"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        "old",
        "new",
    )


def diff_counts(old_df: DataFrame, new_df: DataFrame, count_col: str) -> DataFrame:
    """Return the groups whose counts differ, with ``old_count`` and ``new_count``.

    All columns except ``count_col`` form the grouping key. A missing group has a count of 0.
    """
    combined = old_df.withColumnRenamed(count_col, "old_count").unionByName(
        new_df.withColumnRenamed(count_col, "new_count"), allowMissingColumns=True
    )
    count_cols = ("old_count", "new_count")
    return (
        combined.groupBy(
            *(quoted(name) for name in combined.columns if name not in count_cols)
        )
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .filter(F.col("old_count") != F.col("new_count"))
    )


def build_version_history(
    snapshots: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of numbered versions from one row per key and date.

    A version starts whenever an attribute differs from the key's previous row. ``valid_to`` is
    exclusive and null for the current version. Each window partition has at most one row per date,
    which bounds its size.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    content = F.struct(*attributes)
    flagged = snapshots.withColumn(
        "_same", content.eqNullSafe(F.lag(content).over(window))
    )
    return flagged.filter(~F.col("_same")).select(
        *keys,
        F.row_number().over(window).alias("version"),
        *attributes,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )


def diff_snapshots(
    snapshots: DataFrame,
    snapshot_dates: DataFrame,
    keys: Sequence[str],
    date_col: str,
    content_col: str,
    id_col: str,
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between consecutive snapshots.

    ``snapshots`` has one row per key and ``date_col``; ``snapshot_dates`` lists every snapshot date
    under the same column name. Returns the later date, the keys, ``change``, ``old_id`` and
    ``new_id``. Rows are compared using ``lag`` and ``lead``, so any number of snapshots needs only
    one shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    windowed = snapshots.join(
        F.broadcast(number_days(snapshot_dates, date_col)), date_col
    ).withColumns(
        {
            "_continues": F.lag(date_col)
            .over(window)
            .eqNullSafe(F.col("previous_day")),
            "_is_continued": F.lead(date_col)
            .over(window)
            .eqNullSafe(F.col("next_day")),
            "_before": F.lag(F.struct(content_col, id_col)).over(window),
        }
    )
    prev_row = F.col("_before")
    current_id = F.col(id_col)
    null_id = F.lit(None)

    def build_event(event_date_col, change_type, old_id, new_id):
        values = {
            date_col: F.col(event_date_col),
            "change": F.lit(change_type),
            "old_id": old_id,
            "new_id": new_id,
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    has_changed = prev_row.isNotNull() & ~prev_row[content_col].eqNullSafe(
        F.col(content_col)
    )
    upsert_event = F.when(
        ~F.col("_continues"), build_event(date_col, "added", null_id, current_id)
    ).when(has_changed, build_event(date_col, "changed", prev_row[id_col], current_id))
    delete_event = F.when(
        ~F.col("_is_continued"), build_event("next_day", "removed", current_id, null_id)
    )
    events = windowed.select(
        *keys, F.inline(F.array_compact(F.array(upsert_event, delete_event)))
    )
    return events.select(date_col, *keys, "change", "old_id", "new_id")
