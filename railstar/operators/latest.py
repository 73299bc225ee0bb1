"""Deduplicate by key, keeping the latest row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import quoted


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, including null keys.

    ``order_by`` must break all ties between a key's distinct rows; nulls sort lowest. All values
    come from the selected row. ``count_as`` adds a column with the key's input row count.

    Uses an aggregation rather than a window to avoid skew: each task shuffles one row per key, so
    a hot key costs no more than any other.
    """
    if not order_by:
        raise ValueError(
            "order_by must name the columns that tell which row is the latest"
        )
    values_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    order_sql = ", ".join(map(quoted, order_by))
    grouped = df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"max_by(struct({values_sql}), struct({order_sql})) AS _latest"),
        F.expr("count(*) AS _rows"),
    )
    columns = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return grouped.selectExpr(
        *columns, *([f"_rows AS {quoted(count_as)}"] if count_as else [])
    )
