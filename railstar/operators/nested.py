"""Operators for nested arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_nested_fields(path: str, fields: Sequence[str]) -> Column:
    """Select only ``fields`` from the array of structs at ``path``.

    Spark reads the whole struct from Parquet once it is exploded or passed to a lambda. Zipping the
    required fields enables nested schema pruning. A null element becomes a struct of nulls.
    """
    return F.arrays_zip(*(F.col(f"{path}.{field}").alias(field) for field in fields))


def explode_children(
    df: DataFrame,
    path: str,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    *,
    position_as: str | None = None,
) -> DataFrame:
    """Explode the array at ``path``, returning the ``keep`` columns and each element's ``fields``.

    A null or empty array produces no rows. ``position_as`` adds the element's 1-based position.
    """
    exploded = df.select(
        *keep,
        F.posexplode(project_nested_fields(path, fields)).alias("_index", "_child"),
    )
    position = [(F.col("_index") + 1).alias(position_as)] if position_as else []
    return exploded.select(*keep, *position, "_child.*")


def adjacent_pairs(items: Column, current_field: str, next_field: str) -> Column:
    """Pair each array element with the next in a struct. The last element is paired with null."""
    successors = F.slice(items, 2, F.array_size(items))
    return F.arrays_zip(items.alias(current_field), successors.alias(next_field))
