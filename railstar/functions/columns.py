"""Helpers for column lists that are only known at run time."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, since CSV headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def any_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where at least one column is non-null; false if ``columns`` is empty."""
    return reduce(
        operator.or_, (as_column(c).isNotNull() for c in columns), F.lit(False)
    )


def all_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where all columns are null."""
    return ~any_not_null(columns)


def is_blank(line: ColumnOrName) -> Column:
    """Return true where ``line`` is empty or contains only spaces."""
    return F.trim(line) == ""


def list_length(column: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(column), F.lit(0))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def with_pushdown_barrier(**values: Column) -> Column:
    """Select expensive expressions as columns that downstream filters won't re-evaluate.

    Predicate pushdown copies a projection's expressions into the filter. Spark doesn't push the
    filter below a generator, so the values are wrapped in a single-element array and inlined.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    )
