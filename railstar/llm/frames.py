"""Shared DataFrame helpers for the operators: passthrough columns, join hints and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    quoted,
)

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_inputs(df: DataFrame, **inputs: str) -> DataFrame:
    """Select only the ``inputs`` columns, aliasing each to its keyword name."""
    return df.select(
        *(F.col(quoted(column)).alias(name) for name, column in inputs.items())
    )


def select_with_passthrough(df: DataFrame, **inputs: str) -> DataFrame:
    """Like ``select_inputs``, but also keep all original columns under temporary names.

    Use ``restore_with_results`` to restore the original names.
    """
    extended_df = df.select("*", *(F.col(quoted(column)) for column in inputs.values()))
    return extended_df.toDF(*_passthrough_names(df), *inputs)


def restore_with_results(
    df: DataFrame, processed_df: DataFrame, results: dict[str, ColumnOrName]
) -> DataFrame:
    """Select the original columns of ``df``, plus ``results``, from ``processed_df``.

    A result replaces an existing column of the same name; other results are appended.
    """
    pending = {
        name.lower(): (name, as_column(value)) for name, value in results.items()
    }
    result_names, columns = set(pending), []
    for name, passthrough_name in zip(df.columns, _passthrough_names(df)):
        if name.lower() not in result_names:
            columns.append((name, F.col(passthrough_name)))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()))
    # Rename last, or Spark could resolve an internal name in a result to the caller's column.
    names, values = zip(*columns, *pending.values())
    return processed_df.select(*values).toDF(*names)


def _passthrough_names(df: DataFrame) -> list[str]:
    return [f"_aside{position}" for position in range(len(df.columns))]


def compute(df: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns and prevent Spark from inlining them into later lambdas and filters."""
    # Generator expressions are interpreted, so evaluate the values in a codegen projection and use
    # the generator only to pass them through.
    temp_names = {name: f"_{name}" for name in values}
    projected_df = df.select(
        "*", *(value.alias(temp_names[name]) for name, value in values.items())
    )
    barrier = with_pushdown_barrier(
        **{name: F.col(alias) for name, alias in temp_names.items()}
    )
    return projected_df.select("*", barrier).drop(*temp_names.values())


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def hint_lookup_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow table with unique keys to avoid sorting wide rows."""
    return lookup_df.hint("shuffle_hash")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independently of partitioning.

    Rows are prefiltered; otherwise every task would send its own ``max_rows`` rows.
    """
    row_hash = F.xxhash64(*map(quoted, df.columns))
    scale = 1 << 52
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    sampled_df = df.filter(
        F.pmod(row_hash, F.lit(scale)) < int(fraction * scale)
    ).distinct()
    return sampled_df.orderBy(row_hash).limit(max_rows)
