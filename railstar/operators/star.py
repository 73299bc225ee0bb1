"""Star schema joins between a fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from railstar.functions.columns import ColumnOrName, as_column, quoted
from railstar.operators.counting import partial_counts
from railstar.operators.sizing import (
    fits_broadcast,
    fits_shuffle_hash_join,
    is_large_table,
    estimate_task_count,
)
from railstar.schemas import SURROGATE_KEY


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension using a broadcast, shuffle hash or sort-merge join, depending on its size.

    In a shuffle hash join, each task holds only its partition of the dimension and streams ``df``,
    however many rows a hot key has. Sort-merge is used only if that partition is too large, since
    sorting can spill. In both cases, adaptive query execution splits skewed partitions.
    """
    if fits_broadcast(dimension):
        strategy = "broadcast"
    else:
        strategy = "shuffle_hash" if fits_shuffle_hash_join(dimension) else "merge"
    return df.join(dimension.hint(strategy), on, how)


def resolve_key(
    df: DataFrame,
    dimension: DataFrame,
    *,
    on: str,
    key_as: str,
    natural_key: ColumnOrName | None = None,
) -> DataFrame:
    """Look up the dimension's surrogate key by the ``on`` column and add it as ``key_as``.

    ``natural_key`` is the dimension's join key and defaults to ``on``. Rows with a null or
    unmatched key are dropped.
    """
    lookup_df = dimension.select(
        as_column(on if natural_key is None else natural_key).alias(on),
        F.col(SURROGATE_KEY).alias(key_as),
    )
    return join_dimension(df, lookup_df, on)


def select_dimension_attributes(
    dimension: DataFrame, foreign_key: str, *columns: ColumnOrName
) -> DataFrame:
    """Select a dimension's surrogate key, aliased as ``foreign_key``, followed by ``columns``."""
    return dimension.select(F.col(SURROGATE_KEY).alias(foreign_key), *columns)


def star_count(
    fact: DataFrame,
    dimensions: Sequence[DataFrame],
    *,
    by: Sequence[str] = (),
    count_as: str,
) -> DataFrame:
    """Count fact rows per ``by`` columns and dimension attributes, dropping unmatched rows.

    Each dimension comes from ``select_dimension_attributes``. If any is too large to broadcast,
    the fact is pre-aggregated by its foreign keys. Only counts are shuffled, so each task emits
    just a few rows for a hot key.
    """
    keys = [*by, *(dimension.columns[0] for dimension in dimensions)]
    has_atomic_keys = all(
        isinstance(field.dataType, AtomicType) for field in fact.select(*keys).schema
    )
    if all(map(fits_broadcast, dimensions)):
        counts_df = fact.withColumn(count_as, F.lit(1))
    elif has_atomic_keys and is_large_table(fact):
        return _partitioned_star_count(fact, dimensions, by, count_as)
    else:
        counts_df = fact.groupBy(*keys).agg(F.count("*").alias(count_as))
    return star_sum(counts_df, dimensions, by=by, measure=count_as)


def _partitioned_star_count(
    fact: DataFrame, dimensions: Sequence[DataFrame], by: Sequence[str], count_as: str
) -> DataFrame:
    """Compute ``star_count`` for a large stored fact table, scaling the task count to its size.

    A large dimension's key is a random string that dominates the size of each count row. A full
    aggregation followed by a join would shuffle it twice, so partial counts are joined directly.
    """
    num_tasks = estimate_task_count(
        fact, least=fact.sparkSession.sparkContext.defaultParallelism
    )
    small_dims = [dimension for dimension in dimensions if fits_broadcast(dimension)]
    large_dims = [
        dimension for dimension in dimensions if not fits_broadcast(dimension)
    ]
    foreign_keys = [dimension.columns[0] for dimension in (*large_dims, *small_dims)]
    counts_df = partial_counts(
        fact.select(*dict.fromkeys([*foreign_keys, *by])), count_as
    )
    for dimension in small_dims:
        counts_df = join_dimension(counts_df, dimension, dimension.columns[0])
    for dimension, key in zip(large_dims, foreign_keys):
        counts_df = join_dimension(
            counts_df.repartition(num_tasks, key), dimension, key
        )
    group_cols = [*by, *_attribute_columns(dimensions)]
    return counts_df.groupBy(*group_cols).agg(F.sum(count_as).alias(count_as))


def _attribute_columns(dimensions: Sequence[DataFrame]) -> list[str]:
    return [quoted(name) for dimension in dimensions for name in dimension.columns[1:]]


def star_sum(
    fact: DataFrame,
    dimensions: Sequence[DataFrame],
    *,
    by: Sequence[str] = (),
    measure: str,
) -> DataFrame:
    """Sum ``measure`` per ``by`` columns and dimension attributes, dropping unmatched rows."""
    foreign_keys = [dimension.columns[0] for dimension in dimensions]
    df = fact.select(*by, *foreign_keys, measure)
    for foreign_key, dimension in zip(foreign_keys, dimensions):
        df = join_dimension(df, dimension, foreign_key)
    return df.groupBy(*by, *_attribute_columns(dimensions)).agg(
        F.sum(measure).alias(measure)
    )


def find_orphan_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], *measures: Column
) -> DataFrame:
    """Find foreign key values missing from their dimension and aggregate their fact rows.

    Returns ``key_column``, ``orphan_key`` and the ``measures``. One fact scan covers all keys.
    """
    key_map = F.create_map(
        *(expr for key in dimensions for expr in (F.lit(key), F.col(key)))
    )
    exploded_df = fact.select("*", F.explode(key_map).alias("key_column", "orphan_key"))
    fact_keys_df = exploded_df.groupBy("key_column", "orphan_key").agg(*measures)
    keys_per_dimension = (
        select_dimension_attributes(
            dimension, "orphan_key", F.lit(key).alias("key_column")
        )
        for key, dimension in dimensions.items()
    )
    valid_keys_df = reduce(DataFrame.unionByName, keys_per_dimension)
    return join_dimension(
        fact_keys_df, valid_keys_df, ["key_column", "orphan_key"], "left_anti"
    )
