"""Type 1 slowly changing dimensions (SCD): overwrite attributes and preserve keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import quoted
from railstar.functions.keys import random_uuid_key
from railstar.schemas import SURROGATE_KEY

_MERGE_ACTION_SQL = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END"


def scd1_merge(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    *,
    surrogate_key: str | None = SURROGATE_KEY,
    new_key: Column | None = None,
    presence: Literal["row", "value"] = "row",
    match_null_keys: bool = False,
    evolve_schema: bool = False,
    sequence_by: Sequence[str] = (),
    action_as: str | None = None,
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into ``target``. No rows are deleted.

    Output columns are the keys, then the attributes, then the surrogate key. Rows with non-null
    keys are matched in one full outer join. Column names are case-insensitive, as usual in Spark.

    Args:
        target: The existing dimension, or None for the initial load.
        surrogate_key: Name of the stable surrogate key column, or None if the table has none.
        new_key: Expression that generates a new row's surrogate key from its keys and attributes.
            Defaults to a random UUID, so write the result before reusing it. It is evaluated after
            the join's shuffle, so a task retry can't assign the same key to two rows.
        presence: With ``"row"``, every row is present. With ``"value"``, a row whose attributes are
            all null is treated as absent: in the source it overwrites nothing and gets no surrogate
            key, and in the target its surrogate key is replaced once the row is populated.
        match_null_keys: Whether to use null-safe key matching. If False, source rows with a null
            in any key column are always inserted.
        evolve_schema: Add new source columns and preserve the values of target-only columns. If
            False, new columns are dropped and missing columns raise an error.
        sequence_by: Attributes that order the versions of a row. If set, a source row overwrites
            only an older target row, so late-arriving and replayed records are safe.
        action_as: Name of an extra column recording whether the key was ``inserted`` (source
            only), ``updated`` (both sides) or ``kept`` (target only).
    """
    if not keys:
        raise ValueError("a merge needs at least one key column")
    if presence not in ("row", "value"):
        raise ValueError(f"presence must be 'row' or 'value', not {presence!r}")
    new_key = random_uuid_key() if new_key is None else new_key

    source = _match_column_case(source, [] if target is None else target.columns)
    source_attrs = _attribute_columns(source, keys, surrogate_key)
    if target is None:
        extra_cols = {surrogate_key: new_key, action_as: F.lit("inserted")}
        initial_load = source.selectExpr(*map(quoted, [*keys, *source_attrs]))
        return initial_load.withColumns(
            {name: value for name, value in extra_cols.items() if name}
        )

    target_attrs = _attribute_columns(target, keys, surrogate_key)
    if not evolve_schema:
        if missing := [name for name in target_attrs if name not in source_attrs]:
            raise ValueError(f"the source lacks the target's columns {missing}")
        source_attrs = target_attrs

    exists_in_target = _presence_sql("old", target_attrs, presence)
    should_overwrite = _presence_sql("new", source_attrs, presence)
    if sequence_by:
        is_newer = (
            f"{_version_sql('new', sequence_by)} > {_version_sql('old', sequence_by)}"
        )
        should_overwrite += f" AND (NOT {exists_in_target} OR {is_newer})"

    merged_cols = {
        name: F.expr("coalesce(new.{0}, old.{0})".format(quoted(name))) for name in keys
    }
    for name in dict.fromkeys([*target_attrs, *source_attrs]):
        old_value = f"old.{quoted(name)}" if name in target_attrs else "NULL"
        new_value = f"new.{quoted(name)}" if name in source_attrs else old_value
        merged_cols[name] = F.expr(f"if({should_overwrite}, {new_value}, {old_value})")
    joined_df = full_outer_join_by_key(
        target, source, keys, match_null_keys=match_null_keys
    )
    merged_df = joined_df.select(
        *(value.alias(name) for name, value in merged_cols.items()),
        F.expr(
            f"struct(old, {should_overwrite} AND NOT {exists_in_target} AS fresh) AS _merge"
        ),
        F.expr(f"{_MERGE_ACTION_SQL} AS _action"),
    )
    if surrogate_key:
        existing_key = F.col(f"_merge.old.{quoted(surrogate_key)}")
        key = F.when(F.col("_merge.fresh"), new_key).otherwise(existing_key)
        merged_df = merged_df.withColumn(surrogate_key, key)
    if action_as:
        merged_df = merged_df.withColumn(action_as, F.col("_action"))
    return merged_df.drop("_merge", "_action")


def full_outer_join_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    *,
    match_null_keys: bool = False,
) -> DataFrame:
    """Full outer join on ``keys`` into structs ``old`` and ``new``; a missing side is null."""

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        key_exprs = (f"{quoted(key)} AS {side}_{i}" for i, key in enumerate(keys))
        return df.selectExpr(*key_exprs, f"struct(*) AS {side}")

    def join_sides(
        left_df: DataFrame, right_df: DataFrame, eq_operator: str, how: str
    ) -> DataFrame:
        condition = " AND ".join(
            f"old_{i} {eq_operator} new_{i}" for i in range(len(keys))
        )
        return (
            prepare_side(left_df, "old")
            .join(prepare_side(right_df, "new"), F.expr(condition), how)
            .select("old", "new")
        )

    # Null-key rows accumulate on the old side. Exclude them from the full outer join, where they
    # would all land in one skewed partition that Spark can't split.
    has_null_key = F.expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
    non_null_key_df = old_df.filter(~has_null_key)
    null_key_df = old_df.filter(has_null_key)
    if match_null_keys:
        distinct_null_keys = null_key_df.select(*map(quoted, keys)).distinct()
        new_only_df = join_sides(
            distinct_null_keys, new_df.filter(has_null_key), "<=>", "right"
        ).filter("old IS NULL")
        null_key_pairs = join_sides(
            null_key_df, new_df.filter(has_null_key), "<=>", "left"
        )
        null_key_pairs = null_key_pairs.unionByName(
            new_only_df.drop("old"), allowMissingColumns=True
        )
        return join_sides(
            non_null_key_df, new_df.filter(~has_null_key), "=", "full"
        ).union(null_key_pairs)
    null_key_pairs = null_key_df.selectExpr("struct(*) AS old")
    return join_sides(non_null_key_df, new_df, "=", "full").unionByName(
        null_key_pairs, allowMissingColumns=True
    )


def _attribute_columns(
    df: DataFrame, keys: Sequence[str], surrogate_key: str | None
) -> list[str]:
    key_cols = {name.lower() for name in (*keys, surrogate_key) if name}
    return [name for name in df.columns if name.lower() not in key_cols]


def _match_column_case(df: DataFrame, reference_cols: Sequence[str]) -> DataFrame:
    canonical_names = {name.lower(): name for name in reference_cols}
    return df.toDF(*(canonical_names.get(name.lower(), name) for name in df.columns))


def _presence_sql(side: str, attributes: Sequence[str], presence: str) -> str:
    presence_cols = (
        [side]
        if presence == "row"
        else [f"{side}.{quoted(name)}" for name in attributes]
    )
    return f"({' OR '.join(f'{column} IS NOT NULL' for column in presence_cols) or 'false'})"


def _version_sql(side: str, sequence_by: Sequence[str]) -> str:
    return f"struct({', '.join(f'{side}.{quoted(name)}' for name in sequence_by)})"
