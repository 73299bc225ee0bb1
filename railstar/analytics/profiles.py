"""Column profiling for tables whose schema isn't known in advance."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from railstar.functions.columns import quoted
from railstar.schemas import feed_name
from railstar.sources.inline import create_local_dataframe

_FIELD_VALUE_TYPE = "struct<field_path: string, data_type: string, value: string>"


def profile_fields(
    df: DataFrame, fields: StructType, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``data_type, value_count, distinct_values`` per group and populated ``field_path``.

    Covers every scalar in ``fields``, at any depth and in every array element. All fields are
    profiled in a single scan, with partial aggregation in each task before the shuffle.
    """

    def tag_values(path: str, data_type: DataType, values: Column) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0, so they count as one value.
        normalize = (
            (lambda value: value + 0.0)
            if data_type == DoubleType()
            else (lambda value: value)
        )
        return F.transform(
            F.array_compact(F.coalesce(values, F.array())),
            lambda v: F.struct(
                F.lit(path), F.lit(data_type.simpleString()), normalize(v)
            ).cast(_FIELD_VALUE_TYPE),
        )

    tagged_arrays = [
        tag_values(".".join(path), data_type, extractor(F.col(quoted(field.name))))
        for field in fields
        for path, data_type, extractor in _iter_scalar_fields(
            field.dataType, (feed_name(field),)
        )
    ]
    all_values = F.concat(F.array().cast(f"array<{_FIELD_VALUE_TYPE}>"), *tagged_arrays)
    group_cols = [*by, "field_path", "data_type"]
    return (
        df.select(*by, F.inline(all_values))
        .groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("value_count"), F.count("*").alias("distinct_values"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``data_type, row_count, non_null, distinct_values`` by ``column_name`` in one scan."""
    string_values = F.array(
        *(F.col(quoted(name)).cast("string") for name in df.columns)
    )
    values = df.select(F.posexplode(string_values).alias("position", "value"))
    grouped_values = values.groupBy("position", "value")
    stats = (
        grouped_values.count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("non_null"),
            F.count("value").alias("distinct_values"),
        )
    )
    column_metadata = [(position, *column) for position, column in enumerate(df.dtypes)]
    columns = create_local_dataframe(
        df.sparkSession,
        column_metadata,
        "position int, column_name string, data_type string",
    )
    return columns.join(stats, "position", "left").drop("position").fillna(0)


def _iter_scalar_fields(
    data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], DataType, Callable[[Column], Column]]]:
    """Yield each scalar field's path, type and a function extracting its values as a flat array."""
    if isinstance(data_type, StructType):
        for field in data_type:
            for *leaf, extractor in _iter_scalar_fields(
                field.dataType, (*path, feed_name(field))
            ):
                yield *leaf, _struct_field_extractor(field.name, extractor)
    elif isinstance(data_type, ArrayType):
        for *leaf, extractor in _iter_scalar_fields(data_type.elementType, path):
            yield *leaf, _array_element_extractor(extractor)
    else:
        yield path, data_type, lambda value: F.array(value)


def _struct_field_extractor(
    name: str, extractor: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    return lambda parent: extractor(parent.getField(name))


def _array_element_extractor(
    extractor: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda items: F.flatten(F.array_compact(F.transform(items, extractor)))
