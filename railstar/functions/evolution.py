"""Schema evolution: type widening and conforming DataFrames to a target schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from railstar.functions.columns import quoted


def common_type(known: DataType, seen: DataType) -> DataType:
    """Return a common type for both inputs, widening to long, double or string as needed.

    Structs are merged by case-insensitive field name, with the fields of ``known`` first.
    """
    if isinstance(known, StructType) and isinstance(seen, StructType):
        unmatched = {field.name.lower(): field for field in seen}
        fields = []
        for field in known:
            dtype = common_type(
                field.dataType, unmatched.pop(field.name.lower(), field).dataType
            )
            fields.append(
                StructField(field.name, dtype, field.nullable, field.metadata)
            )
        return StructType([*fields, *unmatched.values()])
    if isinstance(known, ArrayType) and isinstance(seen, ArrayType):
        return ArrayType(
            common_type(known.elementType, seen.elementType), known.containsNull
        )
    if known == seen or NullType() in (known, seen):
        return seen if known == NullType() else known
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(known, base_type) and isinstance(seen, base_type):
            return widest_type
    return StringType()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing fields with null."""
    return df.select(
        *_conform_fields(lambda name: F.col(quoted(name)), df.schema, schema)
    )


def _conform_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list:
    source_fields = {field.name.lower(): field for field in source}

    def conform_field(field: StructField) -> Column:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            return F.lit(None).cast(field.dataType)
        return _conform_value(
            get_field(source_field.name), source_field.dataType, field.dataType
        )

    return [
        conform_field(field).alias(field.name, metadata=field.metadata)
        for field in target
    ]


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(value.getField, source, target)),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: _conform_value(item, source.elementType, target.elementType),
        )
    if isinstance(source, StructType | ArrayType):
        return F.to_json(value)
    if source == DoubleType() and target == StringType():
        # Format integers the same way whether or not they were previously widened to double.
        integer_value = F.when(value % 1 == 0, value.try_cast("long"))
        return F.coalesce(integer_value.cast("string"), value.cast("string"))
    return value.cast(target)
