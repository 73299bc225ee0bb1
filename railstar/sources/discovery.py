"""Schema discovery for feed records, so that fields added by the publisher are not lost."""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from railstar.schemas import (
    FEED_NAME,
    LOAD_DATE,
    LINEAGE_SCHEMA,
    SURROGATE_KEY,
    feed_name,
    rename_fields,
)

log = logging.getLogger(__name__)

# Column names reserved by the warehouse. Feed fields that collide with them are renamed.
_RESERVED_COLUMNS = (*LINEAGE_SCHEMA.names, "extracted_at", LOAD_DATE, SURROGATE_KEY)
_EMPTY_STRING_PATTERN = r'""(?<=[:,\[{]"")'
_EMPTY_STRING_PLACEHOLDER = "(empty text)"


def discover_schema(
    records: DataFrame, declared: StructType, stored: StructType
) -> StructType:
    """Extend the ``declared`` schema with any other fields of the JSON objects in ``content``.

    All records are scanned. Undeclared fields have their types inferred, and are omitted if all
    their values are null. Each keeps its column name from ``stored`` if it has one, and otherwise
    uses its feed name, with a numeric suffix in case of a collision.
    """
    stored = StructType(
        [field for field in stored if field.name not in _RESERVED_COLUMNS]
    )
    return _resolve_schema(_infer_schema(records), declared, stored, _RESERVED_COLUMNS)


def _infer_schema(records: DataFrame) -> StructType:
    spark = records.sparkSession
    # Schema inference treats empty strings as null and skips fields with empty names.
    with_placeholders = F.regexp_replace(
        "content", _EMPTY_STRING_PATTERN, f'"{_EMPTY_STRING_PLACEHOLDER}"'
    )
    json_df = records.filter("is_object").select(with_placeholders)
    # Only the JVM reader can infer a schema from a column; the Python API needs an RDD or files.
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    json_dataset = getattr(json_df._jdf, "as")(encoder)
    reader = spark.read.options(dropFieldIfAllNull=True, mode="DROPMALFORMED")
    inferred = DataFrame(reader._jreader.json(json_dataset), spark).schema
    return rename_fields(
        inferred,
        lambda field: (
            "" if field.name == _EMPTY_STRING_PLACEHOLDER else field.name,
            {},
        ),
    )


def _resolve_schema(
    inferred: DataType | None,
    declared: DataType | None,
    stored: DataType | None,
    reserved: Collection[str] = (),
) -> DataType:
    if declared is not None and type(inferred) is not type(declared):
        if inferred is not None and isinstance(declared, StructType | ArrayType):
            log.warning(
                "values that aren't of the type %s are loaded as null",
                declared.typeName(),
            )
        return declared
    if isinstance(inferred, ArrayType):
        element_types = (
            getattr(dtype, "elementType", None)
            for dtype in (inferred, declared, stored)
        )
        return ArrayType(_resolve_schema(*element_types))
    if not isinstance(inferred, StructType):
        return DoubleType() if isinstance(inferred, DecimalType) else inferred

    lookups = [_index_by_feed_name(dtype) for dtype in (inferred, declared, stored)]
    inferred_fields, declared_fields, stored_fields = lookups
    used_names = {
        name.lower()
        for name in (
            *reserved,
            *(f.name for f in (stored_fields | declared_fields).values()),
        )
    }
    fields = []
    for name in declared_fields | inferred_fields:
        field = (
            declared_fields.get(name)
            or stored_fields.get(name)
            or _create_unique_field(name, used_names)
        )
        dtype = _resolve_schema(
            *(lookup[name].dataType if name in lookup else None for lookup in lookups)
        )
        fields.append(StructField(field.name, dtype, True, field.metadata))
        used_names.add(field.name.lower())
    return StructType(fields)


def _index_by_feed_name(dtype: DataType | None) -> dict[str, StructField]:
    return (
        {feed_name(field): field for field in dtype}
        if isinstance(dtype, StructType)
        else {}
    )


def _create_unique_field(name: str, used_names: Collection[str]) -> StructField:
    # Names starting with _ are reserved for Spark and the operators' temporary columns.
    base_name = f"feed{name}" if name[:1] in ("", "_") else name
    candidates = (
        f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
    )
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    return StructField(unique_name, StringType(), True, {FEED_NAME: name})
