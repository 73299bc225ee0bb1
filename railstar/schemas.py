"""Column names and schemas shared by the feed and the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_DATE = "spark_job_creation_date"
SURROGATE_KEY = "surrogate_key"
STOP_LIST = "schedule_segment.schedule_location"

SCHEDULE_KEY = ("cif_train_uid", "schedule_start_date", "cif_stp_indicator")
SCHEDULE_VALIDITY = ("schedule_start_date", "schedule_end_date", "schedule_days_runs")
SCHEDULE_HEADER = ("cif_train_uid", "cif_stp_indicator", "train_status", "atoc_code")
LOCATION_ATTRIBUTES = ("description", "crs_code", "stanox")
DATE_ATTRIBUTES = ("day_name", "iso_week", "day_type", "holiday_name")
STOP_TIMES = ("public_arrival", "public_departure", "pass")
STOP_DETAILS = ("platform", "location_type", *STOP_TIMES)

# Sort columns that order a key's exported bronze records from oldest to newest.
RECORD_ORDER = (LOAD_DATE, "record_id")

# Column metadata key for the original feed field name, which may differ from the column name.
FEED_NAME = "feed_name"


def record(*parts: str | StructType, **typed_fields: DataType) -> StructType:
    """Build a schema from string field names and other schemas, followed by ``typed_fields``."""
    fields: list[StructField] = []
    for part in parts:
        fields += (
            [StructField(part, StringType())] if isinstance(part, str) else part.fields
        )
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in typed_fields.items()]
    )


def lowercase_field_names(dtype: DataType) -> DataType:
    """Recursively lowercase all field names."""
    return rename_fields(dtype, lambda field: (field.name.lower(), {}))


def to_table_schema(dtype: DataType) -> DataType:
    """Recursively lowercase all field names, storing the original feed names in field metadata."""
    return rename_fields(
        dtype, lambda field: (field.name.lower(), {FEED_NAME: field.name})
    )


def to_feed_schema(dtype: DataType) -> DataType:
    """Recursively restore the original feed field names."""
    return rename_fields(dtype, lambda field: (feed_name(field), {}))


def feed_name(field: StructField) -> str:
    """Return the original feed name of a stored field."""
    return field.metadata.get(FEED_NAME, field.name)


def rename_fields(
    dtype: DataType, rename: Callable[[StructField], tuple[str, dict]]
) -> DataType:
    """Recursively replace each field's name and metadata with those returned by ``rename``."""
    if isinstance(dtype, StructType):
        renamed = ((field, *rename(field)) for field in dtype)
        return StructType(
            [
                StructField(name, rename_fields(f.dataType, rename), True, metadata)
                for f, name, metadata in renamed
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(rename_fields(dtype.elementType, rename))
    return dtype


def merge_schemas(existing: DataType, incoming: DataType) -> DataType:
    """Recursively extend ``existing`` with new fields from ``incoming``, ignoring name case."""
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        new_fields = {field.name.lower(): field for field in incoming}
        fields = []
        for field in existing:
            dtype = merge_schemas(
                field.dataType, new_fields.pop(field.name.lower(), field).dataType
            )
            fields.append(
                StructField(field.name, dtype, field.nullable, field.metadata)
            )
        return StructType([*fields, *new_fields.values()])
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            merge_schemas(existing.elementType, incoming.elementType),
            existing.containsNull,
        )
    return existing


# Feed record types and their schemas, using the original feed field names.
SCHEDULE_TYPE = "JsonScheduleV1"
LOCATION_TYPE = "TiplocV1"
ASSOCIATION_TYPE = "JsonAssociationV1"
HEADER_TYPE = "JsonTimetableV1"
END_TYPE = "EOF"

STOP_SCHEMA = record(
    "location_type",
    "tiploc_code",
    "platform",
    "arrival",
    "departure",
    "pass",
    "public_arrival",
    "public_departure",
)
SEGMENT_SCHEMA = record(
    "signalling_id",
    "CIF_power_type",
    "CIF_speed",
    schedule_location=ArrayType(STOP_SCHEMA),
)
FEED_RECORD_SCHEMAS: dict[str, DataType] = {
    SCHEDULE_TYPE: record(
        "transaction_type",
        "CIF_train_uid",
        "CIF_stp_indicator",
        "train_status",
        "atoc_code",
        *SCHEDULE_VALIDITY,
        schedule_segment=SEGMENT_SCHEMA,
    ),
    LOCATION_TYPE: record(
        "transaction_type", "tiploc_code", *LOCATION_ATTRIBUTES, "fare_zone"
    ),
    ASSOCIATION_TYPE: record(
        "transaction_type", "main_train_uid", "assoc_train_uid", "category", "location"
    ),
    HEADER_TYPE: record(
        timestamp=LongType(), Metadata=record("type", sequence=LongType())
    ),
    END_TYPE: BooleanType(),
}

# Lineage columns added to every bronze row. Sorting by them in this order gives arrival order.
LINEAGE_SCHEMA = record(
    loaded_at=TimestampType(), source_file=StringType(), record_id=LongType()
)
LOAD_DATE_SCHEMA = record(**{LOAD_DATE: DateType()})

BRONZE_SCHEDULE_SCHEMA = record(
    to_table_schema(FEED_RECORD_SCHEMAS[SCHEDULE_TYPE]),
    LINEAGE_SCHEMA,
    LOAD_DATE_SCHEMA,
)
BRONZE_LOCATION_SCHEMA = record(
    FEED_RECORD_SCHEMAS[LOCATION_TYPE], LINEAGE_SCHEMA, LOAD_DATE_SCHEMA
)
BRONZE_DATE_SCHEMA = record("date", LINEAGE_SCHEMA, LOAD_DATE_SCHEMA)
BRONZE_TRAIN_STATUS_SCHEMA = record(
    "code", "description", LINEAGE_SCHEMA, LOAD_DATE_SCHEMA
)

FACT_SCHEMA = record(
    record("cif_train_uid", schedule_date=DateType()),
    "cif_stp_indicator",
    "atoc_code",
    *STOP_DETAILS,
    "train_status_key",
    "schedule_date_key",
    "location_key",
)

# The mart has these columns plus the calendar file's columns; MART_SCHEMA is the typical result.
DAILY_COUNTS_SCHEMA = record(
    record(schedule_date=DateType()), "location", stops_count=LongType()
)
MART_SCHEMA = record(
    record(schedule_date=DateType()),
    *DATE_ATTRIBUTES,
    "location",
    stops_count=LongType(),
)
