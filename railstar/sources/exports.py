"""Read the exported tables used by the built-in jobs, each a Parquet file or directory.

``*_lines`` hold raw files line by line, ``*_records`` hold bronze tables and ``stored_*`` hold the
star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from railstar import schemas
from railstar.schemas import LOAD_DATE_SCHEMA, SURROGATE_KEY, record

_BRONZE_SCHEMA = record(record(record_id=LongType()), LOAD_DATE_SCHEMA)
_EXTRACTED_SCHEMA = record(_BRONZE_SCHEMA, extracted_at=TimestampNTZType())
_LOCATION_SCHEMA = record("tiploc_code", *schemas.LOCATION_ATTRIBUTES)
_DATE_SCHEMA = record("date", *schemas.DATE_ATTRIBUTES)
_STATUS_SCHEMA = record("code", "description")
_LANDED_SCHEMA = record(line_id=LongType(), landed_at=TimestampNTZType())
_FEED_SCHEMA = record(_LANDED_SCHEMA, "area", "file_name", "line")

EXPORT_SCHEMAS = {
    "feed_lines": _FEED_SCHEMA,
    "evolving_feed_lines": _FEED_SCHEMA,
    "static_lines": record(
        record(line_id=LongType(), uploaded_on=DateType()), "file_name", "line"
    ),
    "user_lines": record(record(line_id=LongType(), exported_on=DateType()), "line"),
    "schedule_records": record(
        _EXTRACTED_SCHEMA,
        *schemas.SCHEDULE_HEADER,
        *schemas.SCHEDULE_VALIDITY,
        schedule_segment=schemas.lowercase_field_names(schemas.SEGMENT_SCHEMA),
    ),
    "location_records": record(_EXTRACTED_SCHEMA, _LOCATION_SCHEMA),
    "date_records": record(_BRONZE_SCHEMA, _DATE_SCHEMA),
    "status_records": record(_BRONZE_SCHEMA, _STATUS_SCHEMA),
    "stored_locations": record(SURROGATE_KEY, _LOCATION_SCHEMA, LOAD_DATE_SCHEMA),
    "stored_dates": record(SURROGATE_KEY, _DATE_SCHEMA, LOAD_DATE_SCHEMA),
    "stored_statuses": record(SURROGATE_KEY, _STATUS_SCHEMA, LOAD_DATE_SCHEMA),
    "stored_stops": schemas.FACT_SCHEMA,
}


def export_path(data_dir: str, name: str) -> str:
    """Return the path of the exported table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several exported tables in the given order."""
    return [read_export(spark, data_dir, name) for name in names]
