"""Read CSV files with a header row, as string columns or with inferred types."""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar import files
from railstar.functions.columns import with_pushdown_barrier, is_blank, quoted
from railstar.functions.dates import parse_strict_date
from railstar.schemas import record
from railstar.sources.listing import source_file

# Quoted fields may contain commas, and a double quote is escaped by doubling it.
CSV_QUOTE_OPTIONS = {"escape": '"'}

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Candidate types for inference, narrowest first. Each is one bit in a mask of compatible types.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


@dataclass(frozen=True)
class ColumnProfile:
    """A column's inferred type, row count and non-null count."""

    name: str
    inferred_type: str
    row_count: int
    non_null_count: int


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    quoting: bool = True,
    origin_below: str | None = None,
) -> DataFrame | None:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    Returns None if the input is missing or empty. Lines containing only spaces are skipped, empty
    and missing fields become null, and extra fields are ignored. Without ``quoting``, every comma
    is a delimiter. ``origin_below`` adds the lineage columns ``source_file``, relative to that
    directory, and ``record_id``, which increases monotonically within each file.

    Uses the text reader because Spark's CSV reader also drops lines of only control characters.
    """
    if not files.exists(spark, path):
        return None
    lines = spark.read.text(files.literal(path)).filter(~is_blank("value"))
    header = lines.filter("_metadata.file_block_start = 0").first()
    if header is None:
        return None
    names = _make_safe_header(
        next(csv.reader([header.value])) if quoting else header.value.split(",")
    )

    record_id = F.monotonically_increasing_id().alias("record_id")
    lines = lines.select("value", source_file(spark, origin_below or path), record_id)
    # Only the first match in each file is a header; later identical lines are data.
    matches_header = F.col("value") == header.value
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("record_id")
    )
    header_like_rows = (
        lines.filter(matches_header)
        .withColumn("number", row_number)
        .filter("number > 1")
        .drop("number")
    )
    data_rows = lines.filter(~matches_header).union(header_like_rows)

    if quoting:
        fields = F.from_csv(
            "value", record(*map(str, range(len(names)))).toDDL(), CSV_QUOTE_OPTIONS
        )
        columns = [
            F.col("fields").getField(str(position)) for position in range(len(names))
        ]
    else:
        fields = F.split("value", ",")
        columns = [
            F.nullif(F.get("fields", position), F.lit(""))
            for position in range(len(names))
        ]
    lineage_columns = ("source_file", "record_id") if origin_below else ()
    parsed = data_rows.select("*", with_pushdown_barrier(fields=fields))
    return parsed.select(
        *(column.alias(name) for column, name in zip(columns, names)), *lineage_columns
    )


def _make_safe_header(names: list[str]) -> list[str]:
    """Append the column index to empty or duplicate column names, as Spark does."""
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or '_c'}{position}"
        )
        for position, name in enumerate(names)
    ]


def infer_types(df: DataFrame) -> tuple[DataFrame, list[ColumnProfile]]:
    """Cast each string column to its narrowest compatible type, inferred in a single pass.

    The candidates are int, bigint, double and date; other columns, including all-null ones, remain
    strings. Unlike the CSV reader's schema inference, this never infers booleans, decimals or
    timestamps, and never treats ``2025-3-9`` as a date.
    """
    columns = [F.col(quoted(name)) for name in df.columns]
    aggregates = [
        F.struct(F.bit_and(_compatible_types_mask(c)), F.count(c)) for c in columns
    ]
    row_count, *column_stats = df.agg(F.count("*"), *aggregates).first()
    profiles = [
        ColumnProfile(
            name, _get_narrowest_type(type_mask or 0), row_count, non_null_count
        )
        for name, (type_mask, non_null_count) in zip(df.columns, column_stats)
    ]
    typed_columns = [
        c.cast(p.inferred_type).alias(p.name) for c, p in zip(columns, profiles)
    ]
    return df.select(*typed_columns), profiles


def _compatible_types_mask(value: Column) -> Column:
    def to_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    bigint_value = value.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            to_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    return (
        F.when(value.rlike(INTEGER_PATTERN), integer_mask)
        .when(value.rlike(_NUMBER_PATTERN), to_mask("double"))
        .when(parse_strict_date(value).isNotNull(), to_mask("date"))
        .when(value.isNotNull(), to_mask())
    )


def _get_narrowest_type(type_mask: int) -> str:
    return next((name for name, bit in _TYPE_BITS.items() if type_mask & bit), "string")
