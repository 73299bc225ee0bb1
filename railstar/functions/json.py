"""Strict parsing of JSON lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from railstar.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# In well-formed JSON, only a string can have an opening brace right after a quote.
_BRACE_IN_STRING = r'"(\{|\\u007[bB])'


def parse_strict_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    Spark's parser stops after the first value and would accept concatenated records. To detect
    them, the text is wrapped in an array and accepted only if a sentinel field after it is parsed.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"reached":true}'))
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("reached", BooleanType())
    )

    def get_single_value(parsed: Column) -> Column:
        is_valid = parsed["reached"] & (F.array_size(parsed["values"]) == 1)
        return F.when(is_valid, F.get(parsed["values"], 0))

    return _bind_once(
        F.from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS), get_single_value
    )


def parse_json_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into (``key``, ``value``, ``is_object``) structs; null for other input.

    Strings are unquoted and other values stay as JSON. Duplicate keys keep their last value.
    """
    text = as_column(text)

    def parse_entries(source: Column) -> Column:
        return F.map_entries(
            parse_strict_json(source, MapType(StringType(), StringType()))
        )

    def build_members(entries: Column) -> Column:
        sanitized_entries = parse_entries(F.regexp_replace(text, _BRACE_IN_STRING, '"'))
        is_ambiguous = text.contains('"{') | text.contains("\\u007")
        members = F.zip_with(
            entries,
            F.when(is_ambiguous, sanitized_entries).otherwise(entries),
            lambda entry, sanitized: entry.withField(
                "is_object", sanitized.value.startswith("{")
            ),
        )
        return F.filter(
            members,
            lambda member, index: ~F.array_contains(
                F.slice(entries.key, index + 2, F.size(entries)), member.key
            ),
        )

    return _bind_once(parse_entries(text), build_members)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` through a Spark lambda so ``value`` is evaluated only once."""
    return F.get(F.transform(F.array(value), func), 0)


def may_have_key(text: ColumnOrName, key: str) -> Column:
    """Return a cheap prefilter matching all JSON that has the ASCII ``key``, even if escaped."""
    text = as_column(text)
    return text.contains(f'"{key}"') | text.contains("\\u00")
