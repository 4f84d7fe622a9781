"""Parse and serialize JSON message payloads."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_END_FIELD = "_end"
_END_MARK = secrets.token_hex(8)


def parse_single_object(value: Column, schema: StructType) -> Column:
    """Parse a string or binary column into an array of one struct; null unless it is exactly one UTF-8 JSON object.

    Unpacking the array with a generator parses the JSON once per row, whereas a filter on a projected struct
    reparses it for each field it references. A field of the wrong type becomes null without affecting the others.
    """
    text = value.cast("string")
    if double_fields := "|".join(
        field.name for field in schema if field.dataType == DoubleType()
    ):
        # Replace these tokens with null, since Spark would also parse them as infinity.
        sanitized = F.regexp_replace(
            text,
            rf'("(?:{double_fields})"\s*:\s*)("?)(?:[+-]INF|\+Infinity)\2',
            "$1null",
        )
        needs_sanitizing = (
            text.contains("INF") | text.contains("+Infinity")
        ) & F.is_valid_utf8(text)
        text = F.when(needs_sanitizing, sanitized).otherwise(text)
    schema_with_sentinel = StructType([*schema, StructField(_END_FIELD, StringType())])
    return F.transform(
        _parse_single_value(text, schema_with_sentinel),
        lambda parsed: parsed.dropFields(_END_FIELD),
    )


def parse_single_object_entries(text: Column) -> Column:
    """Return a JSON object's ``key``/``value`` entries as strings, in order; null unless it is exactly one object."""
    return F.map_entries(
        F.get(_parse_single_value(text, MapType(StringType(), StringType())), 0)
    )


def _parse_single_value(text: Column, data_type: StructType | MapType) -> Column:
    """Parse exactly one JSON value by wrapping it in an array with a trailing sentinel element.

    ``from_json`` would otherwise ignore anything after the first value. The sentinel is a random secret
    so that a message cannot forge it and close the array itself.
    """
    sentinel_suffix = F.lit(f',{{"{_END_FIELD}":"{_END_MARK}"}}]')
    wrapped = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, sentinel_suffix))
    elements = F.from_json(
        wrapped,
        ArrayType(data_type),
        {"allowSingleQuotes": "false", **_TIMESTAMP_OPTIONS},
    )
    valid_pairs = F.filter(
        F.array(elements),
        lambda arr: (F.size(arr) == 2) & (F.get(arr, 1)[_END_FIELD] == _END_MARK),
    )
    return F.slice(F.get(valid_pairs, 0), 1, 1)


def to_json_bytes(columns: Sequence[str]) -> Column:
    """Serialize the columns as one UTF-8 JSON object, preserving microsecond precision in timestamps."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}
    ).cast("binary")
