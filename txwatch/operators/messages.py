"""Encoding, decoding and schema validation for payment messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from txwatch.functions.json import (
    parse_single_object,
    parse_single_object_entries,
    to_json_bytes,
)
from txwatch.functions.outcomes import count_where
from txwatch.functions.stats import evaluate_once, expand_by_case
from txwatch.schemas import (
    TRANSACTION_FIELDS,
    NUMERIC_FIELDS,
    TRANSACTION_SCHEMA,
    build_struct,
)

# Validation error types for a required message field.
CORRUPT, ABSENT, NULL, WRONG_TYPE = FAULTS = ("corrupt", "absent", "null", "wrong_type")

_JSON_NUMBER = r'\A(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|("?)(?:NaN|-?Infinity)\1)\z'


def encode(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as a message with the account ID as its key and ``columns`` as its JSON value."""
    return df.select(
        *keep,
        F.col("account_id").cast("binary").alias("msg_key"),
        to_json_bytes(columns).alias("msg_value"),
    )


def decode(
    messages: DataFrame,
    keep: Sequence[str] = (),
    schema: StructType = TRANSACTION_SCHEMA,
    value: str = "msg_value",
) -> DataFrame:
    """Deserialize messages, passing through the ``keep`` columns. Malformed messages yield all-null fields."""
    return messages.select(
        *keep, F.inline_outer(parse_single_object(F.col(value), schema))
    )


def parse(
    messages: DataFrame,
    keep: Sequence[str] = (),
    schema: StructType = TRANSACTION_SCHEMA,
    value: str = "msg_value",
) -> DataFrame:
    """Decode messages and drop those with a null ``transaction_id``. Does not deduplicate."""
    return decode(messages, keep, schema, value).where(
        F.col("transaction_id").isNotNull()
    )


def to_landed_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages into the landing schema, using ``broker_time`` as ``ingested_at``."""
    return parse(messages, [*keep, "broker_time"]).select(
        *keep, *TRANSACTION_FIELDS, F.col("broker_time").alias("ingested_at")
    )


def decode_lenient(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``decode``, but accept array-wrapped objects, field names in any case and quoted numbers."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    unwrapped = F.regexp_replace(text, r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")

    def extract_field(name: str) -> Column:
        exact_matches = F.filter("_entries", lambda entry: entry["key"] == name)
        case_insensitive_matches = F.filter(
            "_entries", lambda entry: entry["key"].rlike(rf"(?i)\A{name}\z")
        )
        value = F.coalesce(
            F.try_element_at(exact_matches, F.lit(-1)),
            F.get(case_insensitive_matches, 0),
        )["value"]
        if name in NUMERIC_FIELDS:
            value = F.btrim(
                F.regexp_extract(value, _JSON_NUMBER, 0), F.lit('"')
            ).try_cast("double")
        return value.alias(name)

    parsed = messages.select(
        *keep, evaluate_once(parse_single_object_entries(unwrapped)).alias("_entries")
    )
    return parsed.select(*keep, *map(extract_field, TRANSACTION_FIELDS))


def with_faults(messages: DataFrame) -> DataFrame:
    """Add a ``faults`` array with an entry per required field, in order: one of ``FAULTS``, or null if valid."""
    variant_schema = build_struct(**dict.fromkeys(TRANSACTION_FIELDS, VariantType()))
    parsed = messages.select(
        "*",
        F.explode_outer(parse_single_object(F.col("msg_value"), variant_schema)).alias(
            "_object"
        ),
    )
    faults = F.when(
        F.isnull("_object"), F.lit([CORRUPT] * len(TRANSACTION_FIELDS))
    ).otherwise(F.array(*map(_field_fault, TRANSACTION_FIELDS)))
    return parsed.select(*messages.columns, evaluate_once(faults).alias("faults"))


def _field_fault(name: str) -> Column:
    actual_type = f"substring_index(schema_of_variant(_object.{name}), '(', 1)"
    allowed_types = (
        "'DOUBLE', 'DECIMAL', 'BIGINT'" if name in NUMERIC_FIELDS else "'STRING'"
    )
    return F.expr(
        f"""CASE WHEN _object.{name} IS NULL THEN '{ABSENT}' WHEN {actual_type} IN ({allowed_types}) THEN NULL
                 WHEN is_variant_null(_object.{name}) THEN '{NULL}' ELSE '{WRONG_TYPE}' END"""
    )


def with_rejection(messages: DataFrame) -> DataFrame:
    """Add the schema validation failure ``reason`` and its ``bad_fields``. Both are null for valid messages."""
    is_corrupt = F.array_contains("faults", CORRUPT)
    reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(is_corrupt, "malformed")
        .when(
            F.array_contains("faults", ABSENT) | F.array_contains("faults", NULL),
            "missing_field",
        )
        .when(F.array_contains("faults", WRONG_TYPE), "wrong_type")
    )
    invalid_field_names = F.zip_with(
        "faults",
        F.lit(list(TRANSACTION_FIELDS)),
        lambda fault, name: F.when(fault.isNotNull(), name),
    )
    bad_fields = F.when(
        reason.isin("missing_field", "wrong_type"),
        F.array_join(invalid_field_names, ","),
    )
    return with_faults(messages).select(
        *messages.columns, reason.alias("reason"), bad_fields.alias("bad_fields")
    )


def schema_conformance(messages: DataFrame) -> DataFrame:
    """Count valid values and validation errors by type for each required field."""
    fault_counts = with_faults(messages.select("msg_value")).groupBy("faults").count()
    fault = F.get("faults", F.col("position"))
    return (
        expand_by_case(
            fault_counts,
            position=range(len(TRANSACTION_FIELDS)),
            field_name=TRANSACTION_FIELDS,
        )
        .groupBy("field_name")
        .agg(
            *(
                count_where(fault == fault_type).alias(f"{fault_type}_count")
                for fault_type in FAULTS
            ),
            count_where(fault.isNull()).alias("valid_count"),
            (F.count(fault) == 0).alias("passed"),
        )
    )
