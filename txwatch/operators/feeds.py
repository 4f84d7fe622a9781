"""Parsing and merging of channel feeds, whose schemas differ and evolve over time."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from txwatch.operators.messages import parse
from txwatch.schemas import TRANSACTION_FIELDS, TRANSACTION_SCHEMA, build_struct

_WITH_AUTH = build_struct(TRANSACTION_SCHEMA, auth_method=StringType())

# Payload schema by version. An unknown version is parsed as the nearest known one.
PAYLOAD_VERSIONS = {
    1: TRANSACTION_SCHEMA,
    2: _WITH_AUTH,
    3: build_struct(_WITH_AUTH, fee=DoubleType()),
}


def parse_feed(records: DataFrame) -> DataFrame:
    """Parse feed records into payments, dropping heartbeats and malformed payloads."""
    return parse(records, keep=["record_id", "feed"], value="payload")


def union_feeds(sources: Iterable[DataFrame]) -> DataFrame:
    """Union sources by column name, filling missing fields with null and defaulting ``channel`` to ``feed``."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in TRANSACTION_SCHEMA
        if f.name not in combined.columns
    }
    return (
        combined.withColumns(missing_columns)
        .withColumn("channel", F.coalesce("channel", "feed"))
        .select("record_id", "feed", *TRANSACTION_FIELDS)
    )


def parse_payload_version(records: DataFrame, version: int) -> DataFrame:
    """Parse the payments for one of ``PAYLOAD_VERSIONS`` using that version's schema."""
    record_version = F.col("schema_version")
    if version > min(PAYLOAD_VERSIONS):
        records = records.where(record_version >= version)
    if version < max(PAYLOAD_VERSIONS):
        records = records.where(record_version <= version)
    return parse(
        records,
        keep=["record_id", "schema_version"],
        schema=PAYLOAD_VERSIONS[version],
        value="payload",
    )
