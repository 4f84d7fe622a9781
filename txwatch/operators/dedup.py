"""Deduplication of payment records.

Ties on arrival time are broken by the payment's fields in schema order, each ascending with nulls last,
so the result never depends on input order. Each task deduplicates its own rows before the shuffle,
so even a heavily duplicated id contributes only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.operators.rules import with_event_time, with_risk
from txwatch.schemas import TRANSACTION_FIELDS, MESSAGE_POSITION_COLUMNS
from txwatch.workspace import (
    broadcast_if_small,
    materialize,
    materialize_and_check_size,
)

TIEBREAK_FIELDS = TRANSACTION_FIELDS[1:]
STATUS_FIELDS = ("account_id", "amount", "currency", "status")


def first_per_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first row for each ``transaction_id``, ordered by ``order_by``."""
    row_number = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy(*order_by)
    )
    return df.withColumn("_copy", row_number).where(F.col("_copy") == 1).drop("_copy")


def first_copies(transactions: DataFrame, *wanted: str) -> DataFrame:
    """Return each payment's earliest ingested record, with the fields up to the last of ``wanted`` (default: all)."""
    fields = fields_up_to(*(wanted or TRANSACTION_FIELDS))
    tiebreakers = map(F.asc_nulls_last, fields[1:])
    return first_per_id(
        transactions.select(*fields, "ingested_at"), ["ingested_at", *tiebreakers]
    )


def deduplicate_repeated_keys(
    df: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same result as ``deduplicate(df)``, one row per key, without shuffling rows that have no duplicate.

    Only key hashes are shuffled to find duplicates. ``deduplicate`` resolves hash collisions, and receives
    all rows if there are too many duplicate hashes to broadcast. ``df`` is scanned three times,
    so it should be a materialized table or a cheap transformation of one.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_key_hash")).count()
    duplicate_hashes, can_broadcast = materialize_and_check_size(
        counts.where(F.col("count") > 1).select("_key_hash")
    )
    if not can_broadcast:
        return deduplicate(df)
    duplicate_hashes = F.broadcast(duplicate_hashes)
    hash_matches = key_hash == F.col("_key_hash")
    deduplicated = deduplicate(df.join(duplicate_hashes, hash_matches, "left_semi"))
    return deduplicated.union(
        df.join(duplicate_hashes, hash_matches, "left_anti").select(
            *deduplicated.columns
        )
    )


def deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Return the earliest message for each payment."""
    return first_per_id(parsed, ["broker_time", *MESSAGE_POSITION_COLUMNS])


def find_existing_rows(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Return rows of ``table`` whose id is in the materialized ``batch``. A small batch avoids shuffling the table."""
    return table.join(
        broadcast_if_small(batch.select("transaction_id")),
        "transaction_id",
        "left_semi",
    )


def find_new_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Return rows of a deduplicated ``batch`` whose id is not in ``table``. Reads only the table's id column."""
    batch = materialize(batch)
    return batch.join(
        find_existing_rows(table.select("transaction_id"), batch),
        "transaction_id",
        "left_anti",
    )


def fields_up_to(*wanted: str) -> tuple[str, ...]:
    """Return the transaction fields up to and including the last of ``wanted``, which is all deduplication needs.

    Later fields could only break ties between duplicates that already match on every returned field.
    """
    return TRANSACTION_FIELDS[
        : max(map(TRANSACTION_FIELDS.index, wanted), default=0) + 1
    ]


def deduplicate_payments(
    transactions: DataFrame, *wanted: str, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Deduplicate payments and add event time and risk, producing the base table for reports and history rules.

    Fields after ``timestamp`` are pruned before the shuffle unless ``wanted`` requires them.
    """
    return with_risk(
        with_event_time(first_copies(transactions, "timestamp", *wanted)), limits
    )


def first_record_agg(
    arrival: Column, fields: Sequence[str] = TIEBREAK_FIELDS
) -> Column:
    """Build an aggregate returning the first record by ``arrival`` as a struct of ``fields``, which also break ties."""
    tiebreakers = (
        sort_key
        for name in fields
        for sort_key in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    )
    return F.min(F.struct(arrival.alias("arrival"), *tiebreakers))


def deduplicate_with_counts(transactions: DataFrame) -> DataFrame:
    """Return the earliest ingested record for each id, with the id's record count in ``copies``."""
    fields = (f"first.{name}" for name in TIEBREAK_FIELDS)
    return (
        transactions.groupBy("transaction_id")
        .agg(
            first_record_agg(F.col("ingested_at")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(
            "transaction_id",
            *fields,
            F.col("first.arrival").alias("ingested_at"),
            "copies",
        )
    )


def latest_statuses(transactions: DataFrame) -> DataFrame:
    """Return the latest ``STATUS_FIELDS`` for each id, with its first and last ingestion times."""
    arrival = F.col("ingested_at")
    statuses = transactions.withColumns({"first_seen": arrival, "last_seen": arrival})
    return merge_statuses(statuses, ties=fields_up_to("status")[1:])


def merge_statuses(
    statuses: DataFrame, ties: Sequence[str] = STATUS_FIELDS
) -> DataFrame:
    """Merge results of ``latest_statuses`` into one row per id."""
    merged = statuses.groupBy("transaction_id").agg(
        first_record_agg(-F.unix_micros("last_seen"), ties).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(
        "transaction_id",
        *(f"latest.{name}" for name in STATUS_FIELDS),
        *merged.columns[2:],
    )
