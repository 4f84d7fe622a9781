"""Silver layer jobs: maintain one validated row per payment through full refreshes or incremental loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits
from txwatch.functions.text import strip_to_null
from txwatch.jobs.quality import enforce_checks, split_by_reasons
from txwatch.operators.changes import current_accounts
from txwatch.operators.cleanse import REQUIRED_COLUMNS, cleanse, missing_after_cleansing
from txwatch.operators.dedup import (
    deduplicate_repeated_keys,
    first_copies,
    deduplicate_messages,
    latest_statuses,
    merge_statuses,
    find_new_rows,
    find_existing_rows,
)
from txwatch.operators.enrich import PlaceIndex, enrich
from txwatch.operators.messages import parse
from txwatch.operators.quality import silver_checks
from txwatch.schemas import TRANSACTION_FIELDS, MESSAGE_POSITION_COLUMNS
from txwatch.session import run_concurrently
from txwatch.sources.lake import SILVER, Lake, Table
from txwatch.workspace import broadcast_if_small, materialize, short_lived

INCOMPLETE = "quarantine/incomplete_transactions"
PAYMENTS = "silver/payments"
STATUSES = "silver/payment_statuses"
ACCOUNTS = "silver/accounts"


@short_lived()
def build_silver(
    transactions: DataFrame,
    places: DataFrame,
    merchants: DataFrame,
    lake: Lake,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Quarantine incomplete rows, then deduplicate, cleanse, enrich and validate the rest.

    If validation fails, ``ChecksFailed`` is raised and the silver table is left unchanged.
    """
    silver_df, incomplete_df = transform_to_silver(transactions, places, merchants)
    write_tasks = [
        lambda: lake.table(SILVER)
        .replace(silver_df, audit=partial(validate, limits=limits))
        .read(),
        lambda: lake.save(INCOMPLETE, incomplete_df),
    ]
    return run_concurrently(lake.spark, write_tasks)[0]


def transform_to_silver(
    transactions: DataFrame, places: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the silver rows, and the incomplete rows with their failure reasons."""
    complete_df, incomplete_df = split_by_reasons(
        transactions.withColumn("reasons", missing_after_cleansing())
    )
    # Deduplicate on the cleansed ID, but rank duplicates by their raw values.
    keyed_df = complete_df.withColumn("transaction_id", strip_to_null("transaction_id"))
    deduplicated_df = deduplicate_repeated_keys(
        keyed_df, ["transaction_id"], first_copies
    )
    return (
        enrich(cleanse(deduplicated_df), PlaceIndex.build(places), merchants),
        incomplete_df,
    )


def validate(silver: DataFrame, limits: QualityLimits) -> None:
    enforce_checks(silver_checks(silver, REQUIRED_COLUMNS, limits))


def initialize_payments_table(transactions: DataFrame, table: Table) -> Table:
    """Build the payments table from historical transactions, deduplicated to one row per payment."""
    return table.replace(
        first_copies(transactions).select(
            *TRANSACTION_FIELDS, F.lit("history").alias("origin")
        )
    )


@short_lived()
def merge_messages(messages: DataFrame, table: Table) -> Table:
    """Append payments that are not yet in the table. Existing rows are never rewritten."""
    incoming_df = deduplicate_messages(
        parse(messages, keep=["broker_time", *MESSAGE_POSITION_COLUMNS])
    )
    return table.append(
        find_new_rows(incoming_df, table.read()).select(
            *TRANSACTION_FIELDS, F.lit("message").alias("origin")
        )
    )


@short_lived()
def upsert_statuses(load: DataFrame, table: Table) -> Table:
    """Upsert a load's payment statuses into the table. An older row never overwrites a newer one.

    Only files that contain an updated payment are rewritten. Most updates arrive soon after the payment,
    so these are usually files from the last few loads. A load with no changes writes nothing.
    """
    if not table.exists():
        return table.replace(latest_statuses(load))
    incoming_df = materialize(latest_statuses(load))
    existing_df = materialize(find_existing_rows(table.read(), incoming_df))
    changed_df = materialize(
        merge_statuses(existing_df.unionByName(incoming_df)).exceptAll(existing_df)
    )
    if changed_df.isEmpty():
        return table
    return table.delete(
        broadcast_if_small(changed_df.select("transaction_id")),
        "transaction_id",
        adding=changed_df,
    )


def build_accounts(snapshot: DataFrame, changes: DataFrame, lake: Lake) -> DataFrame:
    """Apply the change feed to the snapshot and write the resulting accounts table."""
    return lake.save(ACCOUNTS, current_accounts(snapshot, changes))
