"""Silver-layer queries: cleansing, deduplication, enrichment and account master data."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.jobs import silver
from txwatch.operators import changes
from txwatch.operators.cleanse import cleanse
from txwatch.operators.dedup import deduplicate_with_counts
from txwatch.operators.enrich import PlaceIndex, with_merchant
from txwatch.operators.history_rules import PAYMENT_KEY
from txwatch.plans.detection import materialize_payments
from txwatch.plans.monitoring import MID_MARCH, split_log
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake

LOAD_CUTOFFS = (date(2024, 7, 1), date(2025, 1, 1))


def cleanse_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all transactions with standardized values."""
    return cleanse(Inputs(spark, sf_dir).read("transactions"))


def deduplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first record for each payment with its occurrence count."""
    return deduplicate_with_counts(Inputs(spark, sf_dir).read("transactions"))


def reverse_geocode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each transaction with the nearest known place within 50 km."""
    inputs = Inputs(spark, sf_dir)
    coordinates = inputs.read("transactions").select(
        "transaction_id", "latitude", "longitude"
    )
    return PlaceIndex.build(inputs.read("places")).with_place(coordinates)


def merchant_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each transaction to the merchant reference table by merchant name."""
    inputs = Inputs(spark, sf_dir)
    transactions = inputs.read("transactions").select(
        "transaction_id", "merchant_name", "merchant_category"
    )
    return with_merchant(transactions, inputs.read("merchants"))


def silver_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the silver table with one cleansed, enriched and validated row per payment."""
    tables = map(Inputs(spark, sf_dir).read, ("transactions", "places", "merchants"))
    return silver.build_silver(*tables, Lake.fresh(spark))


def silver_incremental_merge(
    spark: SparkSession, sf_dir: str, cut: date = MID_MARCH
) -> DataFrame:
    """Merge two message batches into the payment history, replay the first, and return one row per payment."""
    inputs = Inputs(spark, sf_dir)
    table = silver.initialize_payments_table(
        inputs.read("transactions"), Lake.fresh(spark).table(silver.PAYMENTS)
    )
    first_batch, second_batch = split_log(inputs.read("raw_messages"), cut)
    for batch in (first_batch, second_batch, first_batch):
        silver.merge_messages(batch, table)
    return table.read()


def transaction_status_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches, replay the first, and return the latest status of each payment."""
    transactions = Inputs(spark, sf_dir).read("transactions")
    table = Lake.fresh(spark).table(silver.STATUSES)
    bounds = [
        F.lit(True),
        *(F.col("ingested_at") >= timestamp_literal(cut) for cut in LOAD_CUTOFFS),
        F.lit(False),
    ]
    batches = [transactions.where(start & ~end) for start, end in pairwise(bounds)]
    for batch in (*batches, batches[0]):
        silver.upsert_statuses(batch, table)
    return table.read()


def cdc_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply CDC events and return the current account table."""
    return silver.build_accounts(
        *_read_accounts_and_changes(Inputs(spark, sf_dir)), Lake.fresh(spark)
    )


def account_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every account version with its validity period (SCD Type 2)."""
    return changes.account_versions(*_read_accounts_and_changes(Inputs(spark, sf_dir)))


def account_at_transaction_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each payment to its account state as of the event time."""
    inputs = Inputs(spark, sf_dir)
    return changes.with_account_state(
        materialize_payments(inputs, PAYMENT_KEY), *_read_accounts_and_changes(inputs)
    )


def _read_accounts_and_changes(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read("accounts"), inputs.read("account_changes")
