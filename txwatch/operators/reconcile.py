"""Reconciliation of deduplicated data lake payments against the core banking ledger and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits
from txwatch.functions.money import round_to_cents
from txwatch.functions.stats import null_as_false
from txwatch.functions.time import utc_date


def _decimal_sum(amount: Column | str, precision: int = 28) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(f"decimal({precision},2)")


def daily_totals(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare row counts and exact amount totals between the lake and the ledger by date and currency."""
    ledger_entries = ledger.select(
        utc_date("booked_at").alias("business_date"),
        "currency",
        F.lit(True).alias("booked"),
        "amount",
    )
    lake_payments = payments.select(
        "transaction_date", "currency", F.lit(False), round_to_cents(F.col("amount"))
    )
    in_ledger = F.col("booked")
    amount = F.col("amount")
    return (
        ledger_entries.union(lake_payments)
        .groupBy("business_date", "currency")
        .agg(
            F.count_if(in_ledger).alias("ledger_count"),
            F.count_if(~in_ledger).alias("lake_count"),
            _decimal_sum(F.when(in_ledger, amount)).alias("ledger_amount"),
            _decimal_sum(F.when(~in_ledger, amount)).alias("lake_amount"),
        )
        .withColumn("counts_match", F.col("ledger_count") == F.col("lake_count"))
        .withColumn("amounts_match", F.col("ledger_amount") == F.col("lake_amount"))
    )


def find_breaks(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find payments that differ between the lake and the ledger, labeled with the first applicable ``break_kind``."""
    ledger_by_txn = (
        ledger.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("entry_count"),
            F.min_by("amount", "entry_id").alias("ledger_amount"),
            F.min_by("currency", "entry_id").alias("ledger_currency"),
        )
    )
    lake_payments = payments.select(
        "transaction_id",
        F.lit(True).alias("in_lake"),
        round_to_cents(F.col("amount")).alias("lake_amount"),
        F.col("currency").alias("lake_currency"),
    )
    break_kind = (
        F.when(F.isnull("in_lake"), "missing_in_lake")
        .when(F.isnull("entry_count"), "missing_in_ledger")
        .when(F.col("entry_count") > 1, "booked_twice")
        .when(
            ~null_as_false(F.col("ledger_currency") == F.col("lake_currency")),
            "currency",
        )
        .when(~null_as_false(F.col("ledger_amount") == F.col("lake_amount")), "amount")
    )
    return (
        lake_payments.join(ledger_by_txn, "transaction_id", "full")
        .select(
            "transaction_id",
            break_kind.alias("break_kind"),
            F.coalesce("entry_count", F.lit(0)).alias("entry_count"),
            "ledger_amount",
            "lake_amount",
            "ledger_currency",
            "lake_currency",
        )
        .where(F.col("break_kind").isNotNull())
    )


def reconcile_warehouse_totals(
    report: DataFrame, payments: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Reconcile the warehouse's regulatory report against source payment totals by currency.

    A currency present on only one side is included and marked as not reconciled.
    """
    warehouse_totals = report.select(
        "currency", "txn_count", "total_amount", "suspect_count"
    )
    source_payments = payments.select(
        "currency",
        F.lit(1).alias("payment"),
        round_to_cents(F.col("amount")).alias("cents"),
    )
    counts_match = F.col("warehouse_count") == F.col("source_count")
    amounts_match = F.col("warehouse_amount") == F.col("source_amount")
    in_range = F.col("fraud_rate").between(
        limits.least_fraud_rate, limits.greatest_fraud_rate
    )
    return (
        warehouse_totals.unionByName(source_payments, allowMissingColumns=True)
        .groupBy("currency")
        .agg(
            F.count("txn_count").alias("report_rows"),
            F.coalesce(F.sum("txn_count"), F.lit(0)).alias("warehouse_count"),
            F.count("payment").alias("source_count"),
            _decimal_sum("total_amount", 38).alias("warehouse_amount"),
            _decimal_sum("cents", 38).alias("source_amount"),
            F.try_divide(F.sum("suspect_count"), F.sum("txn_count")).alias(
                "fraud_rate"
            ),
        )
        .withColumns(
            {
                "reconciled": counts_match & amounts_match,
                "rate_in_range": null_as_false(in_range),
            }
        )
    )
