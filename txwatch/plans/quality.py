"""Data quality checks and reconciliation against the core banking ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.jobs.quality import (
    apply_load_quality_gate,
    quarantine,
    record_layer_checks,
)
from txwatch.operators import quality, reconcile
from txwatch.operators.dedup import deduplicate_payments, first_copies
from txwatch.operators.messages import schema_conformance
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake


def data_quality_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nine layer checks and return the observed value and pass/fail status of each."""
    inputs = Inputs(spark, sf_dir)
    tables = map(inputs.read, ("transactions", "accounts", "ledger_entries"))
    return record_layer_checks(inputs.read("raw_messages"), *tables, Lake.fresh(spark))


def quarantine_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all accepted and quarantined rows, with a quarantine flag and any failure reasons."""
    inputs = Inputs(spark, sf_dir)
    accepted_df, quarantined_df = quarantine(
        inputs.read("transactions"), inputs.read("accounts"), Lake.fresh(spark)
    )
    return (
        accepted_df.withColumn("quarantined", F.lit(False))
        .unionByName(
            quarantined_df.withColumn("quarantined", F.lit(True)),
            allowMissingColumns=True,
        )
        .select(
            "transaction_id",
            "account_id",
            "amount",
            "currency",
            "timestamp",
            "quarantined",
            "reasons",
        )
    )


def dq_gate_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each daily load's quality gate result and the number of rows written downstream."""
    return apply_load_quality_gate(
        Inputs(spark, sf_dir).read("transactions"), Lake.fresh(spark)
    )


def dq_schema_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the messages in which each field is valid, missing, null or of the wrong type."""
    return schema_conformance(Inputs(spark, sf_dir).read("raw_messages"))


def dq_null_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rate of null or blank values for each field."""
    return quality.null_rates(Inputs(spark, sf_dir).read("transactions"))


def dq_repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and the fields on which their rows conflict."""
    return quality.find_duplicate_ids(Inputs(spark, sf_dir).read("transactions"))


def dq_unknown_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find account IDs referenced by payments but missing from the account master."""
    inputs = Inputs(spark, sf_dir)
    return quality.find_unknown_accounts(
        inputs.read("transactions"), inputs.read("accounts")
    )


def dq_fraud_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily fraud rate and flag whether it is within the expected range."""
    return quality.daily_fraud_rates(
        deduplicate_payments(Inputs(spark, sf_dir).read("transactions"))
    )


def dq_pass_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pass rate of the row-level checks by ingestion date."""
    inputs = Inputs(spark, sf_dir)
    return quality.daily_pass_rates(
        inputs.read("transactions"), inputs.read("accounts")
    )


def reconcile_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare counts and totals between the ledger and the lake, by day and currency."""
    inputs = Inputs(spark, sf_dir)
    return reconcile.daily_totals(
        deduplicate_payments(inputs.read("transactions")), inputs.read("ledger_entries")
    )


def reconcile_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reconciliation breaks: payments that differ between the ledger and the lake."""
    inputs = Inputs(spark, sf_dir)
    payments = first_copies(inputs.read("transactions"), "amount", "currency")
    return reconcile.find_breaks(payments, inputs.read("ledger_entries"))
