"""Queries for the gold aggregates, the compliance report and the warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.jobs import bronze, gold
from txwatch.jobs.daily import run_daily
from txwatch.operators import reports, star
from txwatch.operators.dedup import deduplicate_payments, first_copies
from txwatch.operators.rules import RULE_INPUTS, with_event_time, with_risk
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake
from txwatch.sources.warehouse import default_warehouse


def fraud_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and suspect payments by hour, country, channel and merchant category."""
    return reports.hourly_fraud(_payments(spark, sf_dir))


def fraud_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dashboard totals by channel and risk level, with subtotals and a grand total."""
    return reports.channel_summary(
        with_risk(
            first_copies(Inputs(spark, sf_dir).read("transactions"), *RULE_INPUTS)
        )
    )


def account_risk_30d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's rolling 30-day risk for every day with a payment."""
    return reports.account_risk(_payments(spark, sf_dir))


def top_risky_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten merchants by suspect payment count for each month and category."""
    return reports.riskiest_merchants(
        _payments(spark, sf_dir), Inputs(spark, sf_dir).read("merchants")
    )


def active_accounts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active and suspect accounts per channel and date over a trailing 30-day window."""
    return reports.active_accounts(_read_scored_transactions(spark, sf_dir))


def speed_batch_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly count differences between the speed and batch layers caused by late and duplicate rows."""
    return reports.speed_batch_differences(
        _read_scored_transactions(spark, sf_dir), _payments(spark, sf_dir)
    )


def gold_daily_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all gold aggregates and return the daily fraud counts."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    gold.build_gold(inputs.read("transactions"), inputs.read("accounts"), lake)
    return lake.read(gold.DAILY_AGGREGATES)


def daily_incremental_run(
    spark: SparkSession, sf_dir: str, daily_runs: int = 3
) -> DataFrame:
    """Return account risk after an initial load, daily runs for the latest arrival dates, and one rerun."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    bronze_df = bronze.overwrite_bronze(
        inputs.read("transactions"), lake, bronze.ARRIVAL_DATE_LAYOUT
    ).read()
    latest_dates = (
        bronze_df.select("arrival_date")
        .distinct()
        .orderBy(F.desc("arrival_date"))
        .take(daily_runs)
    )
    run_dates = sorted(row.arrival_date for row in latest_dates)
    run_daily(
        lake,
        inputs,
        date.min,
        run_dates[0] - timedelta(days=1) if run_dates else date.max,
    )
    for run_date in run_dates + run_dates[:1]:
        run_daily(lake, inputs, run_date, run_date)
    return lake.read(gold.RISK_SCORES).drop(
        "txn_count", "suspect_count", "risk_points", "arrival"
    )


def fraud_daily_refresh(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Build the daily counts as of ``cutoff``, refresh them with later arrivals, and replay that refresh."""
    transactions = Inputs(spark, sf_dir).read("transactions")
    counts = gold.DailyCounts(Lake.fresh(spark))
    is_before_cutoff = F.col("ingested_at") < timestamp_literal(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        counts.add(transactions.where(batch_filter))
    return counts.read()


def regulatory_report_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the compliance report by month and return the written rows."""
    return gold.dispatch_report(
        Inputs(spark, sf_dir).read("transactions"), Lake.fresh(spark)
    )


def warehouse_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the report into the warehouse, rerun the load, and return the reconciliation result."""
    warehouse = default_warehouse(spark, gold.WAREHOUSE_TABLE)
    sync = gold.WarehouseSync(Inputs(spark, sf_dir).read("transactions"), warehouse)
    sync.load()
    sync.load()
    return sync.reconcile()


def star_dim_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the account dimension from all accounts found in the master data or in payments."""
    inputs = Inputs(spark, sf_dir)
    return star.account_dimension(
        deduplicate_payments(inputs.read("transactions"), "device_id"),
        inputs.read("accounts"),
    )


def star_fact_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the star schema and return the fact table joined to its dimensions."""
    tables = map(Inputs(spark, sf_dir).read, ("transactions", "accounts", "merchants"))
    facts = gold.build_star(*tables, Lake.fresh(spark)).joined()
    return facts.select(
        *star.FACT_COLUMNS, "is_listed", "segment", "listed_category", "risk_level"
    )


def _payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate_payments(Inputs(spark, sf_dir).read("transactions"))


def _read_scored_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_risk(with_event_time(Inputs(spark, sf_dir).read("transactions")))
