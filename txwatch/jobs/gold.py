"""Gold layer jobs: alerts, aggregates, reports and the warehouse star schema."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits, RuleLimits
from txwatch.functions.stats import compute_summary_rows
from txwatch.jobs.quality import ChecksFailed, split_by_reasons
from txwatch.operators import reports, star
from txwatch.operators.dedup import deduplicate_payments, first_copies, find_new_rows
from txwatch.operators.layout import with_z_value
from txwatch.operators.quality import check_result, with_failure_reasons
from txwatch.operators.reconcile import reconcile_warehouse_totals
from txwatch.operators.rules import build_alerts, with_event_time, with_risk
from txwatch.session import run_concurrently
from txwatch.sources.lake import (
    ALERTS,
    TARGET_FILE_BYTES,
    Lake,
    IdempotencyKey,
    rebalance_for_write,
)
from txwatch.sources.warehouse import Warehouse
from txwatch.workspace import broadcast_if_small, materialize, short_lived, store

INVALID_PAYMENTS = "quarantine/invalid_payments"
HOURLY_AGGREGATES = "gold/fraud_aggregates/hourly"
DAILY_AGGREGATES = "gold/fraud_aggregates/daily"
RISK_SCORES = "gold/customer_risk_scores"
REGULATORY_REPORTS = "gold/regulatory_reports"
DISPATCHED_REPORTS = "outbox/regulatory_reports"
SCORED_PAYMENTS = "gold/scored_payments"
DAILY_COUNTS = "gold/fraud_daily"
COUNTED_PAYMENTS = "gold/fraud_daily_payments"
STAR_SCHEMA_PATH = "gold/star"
WAREHOUSE_TABLE = "regulatory_report"

CLUSTER_COLUMNS = ("transaction_date", "account_id")
MIN_CLUSTERED_FILES = 8


def backfill_alerts(
    transactions: DataFrame, lake: Lake, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Rebuild the alert table from historical transactions after an outage or a change to the rule limits."""
    return lake.save(ALERTS, build_alerts(transactions, limits))


@short_lived()
def build_gold(
    transactions: DataFrame,
    accounts: DataFrame,
    lake: Lake,
    limits: RuleLimits = RuleLimits(),
) -> None:
    """Quarantine payments that fail row-level validation and write aggregates of the valid payments."""
    valid, invalid = split_by_reasons(
        materialize(with_failure_reasons(first_copies(transactions), accounts))
    )
    payments = with_risk(with_event_time(valid), limits)

    def write_fraud_aggregates() -> None:
        hourly = lake.save(HOURLY_AGGREGATES, reports.hourly_fraud(payments))
        lake.save(DAILY_AGGREGATES, reports.roll_up_hourly_to_daily(hourly))

    steps = [
        lambda: write_clustered(reports.account_risk(payments), lake, RISK_SCORES),
        write_fraud_aggregates,
        lambda: lake.save(REGULATORY_REPORTS, reports.regulatory_report(payments)),
        lambda: lake.save(INVALID_PAYMENTS, invalid),
    ]
    run_concurrently(lake.spark, steps)


@short_lived()
def write_clustered(
    rows: DataFrame, lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write a table Z-ordered by date and account, range-partitioned into files of about ``target_bytes``."""
    staged, location = store(rows, lake.spark)
    z_indexed = with_z_value(staged, CLUSTER_COLUMNS)
    num_files = max(MIN_CLUSTERED_FILES, math.ceil(location.size() / target_bytes))
    return lake.save(
        name,
        z_indexed.repartitionByRange(num_files, "z_value").sortWithinPartitions(
            "z_value"
        ),
    )


def cluster_scored_payments(
    transactions: DataFrame, lake: Lake, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    payments = deduplicate_payments(transactions, limits=limits)
    return write_clustered(
        payments.select("transaction_id", *CLUSTER_COLUMNS, "risk_score"),
        lake,
        SCORED_PAYMENTS,
    )


def dispatch_report(
    transactions: DataFrame, lake: Lake, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Write the compliance report partitioned by month, with undated payments in the null partition."""
    report = reports.regulatory_report(
        deduplicate_payments(transactions, limits=limits)
    )
    by_month = report.withColumn("report_month", F.trunc("transaction_date", "month"))
    return lake.save(DISPATCHED_REPORTS, by_month, "report_month").drop("report_month")


class WarehouseSync:
    """Loads the compliance report into a warehouse and reconciles it against the source payments."""

    def __init__(
        self,
        transactions: DataFrame,
        warehouse: Warehouse,
        limits: RuleLimits = RuleLimits(),
    ):
        self._payments = materialize(
            deduplicate_payments(transactions, limits=limits).select(
                *reports.REPORT_INPUTS
            )
        )
        self._report = materialize(reports.regulatory_report(self._payments))
        self._warehouse = warehouse

    def load(self) -> None:
        """Overwrite the warehouse table with the report."""
        self._warehouse.load(self._report)

    def reconcile(self, limits: QualityLimits = QualityLimits()) -> DataFrame:
        return reconcile_warehouse_totals(
            self._warehouse.read(), self._payments, limits
        )

    def checks(self) -> DataFrame:
        """Return a data quality report with a single check: the number of unreconciled currencies."""
        unreconciled_count = F.count_if(~F.col("reconciled"))
        return compute_summary_rows(
            self.reconcile(),
            [
                check_result(
                    "gold_to_warehouse", "unreconciled_currencies", unreconciled_count
                )
            ],
        )


class DailyCounts:
    """Daily fraud counts, updated incrementally by transaction date with new and late-arriving payments.

    Each load is deduplicated against a narrow table of the payments already counted. For previous loads,
    only the IDs in that table are read.
    """

    _LOADS = "loads"

    def __init__(self, lake: Lake, limits: RuleLimits = RuleLimits()):
        self._counts = lake.table(DAILY_COUNTS, "transaction_date")
        self._counted = lake.table(COUNTED_PAYMENTS, "load")
        self._limits = limits

    def read(self) -> DataFrame:
        return self._counts.read()

    @short_lived()
    def add(self, transactions: DataFrame) -> None:
        """Record a load's new payments, then update the counts. The next run recovers from a failure in between."""
        columns = (
            "transaction_id",
            "transaction_date",
            *reports.FRAUD_DIMENSIONS,
            "is_fraud_suspect",
        )
        payments = deduplicate_payments(transactions, limits=self._limits).select(
            *columns
        )
        if self._counted.exists():
            self._count_last_load()
            payments = materialize(find_new_rows(payments, self._counted.read()))
            if payments.isEmpty():
                return
        load_number = self._counted.last_number(self._LOADS) + 1
        self._counted.append(
            payments.withColumn("load", F.lit(load_number)),
            IdempotencyKey(self._LOADS, load_number),
        )
        self._count_last_load()

    def _count_last_load(self) -> None:
        load_key = IdempotencyKey(self._LOADS, self._counted.last_number(self._LOADS))
        if self._counts.has(load_key):
            return
        counts = reports.daily_fraud(
            self._counted.read().where(F.col("load") == load_key.number)
        ).drop("fraud_rate")
        if self._counts.exists():
            counts = materialize(counts)
            affected_dates = broadcast_if_small(
                counts.select("transaction_date").distinct()
            )
            existing = (
                self.read()
                .join(affected_dates, "transaction_date", "left_semi")
                .drop("refreshed")
            )
            grouped = counts.unionByName(existing).groupBy(
                "transaction_date", *reports.FRAUD_DIMENSIONS
            )
            counts = grouped.agg(
                *(F.sum(name).alias(name) for name in ("txn_count", "fraud_count"))
            )
        counts = counts.withColumn("refreshed", F.lit(load_key.number > 0))
        self._counts.replace_partitions(
            rebalance_for_write(counts, "transaction_date"), load_key
        )


@short_lived()
def build_star(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame, lake: Lake
) -> star.StarSchema:
    """Write the dimension tables, then publish the fact table only if all of its foreign keys resolve."""
    payments = materialize(
        deduplicate_payments(transactions, "device_id").select(*star.STAR_INPUTS)
    )
    dimensions = lake.save_all(
        {
            f"{STAR_SCHEMA_PATH}/dim_account": star.account_dimension(
                payments, accounts
            ),
            f"{STAR_SCHEMA_PATH}/dim_merchant": merchants,
            f"{STAR_SCHEMA_PATH}/dim_risk": star.risk_dimension(lake.spark),
        }
    )
    fact_table = lake.table(f"{STAR_SCHEMA_PATH}/fact_transactions")
    fact_table.replace(
        star.payment_facts(payments, merchants),
        audit=partial(_check_foreign_keys, dimensions),
    )
    return star.StarSchema(fact_table.read(), *dimensions)


def _check_foreign_keys(dimensions: list[DataFrame], facts: DataFrame) -> None:
    orphan_counts = {
        f"orphan_{key}": count
        for key, count in star.StarSchema(facts, *dimensions).orphan_counts().items()
        if count
    }
    if orphan_counts:
        raise ChecksFailed(orphan_counts)
