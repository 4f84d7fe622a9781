"""Data quality jobs: quarantine invalid rows and loads, and fail a job when its checks fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits
from txwatch.functions.time import utc_date
from txwatch.operators.quality import (
    layer_checks,
    validate_daily_loads,
    with_failure_reasons,
)
from txwatch.sources.lake import Lake
from txwatch.workspace import broadcast_if_small

ACCEPTED = "silver/accepted_transactions"
QUARANTINED = "quarantine/transactions"
PASSED_LOADS = "silver/passed_loads"
HELD_LOADS = "quarantine/held_loads"
CHECK_RESULTS = "quality/layer_checks"


class ChecksFailed(Exception):
    """Raised when data quality checks fail. ``failures`` maps each failed check to its observed value."""

    def __init__(self, failures: dict[str, float | None]):
        super().__init__(
            "Failed checks: "
            + ", ".join(f"{name} ({value})" for name, value in sorted(failures.items()))
        )
        self.failures = failures


def enforce_checks(check_results: DataFrame) -> None:
    """Raise ``ChecksFailed`` if any check in ``check_results`` failed."""
    failures = {
        row.check_name: row.observed
        for row in check_results.where(~F.col("passed")).collect()
    }
    if failures:
        raise ChecksFailed(failures)


def record_layer_checks(
    messages: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    lake: Lake,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Run all layer transition checks and return the saved results, which can be passed to ``enforce_checks``."""
    return lake.save(
        CHECK_RESULTS, layer_checks(messages, transactions, accounts, ledger, limits)
    )


def split_by_reasons(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reasons``, with that column dropped) and invalid rows."""
    is_valid = F.col("reasons").isNull()
    return df.where(is_valid).drop("reasons"), df.where(~is_valid)


def quarantine(
    transactions: DataFrame, accounts: DataFrame, lake: Lake
) -> list[DataFrame]:
    """Write valid rows to the accepted table and quarantine the rest with failure reasons. No rows are dropped."""
    valid_df, invalid_df = split_by_reasons(
        with_failure_reasons(transactions, accounts)
    )
    return lake.save_all({ACCEPTED: valid_df, QUARANTINED: invalid_df})


def apply_load_quality_gate(
    transactions: DataFrame, lake: Lake, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Accept or quarantine each daily load as a whole. Return the check results with ``rows_written`` to silver."""
    check_results = broadcast_if_small(validate_daily_loads(transactions, limits))
    loads = transactions.withColumn("load_date", utc_date("ingested_at"))
    passed_dates = check_results.where("passed")
    written_df, _ = lake.save_all(
        {
            PASSED_LOADS: loads.join(passed_dates, "load_date", "left_semi"),
            HELD_LOADS: loads.join(passed_dates, "load_date", "left_anti"),
        }
    )
    row_counts = written_df.groupBy("load_date").agg(F.count("*").alias("rows_written"))
    return row_counts.join(check_results, "load_date", "right").select(
        *check_results.columns,
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
    )
