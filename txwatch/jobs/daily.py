"""Daily incremental job: process a day's arrivals from bronze through silver to gold, updating only affected dates."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits, RuleLimits
from txwatch.functions.text import concat_true_condition_names
from txwatch.functions.time import utc_date
from txwatch.jobs import gold, silver
from txwatch.jobs.bronze import arrived_between, read_by_arrival_date
from txwatch.jobs.quality import split_by_reasons
from txwatch.operators import reports
from txwatch.operators.dedup import find_new_rows
from txwatch.operators.quality import row_failures, with_account_match
from txwatch.operators.rules import with_risk
from txwatch.session import run_concurrently
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import SILVER, Lake, Table, rebalance_for_write
from txwatch.workspace import materialize, short_lived

_DATE_COLUMN = "transaction_date"
_GOLD_INPUT_COLUMNS = sorted(
    {
        *reports.FRAUD_DIMENSIONS,
        *reports.REPORT_INPUTS,
        "risk_score",
        "event_time",
        "ingested_at",
    }
)


@short_lived()
def run_daily(
    lake: Lake,
    lookups: Inputs,
    first: date,
    last: date,
    limits: RuleLimits = RuleLimits(),
    quality: QualityLimits = QualityLimits(),
) -> None:
    """Process bronze rows ingested from ``first`` through ``last``. The dates differ only for an initial load.

    ``lookups`` provides accounts, places and merchants. IDs already in silver keep their existing rows. If
    validation fails, ``ChecksFailed`` is raised before anything is written. Gold is recomputed from silver for
    the batch's transaction dates, so an interrupted run can be retried and repeating a completed run rewrites no rows.
    """
    payments, incomplete = silver.transform_to_silver(
        read_by_arrival_date(lake, first, last),
        *map(lookups.read, ("places", "merchants")),
    )
    silver_table = _get_date_partitioned_table(lake, SILVER)
    batch_days = _add_to_silver(silver_table, payments, quality)
    _quarantine_new_rows(lake.table(silver.INCOMPLETE), incomplete, first, last)

    # Skip the bad_time check: silver rows always have an event time and no longer have the raw timestamp string.
    reasons = concat_true_condition_names(
        {
            name: condition
            for name, condition in row_failures().items()
            if name != "bad_time"
        }
    )
    affected = silver_table.read().where(_date_in(batch_days))
    checked = with_account_match(affected, lookups.read("accounts")).select(
        *affected.columns, reasons.alias("reasons")
    )
    valid, invalid = split_by_reasons(checked)
    scored = materialize(with_risk(valid, limits).select(*_GOLD_INPUT_COLUMNS))
    gold_updates = {
        gold.RISK_SCORES: _recompute_risk_scores(
            scored, batch_days, _get_date_partitioned_table(lake, gold.RISK_SCORES)
        ),
        gold.HOURLY_AGGREGATES: reports.hourly_fraud(scored).withColumn(
            _DATE_COLUMN, utc_date("hour_start")
        ),
        gold.DAILY_AGGREGATES: reports.daily_fraud(scored),
        gold.REGULATORY_REPORTS: reports.regulatory_report(scored),
        gold.INVALID_PAYMENTS: invalid,
    }
    run_concurrently(
        lake.spark,
        (
            partial(
                _overwrite_changed_partitions,
                _get_date_partitioned_table(lake, name),
                rows,
            )
            for name, rows in gold_updates.items()
        ),
    )


def _get_date_partitioned_table(lake: Lake, name: str) -> Table:
    table = lake.table(name, _DATE_COLUMN)
    if table.partition_by != (_DATE_COLUMN,):
        raise ValueError(
            f"{table.location.path} was built whole. Begin daily runs in a lake that has only bronze."
        )
    return table


def _add_to_silver(
    table: Table, payments: DataFrame, quality: QualityLimits
) -> set[int]:
    """Append new payments and return the epoch days of all input payments.

    An initial load is written directly to the table without being materialized first.
    """
    audit = partial(silver.validate, limits=quality)
    if not table.exists():
        return _collect_epoch_days(
            table.append(
                rebalance_for_write(payments, _DATE_COLUMN), audit=audit
            ).read()
        )
    payments = materialize(payments)
    table.append(
        rebalance_for_write(find_new_rows(payments, table.read()), _DATE_COLUMN),
        audit=audit,
    )
    return _collect_epoch_days(payments)


def _quarantine_new_rows(
    table: Table, rows: DataFrame, first: date, last: date
) -> None:
    existing = (
        table.read().where(arrived_between(first, last))
        if table.exists()
        else rows.limit(0)
    )
    new_rows = materialize(rows.exceptAll(existing))
    if not (table.exists() and new_rows.isEmpty()):
        table.append(new_rows)


def _recompute_risk_scores(
    scored: DataFrame, batch_days: set[int], table: Table
) -> DataFrame:
    """Recompute risk scores for ``batch_days`` and for dates whose rolling window includes one of them.

    Each row also retains its own daily totals.
    """
    totals = reports.daily_account_totals(
        scored, F.max(utc_date("ingested_at")).alias("arrival")
    )
    affected_days = {
        day + offset for day in batch_days for offset in range(reports.RISK_DAYS)
    }
    if table.exists():
        lookback_days = {
            day - offset for day in affected_days for offset in range(reports.RISK_DAYS)
        }
        totals = totals.unionByName(
            table.read()
            .where(_date_in(lookback_days - batch_days))
            .select(*totals.columns)
        )
    last_arrival = F.max("arrival").over(
        reports.trailing_days_window("account_id", reports.RISK_DAYS)
    )
    return totals.select(
        "*", *reports.rolling_risk(), last_arrival.alias("last_arrival")
    ).where(_date_in(affected_days))


def _overwrite_changed_partitions(table: Table, rows: DataFrame) -> None:
    """Overwrite the date partitions where ``rows`` differ from the table.

    Silver is append-only, so a partition never becomes empty.
    """
    if table.exists():
        rows = materialize(rows)
        existing = (
            table.read()
            .where(_date_in(_collect_epoch_days(rows)))
            .select(*rows.columns)
        )
        changed_days = _collect_epoch_days(rows.exceptAll(existing))
        if not changed_days:
            return
        rows = rows.where(_date_in(changed_days))
    table.replace_partitions(rebalance_for_write(rows, _DATE_COLUMN))


def _collect_epoch_days(rows: DataFrame) -> set[int]:
    return {
        day for (day,) in rows.select(F.unix_date(_DATE_COLUMN)).distinct().collect()
    }


def _date_in(epoch_days: Iterable[int]) -> Column:
    return F.expr(
        f"unix_date({_DATE_COLUMN}) IN ({', '.join(map(str, epoch_days)) or 'NULL'})"
    )
