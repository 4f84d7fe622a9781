"""Queries for detecting fraud from account history and shared devices, and for tuning the rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.ml.labels import with_label
from txwatch.operators import backtest, patterns, rings
from txwatch.operators.dedup import deduplicate_payments, first_copies
from txwatch.operators.enrich import PlaceIndex
from txwatch.operators.history_rules import (
    ALL_RULES,
    PAYMENT_KEY,
    AmountAnomaly,
    HighVelocity,
    HistoryRule,
    ImpossibleTravel,
    apply_history_rules,
    rule_input_fields,
)
from txwatch.operators.rules import with_risk
from txwatch.sources.inputs import Inputs
from txwatch.workspace import materialize


def high_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment with its account's payment count over the trailing five minutes."""
    return _evaluate_rule(Inputs(spark, sf_dir), HighVelocity())


def impossible_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment with the distance and elapsed time from its account's previous payment."""
    return _evaluate_rule(Inputs(spark, sf_dir), ImpossibleTravel())


def amount_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment with the z-score of its amount against its account's previous 30 days."""
    return _evaluate_rule(Inputs(spark, sf_dir), AmountAnomaly())


def cross_border_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments whose account was active in multiple countries within two hours."""
    return patterns.cross_border_payments(
        materialize_payments(Inputs(spark, sf_dir), [*PAYMENT_KEY, "location_country"])
    )


def card_testing_cashout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find over-limit payments that follow three or more card-testing payments within an hour."""
    columns = [*PAYMENT_KEY, "amount", "card_testing_flag", "high_amount_flag"]
    return patterns.cashouts_after_probes(
        materialize_payments(Inputs(spark, sf_dir), columns)
    )


def far_from_usual_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments made more than 500 km from their account's usual location."""
    inputs = Inputs(spark, sf_dir)
    columns = ("transaction_id", "account_id", "latitude", "longitude")
    payments = materialize(
        first_copies(inputs.read("transactions"), *columns).select(*columns)
    )
    return patterns.far_from_usual_place(
        payments, PlaceIndex.build(inputs.read("places"))
    )


def device_linked_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rings of accounts connected by shared devices."""
    return rings.device_rings(with_risk(Inputs(spark, sf_dir).read("transactions")))


def fraud_exposure_hops(
    spark: SparkSession, sf_dir: str, since: date = date(2025, 2, 1)
) -> DataFrame:
    """Count the shared-device hops from each account to one with confirmed fraud on or after ``since``."""
    inputs = Inputs(spark, sf_dir)
    transactions = inputs.read("transactions")
    recent_payments = deduplicate_payments(transactions).where(
        F.col("event_time") >= timestamp_literal(since)
    )
    return rings.compute_exposure_hops(
        transactions,
        with_label(recent_payments, inputs.read("fraud_labels")).where(
            F.col("label") == 1
        ),
    )


def rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the investigators' fraud labels."""
    inputs = Inputs(spark, sf_dir)
    # Join the labels while the payments are still partitioned by ID.
    labelled_payments = with_label(
        deduplicate_payments(inputs.read("transactions")), inputs.read("fraud_labels")
    )
    payments = labelled_payments.select(
        *PAYMENT_KEY,
        *rule_input_fields(ALL_RULES),
        *backtest.SINGLE_PAYMENT_FLAGS,
        "label"
    )
    return backtest.rule_performance(apply_history_rules(materialize(payments)))


def amount_limit_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest lower and higher amount limits, reporting alerts and missed fraud for each."""
    inputs = Inputs(spark, sf_dir)
    return backtest.sweep_amount_limits(
        with_label(_amounts_with_type(inputs), inputs.read("fraud_labels"))
    )


def amount_limit_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate amount quantiles by transaction type and currency."""
    return backtest.amount_quantiles(_amounts_with_type(Inputs(spark, sf_dir)))


def materialize_payments(inputs: Inputs, columns: Sequence[str]) -> DataFrame:
    """Materialize ``columns`` of the deduplicated payments for operators that scan them several times."""
    return materialize(
        deduplicate_payments(inputs.read("transactions")).select(*columns)
    )


def _evaluate_rule(inputs: Inputs, rule: HistoryRule) -> DataFrame:
    return apply_history_rules(
        materialize_payments(inputs, [*PAYMENT_KEY, *rule.reads]), [rule]
    ).drop(*rule.reads)


def _amounts_with_type(inputs: Inputs) -> DataFrame:
    return first_copies(
        inputs.read("transactions"), "amount", "currency", "transaction_type"
    )
