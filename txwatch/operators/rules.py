"""Stateless fraud rules evaluated per payment. As projections, they work the same in batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import RISK_LEVELS, RuleLimits
from txwatch.functions.stats import null_as_false, evaluate_once
from txwatch.functions.time import parse_iso_timestamp, utc_date
from txwatch.schemas import SCORED_COLUMNS

RULE_INPUTS = ("amount", "transaction_type", "channel", "location_country")

# Each of these flags adds one point to the risk score.
SCORING_FLAGS = ("velocity_flag", "amount_flag", "geo_flag")


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``transaction_date``. Both are null if ``timestamp`` cannot be parsed."""
    timestamped = transactions.withColumn(
        "event_time", evaluate_once(parse_iso_timestamp(F.col("timestamp")))
    )
    return timestamped.withColumn("transaction_date", utc_date("event_time"))


def type_limit(limits: RuleLimits) -> Column:
    """Look up the amount limit for the transaction type, or null if none is configured."""
    map_args = (
        F.lit(item)
        for txn_type, limit in limits.type_limits.items()
        for item in (txn_type, float(limit))
    )
    return F.try_element_at(
        F.create_map(*map_args).cast("map<string,double>"), F.col("transaction_type")
    )


def rule_flags(limits: RuleLimits) -> dict[str, Column]:
    """Return flag expressions by name. Flags are never null. Card testing sets both the velocity and amount flags."""
    amount = F.col("amount")
    is_card_testing = null_as_false(amount < limits.card_testing_below)
    is_high_amount = null_as_false(amount > type_limit(limits))
    return {
        "velocity_flag": null_as_false(
            (F.col("channel") == "ATM") & (amount > limits.atm_limit)
        )
        | is_card_testing,
        "high_amount_flag": is_high_amount,
        "card_testing_flag": is_card_testing,
        "amount_flag": is_high_amount | is_card_testing,
        "geo_flag": null_as_false(
            F.col("location_country").isin(*limits.high_risk_countries)
        ),
    }


def risk_level(risk_score: Column) -> Column:
    return F.get(F.array(*map(F.lit, RISK_LEVELS)), risk_score)


def with_risk(transactions: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Add the rule flags, ``risk_score`` from 0 to 3, ``is_fraud_suspect`` and ``risk_level``."""
    risk_score = F.col("risk_score")
    return (
        transactions.withColumns(rule_flags(limits))
        .withColumn(
            "risk_score", sum(F.col(flag).cast("int") for flag in SCORING_FLAGS)
        )
        .withColumns(
            {"is_fraud_suspect": risk_score > 0, "risk_level": risk_level(risk_score)}
        )
    )


def score(
    transactions: DataFrame, limits: RuleLimits = RuleLimits(), keep: Sequence[str] = ()
) -> DataFrame:
    """Score each payment and return the ``keep`` columns and ``SCORED_COLUMNS``.

    ``txn_count_5min`` is always 1 because these rules are stateless. The actual per-account
    count comes from ``history_rules.HighVelocity``.
    """
    extra_columns = {"txn_count_5min": F.lit(1), "processed_at": F.current_timestamp()}
    return (
        with_risk(with_event_time(transactions), limits)
        .withColumns(extra_columns)
        .select(*keep, *SCORED_COLUMNS)
    )


def build_alerts(
    transactions: DataFrame, limits: RuleLimits = RuleLimits(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the scored payments that trigger at least one rule."""
    return score(transactions, limits, keep).where("is_fraud_suspect")
