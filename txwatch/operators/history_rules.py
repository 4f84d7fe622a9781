"""Rules that evaluate a payment against its account's history.

Each rule declares the lookback aggregate it needs as a ``Measure`` and derives its output columns from it.
Any set of rules is evaluated in one shuffle, using the same code for batch and streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import MAX, MOMENTS, SUM
from txwatch.functions.geo import distance_km, has_position
from txwatch.functions.money import is_usable_amount
from txwatch.functions.stats import null_as_false, alias_columns
from txwatch.functions.time import seconds_between
from txwatch.operators.lookback import (
    History,
    Measure,
    OverallMeasure,
    with_lookback_measures,
)
from txwatch.operators.running import FrameExtent

PAYMENT_KEY = ("transaction_id", "account_id", "event_time")


class HistoryRule(Protocol):
    """Rule interface: ``name`` is its label in decisions, ``flag`` its boolean column, ``reads`` its input fields."""

    name: ClassVar[str]
    flag: ClassVar[str]
    reads: ClassVar[tuple[str, ...]]

    def measure(self) -> Measure:
        """Return the aggregate of account history that the rule requires."""

    def findings(self, lookback: Column) -> dict[str, Column]:
        """Return the rule's metric and flag columns, given the measure's value."""


@dataclass(frozen=True)
class HighVelocity:
    """Flag more than ``limit`` payments within ``span``, including the current one and all with the same event time."""

    name: ClassVar = "HIGH_VELOCITY"
    flag: ClassVar = "high_velocity"
    reads: ClassVar = ()

    span: timedelta = timedelta(minutes=5)
    limit: int = 5

    def measure(self) -> Measure:
        return Measure(SUM, F.lit(1), FrameExtent.THROUGH, self.span)

    def findings(self, lookback: Column) -> dict[str, Column]:
        count = F.coalesce(lookback, F.lit(0))
        return {"velocity_count": count, self.flag: count > self.limit}


@dataclass(frozen=True)
class ImpossibleTravel:
    """Flag a payment more than ``km`` from the previous geolocated payment and less than ``within`` after it."""

    name: ClassVar = "GEO_IMPOSSIBLE"
    flag: ClassVar = "geo_impossible"
    reads: ClassVar = ("latitude", "longitude")

    km: float = 500.0
    within: timedelta = timedelta(hours=2)

    def measure(self) -> Measure:
        location_event = F.struct(
            "event_time", "transaction_id", "latitude", "longitude"
        )
        return Measure(
            MAX, F.when(has_position(), location_event), FrameExtent.PRECEDING
        )

    def findings(self, lookback: Column) -> dict[str, Column]:
        coords = (F.col("latitude"), F.col("longitude"))
        prev_coords = (lookback["latitude"], lookback["longitude"])
        distance = F.when(has_position(), distance_km(*prev_coords, *coords))
        gap_seconds = F.when(
            has_position(), seconds_between(lookback["event_time"], "event_time")
        )
        return {
            "previous_id": F.when(has_position(), lookback["transaction_id"]),
            "distance_km": distance,
            "gap_seconds": gap_seconds,
            self.flag: null_as_false(
                (distance > self.km) & (gap_seconds < self.within.total_seconds())
            ),
        }


@dataclass(frozen=True)
class AmountAnomaly:
    """Flag an amount more than ``deviations`` sample standard deviations above the mean of the preceding ``span``."""

    name: ClassVar = "AMOUNT_ANOMALY"
    flag: ClassVar = "amount_anomaly"
    reads: ClassVar = ("amount",)

    span: timedelta = timedelta(days=30)
    deviations: float = 3.0

    def measure(self) -> Measure:
        return Measure(MOMENTS, _usable_amount(), FrameExtent.BEFORE, self.span)

    def findings(self, lookback: Column) -> dict[str, Column]:
        amount = _usable_amount()
        z_score = F.try_divide(
            amount - lookback["mean"],
            F.sqrt(F.try_divide(lookback["squares"], lookback["count"] - 1)),
        )
        return {
            "history_count": F.coalesce(
                F.when(amount.isNotNull(), lookback["count"]), F.lit(0)
            ),
            "z_score": z_score,
            self.flag: null_as_false(z_score > self.deviations),
        }


def _usable_amount() -> Column:
    amount = F.col("amount").cast("double")
    return F.when(is_usable_amount(amount), amount)


ALL_RULES: tuple[HistoryRule, ...] = (
    HighVelocity(),
    ImpossibleTravel(),
    AmountAnomaly(),
)


def rule_input_fields(rules: Sequence[HistoryRule]) -> list[str]:
    """Return the payment fields that ``rules`` require in addition to ``PAYMENT_KEY``."""
    return list(dict.fromkeys(name for rule in rules for name in rule.reads))


def rule_measures(rules: Sequence[HistoryRule]) -> dict[str, Measure]:
    return {f"_past_{rule.flag}": rule.measure() for rule in rules}


def apply_history_rules(
    payments: DataFrame,
    rules: Sequence[HistoryRule] = ALL_RULES,
    history: History | None = None,
    **extra: OverallMeasure,
) -> DataFrame:
    """Add each rule's metrics and flag, plus any ``extra`` measures, to materialized, deduplicated payments.

    A payment with no account or event time triggers no rule and is excluded from other payments' history.
    """
    with_measures = with_lookback_measures(
        payments, rule_measures(rules) | extra, history
    )
    rule_columns = (
        column
        for rule in rules
        for column in alias_columns(rule.findings(F.col(f"_past_{rule.flag}")))
    )
    return with_measures.select(*payments.columns, *rule_columns, *extra)


def fired_rules(rules: Sequence[HistoryRule] = ALL_RULES) -> Column:
    """Return an array of the names of the rules whose flags are set, empty if there are none."""
    return F.array_compact(
        F.array(*(F.when(F.col(rule.flag), rule.name) for rule in rules))
    )
