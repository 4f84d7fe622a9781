"""Thresholds and their defaults for fraud rules, data quality checks and alerts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Amount threshold per payment type. Larger payments are flagged as suspicious, regardless of currency.
TYPE_LIMITS = {
    "PURCHASE": 100_000,
    "WITHDRAWAL": 50_000,
    "TRANSFER": 300_000,
    "PAYMENT": 80_000,
    "REFUND": 30_000,
}

# All payments from these countries are flagged as suspicious.
HIGH_RISK_COUNTRIES = ("Russia", "North Korea", "Iran", "Belarus")

# Risk level names, indexed by risk score starting at 0.
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds for the stateless, per-payment fraud rules. All comparisons are strict."""

    type_limits: Mapping[str, float] = field(default_factory=TYPE_LIMITS.copy)
    atm_limit: float = 40_000
    card_testing_below: float = 1.0
    high_risk_countries: tuple[str, ...] = HIGH_RISK_COUNTRIES


@dataclass(frozen=True)
class DecisionBands:
    """Scores from ``review_from`` to ``fraud_above`` go to manual review; higher scores are classified as fraud."""

    review_from: float = 0.4
    fraud_above: float = 0.7


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for data quality checks."""

    null_rate_below: float = 0.001
    least_fraud_rate: float = 0.01
    greatest_fraud_rate: float = 0.10
    least_pass_rate: float = 0.99


@dataclass(frozen=True)
class HealthLimits:
    """Pipeline health thresholds above which an alert is raised."""

    lag_messages: int = 10_000
    latency_target_seconds: float = 2.0
    latency_seconds: float = 5.0
    stale_seconds: float = 300.0
