"""The fraud model's six features. All are point-in-time correct: none uses data from after the payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import MIN
from txwatch.functions.stats import null_as_false
from txwatch.functions.text import is_not_blank
from txwatch.functions.time import utc_date, utc_hour_of_day
from txwatch.ml.labels import category_risks, with_label
from txwatch.operators.dedup import (
    deduplicate_repeated_keys,
    deduplicate_payments,
    first_copies,
)
from txwatch.operators.history_rules import (
    ALL_RULES,
    PAYMENT_KEY,
    apply_history_rules,
    rule_input_fields,
)
from txwatch.operators.lookback import History, OverallMeasure
from txwatch.operators.rules import with_event_time
from txwatch.workspace import broadcast_if_small, materialize

FEATURES = (
    "velocity_count",
    "distance_km",
    "z_score",
    "category_risk",
    "hour_of_day",
    "new_device",
)
FEATURE_FIELDS = (*rule_input_fields(ALL_RULES), "merchant_category", "device_id")


def build_payment_features(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the features, history rule results and label for each deduplicated payment in a raw table."""
    # Join the labels while the payments are still partitioned by id.
    labelled = with_label(deduplicate_payments(transactions, "device_id"), verdicts)
    payments = materialize(
        labelled.select(*PAYMENT_KEY, *FEATURE_FIELDS, "transaction_date", "label")
    )
    return with_features(payments, build_category_lookup(payments, verdicts))


def build_category_lookup(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build the materialized lookup table of risk by category and day for ``with_features``."""
    risks = category_risks(payments, verdicts)
    return broadcast_if_small(
        risks.select("merchant_category", "transaction_date", "category_risk")
    )


def category_lookup_from(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Deduplicate raw transactions and pass them to ``build_category_lookup``."""
    deduped = deduplicate_repeated_keys(
        transactions, ["transaction_id"], lambda df: first_copies(df, "timestamp")
    )
    payments = with_event_time(deduped).select(
        "transaction_id", "merchant_category", "transaction_date"
    )
    return build_category_lookup(materialize(payments), verdicts)


def device_measures() -> dict[str, OverallMeasure]:
    """Return the measure that tracks the account's first use of the payment's device."""
    device_use = F.when(
        is_not_blank("device_id"), F.struct("event_time", "transaction_id")
    )
    return {"first_use": OverallMeasure(MIN, device_use, per="device_id")}


def with_features(
    payments: DataFrame, categories: DataFrame, history: History | None = None
) -> DataFrame:
    """Add ``FEATURES`` to materialized, deduplicated payments. ``history`` holds their accounts' earlier payments."""
    measures = device_measures()
    derived_columns = {
        "transaction_date": utc_date("event_time"),
        "hour_of_day": utc_hour_of_day("event_time"),
        "new_device": null_as_false(measures["first_use"].value == F.col("first_use")),
    }
    return (
        apply_history_rules(payments, ALL_RULES, history, **measures)
        .withColumns(derived_columns)
        .drop("first_use")
        .join(categories, ["merchant_category", "transaction_date"], "left")
    )
