"""Injection of synthetic fraud patterns into payments to measure rule detection rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.operators.rules import SCORING_FLAGS, with_risk

# Injected patterns: two sample a new amount from a range, and one sets a foreign location.
PATTERNS = ("high_amount", "foreign_location", "rapid_fire")
AMOUNT_RANGES = {"high_amount": (50_000.00, 500_000.00), "rapid_fire": (0.01, 1.00)}
FOREIGN_LOCATION = {
    "location_city": "Moscow",
    "location_country": "Russia",
    "latitude": 55.7558,
    "longitude": 37.6173,
}


def inject_patterns(
    transactions: DataFrame, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Inject one of ``PATTERNS`` into approximately ``share`` of the ids, recording it in ``injected_pattern``.

    Sampling is a deterministic hash of the seed and the id, so duplicates of a payment are modified
    identically and a retried task produces the same rows.
    """

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{salt}:{seed}"), "transaction_id"), F.lit(num_buckets)
        )

    is_sampled = hash_bucket("pick", 10**9) < share * 10**9
    sampled_pattern = F.get(
        F.array(*map(F.lit, PATTERNS)),
        hash_bucket("pattern", len(PATTERNS)).cast("int"),
    )
    pattern = F.col("injected_pattern")

    amount = F.col("amount")
    for name, (min_amount, max_amount) in AMOUNT_RANGES.items():
        cents = round(min_amount * 100) + hash_bucket(
            "amount", round((max_amount - min_amount) * 100) + 1
        )
        amount = F.when(pattern == name, cents / 100).otherwise(amount)
    location_columns = {
        name: F.when(pattern == "foreign_location", value).otherwise(F.col(name))
        for name, value in FOREIGN_LOCATION.items()
    }
    labelled = transactions.withColumn(
        "injected_pattern", F.when(is_sampled, sampled_pattern)
    )
    return labelled.withColumns({"amount": amount, **location_columns})


def catch_rates(injected: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Count the rows each rule detects per injected pattern and transaction type, to reveal gaps in rule coverage."""
    return (
        with_risk(injected.where(F.col("injected_pattern").isNotNull()), limits)
        .groupBy("injected_pattern", "transaction_type")
        .agg(
            F.count("*").alias("planted_count"),
            *(F.count_if(flag).alias(f"{flag}_count") for flag in SCORING_FLAGS),
            F.count_if("is_fraud_suspect").alias("caught_count"),
        )
        .withColumn("catch_rate", F.col("caught_count") / F.col("planted_count"))
    )
