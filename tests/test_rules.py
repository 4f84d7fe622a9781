import math
from collections import Counter
from datetime import UTC, date, datetime

from tests.compare import assert_same_rows, column, collect_rows
from tests.records import payment, table
from txwatch.config import RuleLimits
from txwatch.operators.injection import (
    AMOUNT_RANGES,
    FOREIGN_LOCATION,
    PATTERNS,
    catch_rates,
    inject_patterns,
)
from txwatch.operators.rules import build_alerts, score, with_event_time
from txwatch.schemas import SCORED_COLUMNS

# (transaction type, channel, amount, country, expected flags, expected risk level)
RULE_CASES = [
    ("PURCHASE", "POS", 100_000.00, "Nigeria", "", "LOW"),
    ("PURCHASE", "POS", 100_000.01, "Nigeria", "high_amount", "MEDIUM"),
    ("TRANSFER", "ONLINE", 300_000.00, "UK", "", "LOW"),
    ("TRANSFER", "ONLINE", 300_000.01, "UK", "high_amount", "MEDIUM"),
    ("PAYMENT", "MOBILE", 80_000.01, "USA", "high_amount", "MEDIUM"),
    ("REFUND", "ATM", 30_000.01, "Ghana", "high_amount", "MEDIUM"),
    ("WITHDRAWAL", "ATM", 40_000.00, "Nigeria", "", "LOW"),
    ("WITHDRAWAL", "ATM", 40_000.01, "Nigeria", "velocity", "MEDIUM"),
    ("WITHDRAWAL", "ATM", 50_000.01, "Nigeria", "velocity high_amount", "HIGH"),
    ("WITHDRAWAL", "ATM", 50_000.01, "Russia", "velocity high_amount geo", "CRITICAL"),
    ("PURCHASE", "POS", 1.00, "Nigeria", "", "LOW"),
    ("PURCHASE", "POS", 0.99, "Nigeria", "velocity card_testing", "HIGH"),
    ("REFUND", "POS", -5.00, "Iran", "velocity card_testing geo", "CRITICAL"),
    ("PURCHASE", "ATM", None, "Belarus", "geo", "MEDIUM"),
    (None, None, 0.50, "North Korea", "velocity card_testing geo", "CRITICAL"),
    (None, None, None, None, "", "LOW"),
    ("DEPOSIT", "POS", 999_999.00, "Nigeria", "", "LOW"),
    ("purchase", "atm", 999_999.00, "russia", "", "LOW"),
    ("PURCHASE", "ATM", math.nan, "Nigeria", "velocity high_amount", "HIGH"),
]

VALID_TIMESTAMPS = {
    "2024-03-05T10:15:00.123456+00:00": (2024, 3, 5, 10, 15, 0, 123456),
    "2024-03-05T10:15:00.1234569Z": (2024, 3, 5, 10, 15, 0, 123456),
    "2024-03-05T01:15:00+05:30": (2024, 3, 4, 19, 45),
    "2024-03-05T23:15:00.5-0100": (2024, 3, 6, 0, 15, 0, 500000),
    "2024-03-05T10:15+01": (2024, 3, 5, 9, 15),
    " 2024-03-05 10:15:00\t\n": (2024, 3, 5, 10, 15),
    "2024-03-05T10": (2024, 3, 5, 10),
    "2024-02-29": (2024, 2, 29),
    "2024-03": (2024, 3, 1),
    "1969-12-31T23:59:59.5": (1969, 12, 31, 23, 59, 59, 500000),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "10:15:00",
    "05/03/2024 10:15",
    "2023-02-29",
    "2024-03-05T24:30:00Z",
    "2024-03 x",
]


def test_rules_at_threshold_boundaries(spark):
    rows = [
        payment(
            str(index),
            transaction_type=txn_type,
            channel=channel,
            amount=amount,
            location_country=country,
        )
        for index, (txn_type, channel, amount, country, _, _) in enumerate(RULE_CASES)
    ]
    scored_rows = collect_rows(score(table(spark, rows)))
    assert len(scored_rows) == len(RULE_CASES)
    for row in scored_rows:
        flags = " ".join(
            name
            for name in ("velocity", "high_amount", "card_testing", "geo")
            if row[f"{name}_flag"]
        )
        assert (flags, row["risk_level"]) == RULE_CASES[int(row["transaction_id"])][4:]
        assert row["is_fraud_suspect"] is bool(flags)
        assert None not in [
            row[name] for name in SCORED_COLUMNS[SCORED_COLUMNS.index("event_time") :]
        ]


def test_rule_limits_are_configurable(spark):
    rows = [
        payment("big", amount=501.0),
        payment("abroad", location_country="Atlantis"),
        payment("fine", amount=500.0),
    ]
    limits = RuleLimits({"PURCHASE": 500}, high_risk_countries=("Atlantis",))
    assert column(build_alerts(table(spark, rows), limits), "risk_score") == {
        "big": 1,
        "abroad": 1,
    }
    assert build_alerts(
        table(spark, rows), RuleLimits({}, high_risk_countries=())
    ).isEmpty()


def test_event_times_are_parsed_as_utc(spark):
    expected = {
        text: datetime(*parts, tzinfo=UTC) for text, parts in VALID_TIMESTAMPS.items()
    }
    parsed_df = with_event_time(
        table(
            spark,
            [payment("t", timestamp=text) for text in [*expected, *INVALID_TIMESTAMPS]],
        )
    )
    assert column(parsed_df, "event_time", by="timestamp") == expected | dict.fromkeys(
        INVALID_TIMESTAMPS
    )
    assert column(parsed_df, "transaction_date", by="timestamp")[
        "1969-12-31T23:59:59.5"
    ] == date(1969, 12, 31)


def test_patterns_are_injected_at_expected_rate_and_preserve_other_fields(spark):
    originals = {
        f"t{n}": payment(f"t{n}", amount=None if n % 9 == 0 else 100.0)
        for n in range(6_000)
    }
    injected_rows = collect_rows(inject_patterns(table(spark, originals.values())))
    counts = Counter(row["injected_pattern"] for row in injected_rows)
    assert all(60 <= counts[pattern] <= 140 for pattern in PATTERNS)
    for row in injected_rows:
        pattern = row.pop("injected_pattern")
        changes = FOREIGN_LOCATION if pattern == "foreign_location" else {}
        if pattern in AMOUNT_RANGES:
            min_amount, max_amount = AMOUNT_RANGES[pattern]
            assert min_amount <= row["amount"] <= max_amount
            changes = {"amount": round(row["amount"], 2)}
        assert row == originals[row["transaction_id"]] | changes


def test_injection_depends_only_on_id_and_seed(spark):
    df = table(spark, [payment(f"t{n % 300}") for n in range(600)])
    assert inject_patterns(df).distinct().count() == 300
    assert_same_rows(
        collect_rows(inject_patterns(df.repartition(5))),
        collect_rows(inject_patterns(df)),
    )
    assert not inject_patterns(df, seed=1).exceptAll(inject_patterns(df)).isEmpty()


def test_high_amount_catch_rate_is_zero_for_type_without_limit(spark):
    df = table(spark, [payment(f"t{n}", transaction_type="GIFT") for n in range(90)])
    rates_df = catch_rates(inject_patterns(df, share=1))
    assert sum(column(rates_df, "planted_count", by="injected_pattern").values()) == 90
    rate_by_pattern = column(rates_df, "catch_rate", by="injected_pattern")
    assert (rate_by_pattern["high_amount"], rate_by_pattern["foreign_location"]) == (
        0,
        1,
    )
    assert rate_by_pattern["rapid_fire"] > 0.9
