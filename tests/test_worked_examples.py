"""Test queries against hand-computed results on small datasets, covering boundaries, ties and nulls."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_rows
from tests.records import (
    ABUJA,
    DAY,
    HOUR,
    LAGOS,
    NULL_POSITION,
    as_json,
    message,
    moment,
    payment,
    write_inputs,
)
from txwatch.plans.catalogue import discover_queries

TODAY = date(2025, 1, 10)
TOMORROW = date(2025, 1, 11)
SUSPICIOUS_FIELDS = {"amount": 0.5}


@pytest.fixture
def given(spark, tmp_path):
    """Factory that writes input tables and returns a query runner. Selected rows are sorted with nulls first."""

    def write_tables(**tables):
        input_dir = write_inputs(tmp_path, **tables)

        def run_query(name: str, columns: str) -> list[tuple]:
            rows = collect_rows(
                discover_queries()[name](spark, input_dir).selectExpr(
                    *columns.split(", ")
                )
            )
            return sorted(
                (tuple(row.values()) for row in rows),
                key=lambda row: [(v is not None, v) for v in row],
            )

        return run_query

    return write_tables


def make_commit(
    commit_id: int, sink: str, next_offset: int, seconds: float, partition: int = 0
) -> dict:
    position = {"msg_partition": partition, "next_offset": next_offset}
    return {
        "commit_id": commit_id,
        "sink": sink,
        "committed_at": moment(seconds),
        **position,
    }


def make_labels(*labels: tuple[str, int | None, float]) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "transaction_id": txn_id,
            "label": label,
            "labelled_at": moment(seconds),
        }
        for label_id, (txn_id, label, seconds) in enumerate(labels)
    ]


def test_consumer_lag_and_lost_offsets(given):
    run_query = given(
        raw_messages=[
            message(5, "ab"),
            message(10_005, None, 0.9),
            message(0, "c", 1, 1),
            message(1, "", 2, 1),
        ],
        consumer_commits=[
            make_commit(1, "a", 20_000, -1),
            make_commit(2, "a", 6, 1),
            make_commit(3, "a", 5, 1),
            make_commit(4, "a", 3, 1),
        ],
    )
    assert run_query(
        "consumer_lag", "msg_partition, end_offset, next_offset, lag, alert"
    ) == [
        (0, 10_006, 3, 10_003, True),
        (1, 2, None, 2, False),
    ]
    assert run_query("consumer_lag_history", "commit_id, lag, alert, alert_begins") == [
        (1, None, False, False),
        (2, 10_000, False, False),
        (3, 10_001, True, True),
        (4, 10_003, True, False),
    ]
    assert run_query(
        "lost_offset_ranges", "kind, sink, first_offset, last_offset, lost_count"
    ) == [
        ("expired", "a", 3, 4, 2),
        ("gap", None, 6, 10_004, 9_999),
    ]
    metric_cols = (
        "message_count, value_bytes, peak_per_second, busiest_partition, busiest_share"
    )
    assert run_query("ingest_throughput", metric_cols) == [(4, 3, 2, 0, 0.5)]


def test_latency_and_freshness(given):
    alert_times = [(8, 9), (8.5, 9), (4, 9.9), (11, 9)]
    run_query = given(
        transactions=[
            *(payment(f"t{n}", delay=n / 20) for n in range(1, 102)),
            payment("ahead", 400, delay=-100, channel=None),
        ],
        raw_messages=[
            message(n, payment("t", event_time, **SUSPICIOUS_FIELDS), sent_time)
            for n, (event_time, sent_time) in enumerate(alert_times)
        ],
    )
    percentile_cols = "p50_seconds, p99_seconds, max_seconds"
    assert run_query("latency_p99", f"txn_count, {percentile_cols}, alert") == [
        (101, 2.55, 5.0, 5.05, False)
    ]
    assert run_query("channel_freshness", "channel, age_seconds, stale") == [
        (None, None, True),
        ("POS", 300.0, False),
    ]
    count_cols = "alert_count, measured_count, on_target_count"
    assert run_query(
        "alert_detection_latency", f"{count_cols}, {percentile_cols}, too_slow"
    ) == [(4, 3, 1, 2.0, 6.0, 6.0, True)]


def test_backtests_use_latest_label(given):
    amounts = {"at limit": 100_000.0, "over": 100_000.01, "nan": math.nan, "none": None}
    run_query = given(
        transactions=[
            *(
                payment(txn_id, account_id=txn_id, amount=amount)
                for txn_id, amount in amounts.items()
            ),
            payment("tiny", **SUSPICIOUS_FIELDS),
        ],
        fraud_labels=make_labels(
            ("at limit", 1, 0),
            ("over", 1, 0),
            ("nan", 1, 0),
            ("nan", 0, 1),
            ("tiny", 1, 0),
        ),
    )
    outcome_cols = "fired_count, true_positives, false_positives, false_negatives"
    assert run_query(
        "rule_backtest", f"rule_name, {outcome_cols}, sole_catches, precision_rate"
    )[3:] == [
        ("card_testing_flag", 1, 1, 0, 2, 0, 1.0),
        ("geo_flag", 0, 0, 0, 3, 0, None),
        ("high_amount_flag", 2, 1, 1, 2, 1, 0.5),
        ("velocity_flag", 1, 1, 0, 2, 0, 1.0),
    ]
    assert run_query(
        "amount_limit_sweep", f"transaction_type, limit_pct, {outcome_cols}"
    )[6:9] == [
        ("PURCHASE", 75, 3, 2, 1, 1),
        ("PURCHASE", 100, 2, 1, 1, 2),
        ("PURCHASE", 150, 1, 0, 1, 3),
    ]


def test_fraud_patterns_at_window_boundaries(given):
    run_query = given(
        transactions=[
            payment("ghana", -2 * HOUR, location_country=" ghana\t", **ABUJA),
            payment("just within", -0.5, **NULL_POSITION),
            *(
                payment(f"probe {n}", n, **SUSPICIOUS_FIELDS, **NULL_POSITION)
                for n in (0, 1, 2, HOUR)
            ),
            payment("cash-out", HOUR, amount=200_000.0),
            payment("too late", HOUR + 1.5, amount=200_000.0, **NULL_POSITION),
        ],
        places=[
            {"place_id": 1, "city": "Lagos", **LAGOS},
            {"place_id": 2, "city": "Abuja", **ABUJA},
        ],
    )
    assert run_query(
        "cross_border_velocity", "transaction_id, txn_count, countries"
    ) == [("just within", 2, "GHANA,NIGERIA")]
    assert run_query(
        "card_testing_cashout", "transaction_id, probe_count, first_probe, last_probe"
    ) == [("cash-out", 3, moment(0), moment(2))]
    assert run_query(
        "far_from_usual_base", "transaction_id, base_city, round(distance_km)"
    ) == [("ghana", "Lagos", 536)]


def test_reconciliation_reports_first_matching_break(given):
    booked_amounts = [
        ("agrees", "1.01"),
        ("twice", "100"),
        ("twice", "7"),
        ("cent", "100.01"),
        ("nan", "1"),
        ("lost", "2"),
    ]
    entries = [
        *((*entry, "NGN") for entry in booked_amounts),
        (None, "3", "NGN"),
        ("code", "100", "USD"),
    ]
    run_query = given(
        transactions=[
            *map(payment, ["twice", "cent", "code", "unbooked"]),
            payment("agrees", amount=1.005),
            payment("agrees", delay=2, amount=9.0),
            payment("nan", amount=math.nan),
        ],
        ledger_entries=[
            {
                "entry_id": n,
                "transaction_id": txn_id,
                "amount": Decimal(amount),
                "currency": currency,
                "booked_at": moment(0),
            }
            for n, (txn_id, amount, currency) in enumerate(entries)
        ],
    )
    assert run_query("reconcile_breaks", "transaction_id, break_kind") == [
        ("cent", "amount"),
        ("code", "currency"),
        ("lost", "missing_in_lake"),
        ("nan", "amount"),
        ("twice", "booked_twice"),
        ("unbooked", "missing_in_ledger"),
    ]
    assert run_query(
        "reconcile_daily_totals",
        "currency, ledger_count, lake_count, ledger_amount, lake_amount",
    ) == [
        ("NGN", 7, 6, Decimal("214.02"), Decimal("401.01")),
        ("USD", 1, 0, Decimal(100), Decimal(0)),
    ]


def test_account_history_and_point_in_time_lookup(given):
    def to_epoch_ms(seconds: float) -> int:
        return int(moment(seconds).timestamp() * 1000)

    changes = [
        ("u", 0, "RETAIL"),
        ("u", 10, "PREMIUM"),
        ("d", 20, None),
        ("c", 30, "STUDENT"),
    ]
    run_query = given(
        accounts=[{"account_id": "ACC1", "segment": "RETAIL"}],
        account_changes=[
            {
                "change_id": n,
                "account_id": "ACC1",
                "op": op,
                "ts_ms": to_epoch_ms(seconds),
                "row_after": segment and {"segment": segment},
            }
            for n, (op, seconds, segment) in [*enumerate(changes)] * 2
        ],
        transactions=[
            *(payment(f"t{seconds + 1:02}", seconds) for seconds in (-1, 9, 10, 20)),
            payment("undated", timestamp=None),
        ],
    )
    assert run_query(
        "account_history", "version_no, segment, valid_from_ms, valid_to_ms, is_current"
    ) == [
        (1, "RETAIL", None, to_epoch_ms(10), False),
        (2, "PREMIUM", to_epoch_ms(10), to_epoch_ms(20), False),
        (3, "STUDENT", to_epoch_ms(30), None, True),
    ]
    assert run_query(
        "account_at_transaction_time",
        "transaction_id, change_id, account_existed, segment",
    ) == [
        ("t00", None, True, "RETAIL"),
        ("t10", 0, True, "RETAIL"),
        ("t11", 1, True, "PREMIUM"),
        ("t21", 2, False, None),
        ("undated", None, None, None),
    ]


def test_row_level_access_and_ip_masking(given):
    ip_addresses = {"a": "198.51.100.255", "b": "198.51.100.256", "c": "2001:db8::1"}
    countries = {"a": "Ghana", "b": "ghana", "c": None}
    grants = [
        ("all", "*"),
        ("all", "Ghana"),
        ("one", "Ghana"),
        ("one", "Ghana"),
        ("one", None),
        (None, "*"),
    ]
    run_query = given(
        transactions=[
            payment(
                txn_id,
                ip_address=ip_addresses[txn_id],
                location_country=countries[txn_id],
            )
            for txn_id in "abc"
        ],
        reader_grants=[
            {"reader": reader, "country": country} for reader, country in grants
        ],
    )
    assert run_query("entitled_rows", "reader, transaction_id") == [
        ("all", "a"),
        ("all", "b"),
        ("all", "c"),
        ("one", "a"),
    ]
    assert run_query("mask_pii", "transaction_id, ip_address") == [
        ("a", "198.51.100.0"),
        ("b", None),
        ("c", None),
    ]


def test_deduplication_and_data_quality_checks(given):
    run_query = given(
        transactions=[
            payment("tie", amount=None),
            payment("tie", amount=7.0, status="SUCCESS"),
            payment("tie", amount=7.0, status="FAILED"),
            payment("tie", delay=2, amount=1.0),
            *[payment("same", DAY, account_id=" acc1", amount=math.nan)] * 2,
        ],
        accounts=[{"account_id": "ACC1"}],
    )
    assert run_query(
        "deduplicate_transactions", "transaction_id, string(amount), status, copies"
    ) == [
        ("same", "NaN", "SUCCESS", 2),
        ("tie", "7.0", "FAILED", 4),
    ]
    assert run_query("dq_repeated_ids", "copies, versions, differing_fields") == [
        (2, 1, None),
        (4, 4, "amount,status"),
    ]
    assert run_query(
        "dq_unknown_accounts", "account_id, row_count, txn_count, likely_account"
    ) == [(" acc1", 2, 1, "ACC1")]
    assert run_query("dq_null_rate", "field_name, null_count, blank_count, passed")[
        :2
    ] == [
        ("account_id", 0, 0, True),
        ("amount", 1, 2, False),
    ]
    assert run_query("dq_pass_rate", "load_date, pass_rate, alert, top_reason") == [
        (TODAY, 0.75, True, "bad_amount"),
        (TOMORROW, 0.0, True, "bad_amount"),
    ]


def test_reports_by_day_channel_account_and_merchant(given):
    run_query = given(
        transactions=[
            payment("first", **SUSPICIOUS_FIELDS),
            *(payment(f"other {n}", account_id="ACC2") for n in range(9)),
            payment("day 29", 29 * DAY, channel=None),
            payment("day 30", 30 * DAY),
            payment(
                "kiosk",
                DAY,
                account_id=None,
                merchant_name="Kiosk",
                **SUSPICIOUS_FIELDS,
            ),
        ],
        merchants=[
            {"merchant_id": 2, "merchant_name": "Corner Shop"},
            {"merchant_id": 1, "merchant_name": "Kiosk"},
        ],
        fraud_labels=make_labels(
            ("first", 1, 0),
            ("first", 0, 12 * HOUR),
            ("day 30", None, 0),
            ("unknown", 1, 0),
        ),
    )
    assert run_query("dq_fraud_rate", "fraud_rate, verdict") == [
        (0.0, "low"),
        (0.0, "low"),
        (0.1, "ok"),
        (1.0, "high"),
    ]
    assert run_query(
        "fraud_summary",
        "grain, channel, risk_level, txn_count, fraud_count, account_count",
    ) == [
        ("channel", None, None, 1, 0, 1),
        ("channel", "POS", None, 12, 2, 2),
        ("detail", None, "LOW", 1, 0, 1),
        ("detail", "POS", "HIGH", 2, 2, 1),
        ("detail", "POS", "LOW", 10, 0, 2),
        ("total", None, None, 13, 2, 2),
    ]
    assert run_query(
        "account_risk_30d", "account_id, transaction_date, txn_count_30d, risk_30d"
    )[:3] == [
        ("ACC1", TODAY, 1, 2 / 3),
        ("ACC1", date(2025, 2, 8), 2, 2 / 6),
        ("ACC1", date(2025, 2, 9), 2, 0.0),
    ]
    ranking_cols = "rank_no, merchant_id, txn_count, fraud_count, suspect_accounts"
    assert run_query("top_risky_merchants", ranking_cols) == [
        (1, 1, 1, 1, 0),
        (2, 2, 10, 1, 1),
    ]
    assert run_query(
        "category_risk_daily", "transaction_date, verdict_count, category_risk"
    )[:3] == [
        (TODAY, 0, None),
        (TOMORROW, 1, 1.0),
        (date(2025, 2, 8), 2, 0.5),
    ]
    # The four dates encode as 0x0000, 0x4000, 0x8000 and 0xC000. A null account encodes as 0x0000 and ACC1 as 0x5555.
    assert run_query("gold_zorder_layout", "transaction_id, z_value")[:4] == [
        ("day 29", 0x91111111),
        ("day 30", 0xB1111111),
        ("first", 0x11111111),
        ("kiosk", 0x20000000),
    ]


def test_model_reports_on_known_scores(given):
    # Log odds: intercept -5, plus 0.6 per payment in the five-minute window, 2.5 at night and 1.5 for a new device.
    night_offset = -10 * HOUR
    run_query = given(
        transactions=[
            *(
                payment(f"lone {n}", night_offset + 600 * n, device_id=f"DEV{n}")
                for n in range(6)
            ),
            *(
                payment(f"burst {n}", night_offset - HOUR, device_id="DEV9")
                for n in range(4)
            ),
        ],
        fraud_labels=make_labels(
            ("burst 0", 1, DAY), ("burst 1", 0, DAY), ("lone 0", 1, DAY)
        ),
    )
    assert run_query("model_features", "transaction_id, new_device")[:2] == [
        ("burst 0", True),
        ("burst 1", False),
    ]
    assert run_query(
        "review_queue",
        "queue_position, transaction_id, round(100 * fraud_score), waiting_count",
    ) == [
        (1, "burst 1", 48, 9),
        (2, "burst 2", 48, 9),
        (3, "burst 3", 48, 9),
        (4, "lone 0", 40, 9),
        (5, "lone 1", 40, 9),
    ]
    outcome_cols = "flagged_count, true_positives, false_positives, false_negatives, precision_rate"
    curve = run_query("score_threshold_curve", f"threshold_pct, {outcome_cols}")
    assert [row for row in curve if row[0] in (40, 45, 80, 85)] == [
        (40, 10, 2, 1, 0, 2 / 3),
        (45, 4, 1, 1, 1, 0.5),
        (80, 1, 1, 0, 1, 1.0),
        (85, 0, 0, 0, 2, None),
    ]
    assert run_query("champion_challenger", f"arm, labelled_count, {outcome_cols}") == [
        ("champion", 3, 1, 1, 0, 1, 1.0)
    ]


def test_parser_rejects_json_injection(given):
    # Synthetic payloads: malformed JSON crafted to parse as a single object, and alternative spellings of infinity.
    injection_payloads = [
        '{"transaction_id":"a"},{"transaction_id":"b"}]',
        '{"transaction_id":"c"},null] junk',
    ]
    infinity_payloads = [
        as_json(payment(text, amount=text))
        for text in ("+INF", "-INF", "+Infinity", "Infinity")
    ]
    run_query = given(
        raw_messages=list(
            map(message, range(6), injection_payloads + infinity_payloads)
        )
    )
    assert run_query("parse_messages", "transaction_id, amount") == [
        ("+INF", None),
        ("+Infinity", None),
        ("-INF", None),
        ("Infinity", math.inf),
    ]
    assert run_query("stream_dead_letters", "msg_offset, reason")[:2] == [
        (0, "malformed"),
        (1, "malformed"),
    ]
