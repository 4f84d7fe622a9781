"""Tests for streaming job behaviour across micro-batches, restarts and failures."""

import os
import signal
import threading
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    column,
    collect_transaction_ids,
    collect_rows,
)
from tests.records import (
    ABUJA,
    DAY,
    HOUR,
    MINUTE,
    as_json,
    append_stream_file,
    message,
    moment,
    payment,
    table,
)
from txwatch.functions.time import micros_since_epoch
from txwatch.jobs import bronze
from txwatch.jobs.dead_letters import replay_dead_letters
from txwatch.jobs.gold import backfill_alerts
from txwatch.jobs.privacy import erase_in_place
from txwatch.operators.history_rules import (
    ALL_RULES,
    HighVelocity,
    apply_history_rules,
    rule_measures,
)
from txwatch.operators.messages import encode
from txwatch.operators.rules import with_event_time
from txwatch.schemas import INPUT_SCHEMAS
from txwatch.sources.inputs import stream_parquet
from txwatch.sources.lake import ALERTS, BRONZE, Lake, IdempotencyKey
from txwatch.sources.topics import FolderTopic
from txwatch.streaming import accounts, history, monitor, windows
from txwatch.streaming.feed import OUT_OF_ORDER_PAYMENTS, TransactionFeed
from txwatch.streaming.lateness import MIN_TIMESTAMP_MICROS, END_OF_INPUT
from txwatch.streaming.memory import AccountHistoryStore
from txwatch.streaming.replay import NUM_BATCHES_CONF_KEY, Replay
from txwatch.streaming.sinks import (
    LIVE_TRIGGER_INTERVAL,
    ROCKSDB_STATE_CONF,
    RowsDroppedError,
    build_foreach_batch_sink,
    get_checkpoint_path,
    run,
)
from txwatch.workspace import materialize

END_MARKER = {"transaction_id": "", "ingested_at": END_OF_INPUT}


def append_and_drain(
    build_sinks, lake: Lake, rows: list[dict], input_name: str = "transactions"
) -> None:
    """Append rows to the source, then restart the job from its checkpoints and process all available input."""
    input_dir = Path(lake.path("inbox"))
    append_stream_file(input_dir, input_name, rows)
    run(
        build_sinks(
            stream_parquet(lake.spark, str(input_dir), INPUT_SCHEMAS[input_name]), lake
        ),
        lake,
    )


def count_state_rows(lake: Lake, sink_name: str) -> int:
    return (
        lake.spark.read.format("statestore")
        .load(get_checkpoint_path(sink_name, lake))
        .count()
    )


@pytest.fixture
def live_log(spark, lake):
    append_stream_file(
        Path(lake.path("topic")), "raw_messages", [message(0, payment("a"))]
    )
    return FolderTopic(spark, lake.path("topic"), "raw").stream()


def test_monitor_resumes_and_previews_ten_untruncated_rows(spark, lake, capsys):
    long_name = (
        "a name much longer than the twenty characters that are shown by default"
    )
    messages = [
        message(n, payment(f"t{n}", amount=float(n % 2), customer_name=long_name))
        for n in range(16)
    ]
    append_and_drain(monitor.monitor_sinks, lake, messages[:12], "raw_messages")
    assert capsys.readouterr().out.count(long_name) == 10
    initial_files = set(lake.read(BRONZE).inputFiles())
    append_and_drain(monitor.monitor_sinks, lake, messages[12:], "raw_messages")
    assert initial_files < set(lake.read(BRONZE).inputFiles())
    assert (lake.read(BRONZE).count(), lake.read(ALERTS).count()) == (16, 8)


def test_monitor_resumes_after_retention_compaction_and_backfill(
    spark, lake, later_run
):
    def ingest_days(*days: int) -> None:
        messages = [
            message(day, payment(f"t{day}", day * DAY, amount=0.5), at=5)
            for day in days
        ]
        append_and_drain(
            partial(monitor.monitor_sinks, preview_rows=0, by_date=True),
            lake,
            messages,
            "raw_messages",
        )

    ingest_days(-91, 0)
    ingest_days(0, -90)
    later_run()
    assert (
        len(
            bronze.compact(
                bronze.delete_expired_rows(bronze.bronze_table(lake), moment(0).date())
            ).files()
        )
        == 2
    )
    backfill_alerts(bronze.read_by_arrival_date(lake), lake)
    for file in Path(lake.path(BRONZE)).rglob("*.parquet"):
        os.utime(file, (0, 0))
    ingest_days(-200)

    for table_name in (BRONZE, ALERTS):
        stored_rows = spark.read.parquet(lake.path(table_name)).collect()
        assert sorted(row.transaction_id for row in stored_rows) == [
            "t-200",
            "t-90",
            "t0",
            "t0",
        ]
    assert {
        row["ingested_at"] for row in collect_rows(bronze.read_by_arrival_date(lake))
    } == {moment(5)}


def test_tail_ignores_file_deleted_before_read(spark, lake):
    topic_dir = Path(lake.path("topic"))
    append_stream_file(topic_dir, "raw_messages", [])
    tail_df = FolderTopic(spark, str(topic_dir), "raw").tail(lake.path("start"))
    for offset in (1, 2):
        append_stream_file(topic_dir, "raw_messages", [message(offset, payment("t"))])

    def delete_file_and_append(batch_df, idempotency_key):
        (topic_dir / "1.parquet").unlink()
        lake.table("landed").append(batch_df, idempotency_key)

    run(build_foreach_batch_sink(tail_df, "landed", delete_file_and_append), lake)
    assert [row.msg_offset for row in lake.read("landed").collect()] == [2]


def test_published_offsets_are_contiguous(spark, lake):
    topic = FolderTopic(spark, lake.path("topic"), "raw")
    messages_df = encode(
        table(
            spark, [payment("t", account_id=f"ACC{n % 11}") for n in range(60)]
        ).repartition(4)
    )
    for idempotency_key in (
        None,
        IdempotencyKey("stream", 0),
        IdempotencyKey("stream", 0),
        IdempotencyKey("stream", 1),
    ):
        topic.publish(messages_df, idempotency_key)
    partitions = (
        topic.read()
        .groupBy("msg_partition")
        .agg(F.sort_array(F.collect_list("msg_offset")))
        .collect()
    )
    assert all(offsets == list(range(len(offsets))) for _, offsets in partitions)
    assert topic.read().count() == 180


def test_tail_skips_backlog_only_on_first_start(spark, lake):
    topic_dir = Path(lake.path("topic"))
    for offset in (5, 900, 901):
        append_stream_file(
            topic_dir, "raw_messages", [message(offset, payment(f"t{offset}"))]
        )
        run(
            monitor.build_bronze_sink(
                FolderTopic(spark, str(topic_dir), "raw").tail(lake.path("start")), lake
            ),
            lake,
        )
    assert collect_transaction_ids(lake.read(BRONZE)) == {"t900", "t901"}


def test_sink_failure_stops_live_job(spark, lake, live_log):
    sinks = monitor.build_bronze_sink(live_log, lake) | build_foreach_batch_sink(
        live_log, "faulty", lambda *_: 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        run(sinks, lake, LIVE_TRIGGER_INTERVAL)
    assert spark.streams.active == []


def test_sigint_stops_all_sinks(spark, lake, live_log):
    def schedule_sigint(*_):
        threading.Timer(0.2, os.kill, [os.getpid(), signal.SIGINT]).start()

    sinks = monitor.monitor_sinks(live_log, lake) | build_foreach_batch_sink(
        live_log, "operator", schedule_sigint
    )
    with pytest.raises(KeyboardInterrupt):
        run(sinks, lake, LIVE_TRIGGER_INTERVAL)
    assert spark.streams.active == []


def test_dead_letters_preserve_raw_bytes_and_valid_messages_reach_bronze(lake):
    # Synthetic payload that is not valid UTF-8.
    corrupt_payload = b"\x00\xff\x07"
    append_and_drain(
        monitor.schema_gate, lake, [message(0, corrupt_payload)], "raw_messages"
    )
    append_and_drain(
        monitor.schema_gate, lake, [message(1, payment("a"))], "raw_messages"
    )
    assert column(lake.read(monitor.DEAD_LETTERS), "msg_value", by="msg_offset") == {
        0: corrupt_payload
    }
    assert collect_transaction_ids(lake.read(BRONZE)) == {"a"}


def test_dead_letter_replay_writes_each_payment_once_despite_failure(lake, monkeypatch):
    # Synthetic payloads that simulate producer formatting errors.
    cases = {
        f" [{as_json(payment('wrapped', amount=0.5))}]": ("replayed", 0.5),
        as_json(payment("cased"), "amount", AMOUNT=7, Amount=8): ("replayed", 7.0),
        as_json(payment("quoted", amount="1.25e1")): ("replayed", 12.5),
        as_json(payment("quoted", amount="9")): ("duplicate", 9.0),
        as_json(payment("sound"), "status"): ("duplicate", 100.0),
        as_json(payment("padded", amount=" 5")): ("unrepaired", None),
        as_json(payment("null is present", amount=None), AMOUNT=7): (
            "unrepaired",
            None,
        ),
        f"[{as_json(payment('two'))},{{}}]": ("unrepaired", None),
    }
    append_and_drain(
        monitor.schema_gate,
        lake,
        list(map(message, range(9), [*cases, payment("sound")])),
        "raw_messages",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(monitor, "append_landed", lambda *_: 1 / 0)
        replay_dead_letters(lake)
    for _ in range(2):
        outcomes_df = (
            replay_dead_letters(lake).orderBy("msg_offset").select("outcome", "amount")
        )
        assert list(map(tuple, outcomes_df.collect())) == list(cases.values())
        assert collect_transaction_ids(lake.read(BRONZE)) == {
            "sound",
            "wrapped",
            "cased",
            "quoted",
        }
        assert collect_transaction_ids(lake.read(ALERTS)) == {"wrapped"}


def make_topic_message(offset: int, row: dict, partition: int) -> dict:
    return message(offset, row, partition=partition) | {
        "broker_time": row["ingested_at"]
    }


@pytest.mark.parametrize("store", [{}, ROCKSDB_STATE_CONF], ids=["heap", "rocksdb"])
def test_no_data_loss_when_partitions_are_read_sequentially(
    spark, lake, setting, monkeypatch, store
):
    for key, value in store.items():
        setting(key, value)
    monkeypatch.setattr("txwatch.streaming.replay.ROWS_PER_TASK", 5)
    for partition in range(8):
        rows = [
            payment(f"{partition}-{day}", day * DAY, delay=HOUR if day == 9 else 1)
            for day in range(10)
        ]
        append_stream_file(
            Path(lake.path("topic")),
            "raw_messages",
            [make_topic_message(n, row, partition) for n, row in enumerate(rows)],
        )
    source = TransactionFeed(
        FolderTopic(
            spark, lake.path("topic"), "raw", {"maxFilesPerTrigger": "1"}
        ).stream(),
        lake,
        "job",
    )
    source.run(windows.dedup_sinks(source.transactions, lake), finish=True)
    assert len(collect_transaction_ids(lake.read(windows.DISTINCT_PAYMENTS))) == 72
    assert collect_transaction_ids(lake.read(windows.UNTIMELY_PAYMENTS)) == {
        f"{partition}-9" for partition in range(8)
    }


def test_idle_partition_rows_are_accepted_within_drift_and_quarantined_beyond_it(
    spark, lake
):
    def append_and_run(messages: list[dict], finish: bool) -> None:
        append_stream_file(Path(lake.path("topic")), "raw_messages", messages)
        source = TransactionFeed(
            FolderTopic(spark, lake.path("topic"), "raw").stream(),
            lake,
            "job",
            drift=timedelta(hours=2),
        )
        source.run(windows.dedup_sinks(source.transactions, lake), finish=finish)

    append_and_run(
        [
            make_topic_message(0, payment("a"), 0),
            *(make_topic_message(n, payment(f"b{n}", n * HOUR), 1) for n in (3, 4, 5)),
        ],
        False,
    )
    append_and_run(
        [
            make_topic_message(1, payment("passed", HOUR), 0),
            make_topic_message(2, payment("awaited", 3.5 * HOUR), 0),
        ],
        True,
    )
    assert collect_transaction_ids(lake.read(windows.DISTINCT_PAYMENTS)) == {
        "a",
        "b3",
        "b4",
        "b5",
        "awaited",
    }
    assert collect_transaction_ids(lake.read(f"{OUT_OF_ORDER_PAYMENTS}/job")) == {
        "passed"
    }


def test_out_of_order_input_raises_instead_of_silently_dropping_rows(lake):
    append_and_drain(windows.hourly_fraud_sink, lake, [payment("ahead", DAY)])
    with pytest.raises(RowsDroppedError):
        append_and_drain(windows.hourly_fraud_sink, lake, [payment("behind")])


def test_deduplicates_across_restart_and_evicts_expired_state(lake):
    future_dated = payment("ahead", 365 * DAY, delay=-365 * DAY)
    append_and_drain(
        windows.dedup_sinks,
        lake,
        [future_dated, payment("a"), payment("b", 10 * MINUTE, delay=0)],
    )
    delayed_rows = [
        payment("a", delay=10 * MINUTE),
        payment("slow", delay=10 * MINUTE),
        payment("a", delay=HOUR),
    ]
    append_and_drain(windows.dedup_sinks, lake, [*delayed_rows, payment("recent", DAY)])
    assert collect_transaction_ids(lake.read(windows.DISTINCT_PAYMENTS)) == {
        "a",
        "b",
        "slow",
    }
    assert collect_transaction_ids(lake.read(windows.UNTIMELY_PAYMENTS)) == {
        "ahead",
        "a",
    }
    assert count_state_rows(lake, windows.DISTINCT_PAYMENTS) == 1


def test_hourly_window_survives_restart_and_is_evicted_once_closed(lake):
    append_and_drain(
        windows.hourly_fraud_sink,
        lake,
        [payment("a"), payment("next hour", HOUR + 9 * MINUTE)],
    )
    append_and_drain(
        windows.hourly_fraud_sink,
        lake,
        [payment("slow", HOUR - 1, delay=10 * MINUTE), payment("b", 2 * HOUR - 1)],
    )
    assert column(lake.read(windows.HOURLY_FRAUD), "txn_count", by="hour_start") == {
        moment(0): 2
    }
    assert count_state_rows(lake, windows.HOURLY_FRAUD) == 1


def test_out_of_order_alert_merges_two_cases(lake):
    def make_alert(minute: float, delay: float = 0) -> dict:
        return payment("t", minute * MINUTE, delay, amount=0.5)

    append_and_drain(windows.alert_case_sink, lake, [make_alert(0), make_alert(35)])
    append_and_drain(
        windows.alert_case_sink,
        lake,
        [make_alert(30, delay=9 * MINUTE), make_alert(65.001), END_MARKER],
    )
    case_ends = column(lake.read(windows.ALERT_CASES), "case_end", by="alert_count")
    assert case_ends == {3: moment(35 * MINUTE), 1: moment(65.001 * MINUTE)}


def test_ledger_join_matches_all_rows_of_skewed_key_across_multiple_tasks(spark, lake):
    payments_df = table(
        spark,
        [
            *[payment("flood")] * 2_000,
            payment("unbooked"),
            payment("midnight", 11.5 * HOUR),
        ],
    )
    bookings = [
        ("flood", -HOUR),
        ("flood", HOUR),
        ("flood", HOUR + 1),
        ("midnight", 12.5 * HOUR),
    ]
    entries = [
        {"entry_id": n, "transaction_id": txn_id, "booked_at": moment(seconds)}
        for n, (txn_id, seconds) in enumerate(bookings)
    ]
    replay = Replay(payments_df.repartition(8))
    ledger_df = replay.stream(table(spark, entries, "ledger_entries"), "booked_at")
    replay.run(
        windows.build_ledger_match_sink(replay.transactions, ledger_df, lake), lake
    )

    matches_df = lake.read(windows.LEDGER_MATCHES)
    assert column(matches_df.groupBy("entry_id").count(), "count", by="entry_id") == {
        0: 2_000,
        1: 2_000,
        3: 1,
        None: 1,
    }
    assert (
        matches_df.where("entry_id = 0")
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 2
    )


def test_history_uses_event_time_order_and_recovers_from_failure(lake, monkeypatch):
    append_and_drain(
        history.history_rule_sink,
        lake,
        [payment("old", -400 * DAY), payment("second", MINUTE, **ABUJA)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AccountHistoryStore, "remember", lambda *_: 1 / 0)
        append_and_drain(
            history.history_rule_sink,
            lake,
            [payment("first", delay=9 * MINUTE), payment("third", DAY)],
        )
    append_and_drain(history.history_rule_sink, lake, [END_MARKER])

    findings_df = lake.read(history.RULE_FINDINGS)
    assert column(findings_df, "previous_id") == {
        "old": None,
        "first": "old",
        "second": "first",
        "third": "second",
    }
    assert column(findings_df, "velocity_count") == {
        "old": 1,
        "first": 1,
        "second": 2,
        "third": 1,
    }
    assert column(findings_df, "history_count") == {
        "old": 0,
        "first": 0,
        "second": 1,
        "third": 2,
    }


def test_full_batch_is_materialized_once_and_dedup_keeps_first_record(
    lake, whole_rows_stored
):
    duplicates = [
        payment("tied", customer_name="B"),
        payment("tied", customer_name="A", **ABUJA),
        payment("tied", delay=2),
    ]
    first_batch = [
        *duplicates,
        payment("single", MINUTE),
        payment("waiting", HOUR, **ABUJA),
    ]
    second_batch = [payment("waiting", HOUR, delay=2), END_MARKER]
    for batch in (first_batch, second_batch):
        append_and_drain(history.history_rule_sink, lake, batch)
    findings_df = lake.read(history.RULE_FINDINGS)
    assert column(findings_df, "geo_impossible") == {
        "tied": False,
        "single": True,
        "waiting": True,
    }
    assert whole_rows_stored == [len(first_batch), len(second_batch)]


@pytest.mark.parametrize(
    ("rules", "kept"), [([HighVelocity()], {"now"}), (ALL_RULES, {"now", "this month"})]
)
def test_history_store_evicts_payments_outside_rule_lookback(spark, lake, rules, kept):
    history_store = AccountHistoryStore(lake, "job", rule_measures(rules))
    start_micros = MIN_TIMESTAMP_MICROS
    for batch_id, row in enumerate(
        [payment("old"), payment("this month", 70 * DAY), payment("now", 99 * DAY)]
    ):
        end_micros = micros_since_epoch(row["ingested_at"])
        history_store.remember(
            with_event_time(table(spark, [row])),
            start_micros,
            end_micros,
            IdempotencyKey("job", batch_id),
        )
        start_micros = end_micros
    assert collect_transaction_ids(history_store.payments.read()) == kept


def test_history_lookup_loads_individual_payments_only_at_lookback_boundaries(
    spark, lake
):
    history_df = with_event_time(
        table(
            spark,
            [
                payment(f"t{n}", -n * HOUR, amount=float(n % 17))
                for n in range(1, 2_400)
            ],
        )
    )
    batch_df = materialize(with_event_time(table(spark, [payment("now")])))
    now_micros = micros_since_epoch(moment(0))
    history_store = AccountHistoryStore(lake, "job", rule_measures(ALL_RULES))
    history_store.remember(
        history_df, MIN_TIMESTAMP_MICROS, now_micros, IdempotencyKey("job", 0)
    )
    loaded_history = history_store.recall(batch_df, now_micros, now_micros, now_micros)
    assert loaded_history.payments.count() == 24 + 12
    expected_df = apply_history_rules(history_df.union(batch_df)).where(
        "transaction_id = 'now'"
    )
    assert_same_rows(
        collect_rows(apply_history_rules(batch_df, history=loaded_history)),
        collect_rows(expected_df),
    )


def test_warm_start_orders_stored_payments_without_double_counting(spark, lake):
    stored_df = table(
        spark,
        [
            payment("old", -DAY, delay=9 * DAY),
            payment("both", 2),
            payment("ahead", 1, delay=-1),
        ],
    )
    streamed_rows = [payment("before"), payment("both", 2), payment("after", 3)]
    messages_df = table(
        spark,
        [make_topic_message(n, row, 0) for n, row in enumerate(streamed_rows)],
        "raw_messages",
    )
    for rows in (streamed_rows, [END_MARKER]):
        append_and_drain(
            lambda stream_df, _: history.build_rule_stream(lake)
            .starting_from(stored_df, messages_df)
            .sink(stream_df),
            lake,
            rows,
        )
    measure_columns = ("previous_id", "velocity_count", "history_count")
    findings_df = lake.read(history.RULE_FINDINGS).select(
        "transaction_id", *measure_columns
    )
    assert sorted(map(tuple, findings_df.collect())) == [
        ("after", "both", 3, 3),
        ("before", "old", 1, 1),
    ]
    assert collect_transaction_ids(lake.read(history.UNEVALUATED_PAYMENTS)) == {"both"}


def test_erasure_purges_account_from_all_files_and_resets_its_history(
    spark, lake, tmp_path
):
    def append_and_run(rows: list[dict]) -> None:
        append_stream_file(tmp_path / "inbox", "transactions", rows)
        stream_df = stream_parquet(
            spark, str(tmp_path / "inbox"), INPUT_SCHEMAS["transactions"]
        )
        run(history.history_rule_sink(stream_df, lake), lake)

    def make_payments(prefix: str, seconds: float, delay: float = 1) -> list[dict]:
        return [
            payment(f"{prefix} {account}", seconds, delay, account_id=account)
            for account in ("ACC1", "ACC2")
        ]

    append_and_run(
        make_payments("summed", -2 * DAY)
        + make_payments("late", -DAY, HOUR)
        + make_payments("kept", -HOUR)
        + make_payments("pending", 0)
    )
    erase_in_place(table(spark, [{"account_id": " acc1"}], "erasure_requests"), lake)
    assert not any(
        b"ACC1" in file.read_bytes()
        for file in Path(lake.root).rglob("*")
        if file.is_file()
    )
    append_and_run([*make_payments("new", DAY), END_MARKER])
    counts = column(lake.read(history.RULE_FINDINGS), "history_count")
    assert counts == {
        "summed ACC2": 0,
        "kept ACC2": 1,
        "pending ACC2": 2,
        "new ACC2": 3,
        "new ACC1": 0,
    }


def test_small_upsert_does_not_rewrite_base_table(spark, lake):
    snapshot_df = table(
        spark,
        [{"account_id": f"ACC{n}", "segment": "RETAIL"} for n in range(100)],
        "accounts",
    )
    change = {
        "change_id": 1,
        "account_id": "ACC7",
        "op": "u",
        "row_after": {"segment": "PREMIUM"},
    }
    append_and_drain(
        lambda changes_df, _: accounts.build_account_upsert_sink(
            changes_df, snapshot_df, lake
        ),
        lake,
        [change],
        "account_changes",
    )
    assert lake.read(accounts.LIVE_ACCOUNTS).where("segment = 'RETAIL'").count() == 100
    assert lake.read(accounts.ACCOUNT_UPDATES).count() == 1
    segment_counts_df = accounts.read_live_accounts(lake).groupBy("segment").count()
    assert column(segment_counts_df, "count", by="segment") == {
        "RETAIL": 99,
        "PREMIUM": 1,
    }


def test_stale_cdc_event_does_not_override_newer_update_or_delete(spark, lake):
    def make_change(change_id: int, account_id: str, op: str) -> dict:
        return {
            "change_id": change_id,
            "account_id": account_id,
            "op": op,
            "row_after": {"segment": f"v{change_id}"},
        }

    def build_sinks(changes_df, lake):
        return accounts.build_account_upsert_sink(
            changes_df, table(spark, [{"account_id": "kept"}], "accounts"), lake
        )

    newer = [make_change(5, "gone", "d"), make_change(6, "new", "u")]
    older = [make_change(1, "gone", "c"), make_change(2, "new", "c")]
    for batch in (newer, older, older):
        append_and_drain(build_sinks, lake, batch, "account_changes")
    stored_rows = (
        lake.read(accounts.LIVE_ACCOUNTS)
        .select("account_id", "segment", "is_deleted")
        .collect()
    )
    assert sorted(map(tuple, stored_rows)) == [
        ("gone", None, True),
        ("kept", None, False),
        ("new", "v6", False),
    ]


def test_replay_emits_rows_in_arrival_order(spark, lake, setting):
    setting(NUM_BATCHES_CONF_KEY, 4)
    replay = Replay(table(spark, [payment(f"t{n}", n * 7 % 40) for n in range(40)]))
    batches = []
    sink = build_foreach_batch_sink(
        replay.transactions,
        "probe",
        lambda batch_df, _: batches.append(column(batch_df, "ingested_at")),
    )
    replay.run(sink, lake)
    assert [len(batch) for batch in batches] == [10, 10, 10, 11]
    assert [time for batch in batches for time in sorted(batch.values())] == [
        *map(moment, range(1, 41)),
        END_OF_INPUT,
    ]
    with pytest.raises(FileExistsError):
        replay.run(sink, lake)
