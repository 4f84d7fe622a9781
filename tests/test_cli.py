import hashlib
import shlex
from pathlib import Path

import pytest

from tests.compare import column
from tests.records import DAY, as_json, message, moment, payment, write_inputs
from txwatch.cli import main
from txwatch.jobs import bronze, gold, layers, models, privacy, quality, silver
from txwatch.sources.lake import ALERTS, BRONZE, SILVER, Lake
from txwatch.streaming import accounts, history, windows

PAYMENTS = [
    payment("small", amount=0.5),
    payment("plain", DAY),
    payment("large", 2 * DAY, amount=9_000.0),
]

STREAM_ARGS = "--source {inputs}/raw_messages.parquet --start earliest --drain"

# (command line, output table, expected row count)
COMMANDS = [
    ("run-layers --inputs {inputs}", layers.MESSAGE_ALERTS, 1),
    ("combine-feeds --inputs {inputs}", bronze.CHANNEL_PAYMENTS, 1),
    ("file-bronze --by event-date --inputs {inputs}", BRONZE, 3),
    ("merge-messages --inputs {inputs}", silver.PAYMENTS, 3),
    ("upsert-statuses --inputs {inputs}", silver.STATUSES, 3),
    ("build-accounts --inputs {inputs}", silver.ACCOUNTS, 1),
    ("build-gold --inputs {inputs}", gold.RISK_SCORES, 3),
    ("refresh-daily --inputs {inputs}", gold.DAILY_COUNTS, 3),
    ("build-star --inputs {inputs}", f"{gold.STAR_SCHEMA_PATH}/dim_risk", 4),
    ("dispatch-report --inputs {inputs}", gold.DISPATCHED_REPORTS, 3),
    ("quarantine --inputs {inputs}", quality.ACCEPTED, 3),
    ("gate-loads --inputs {inputs}", quality.PASSED_LOADS, 3),
    ("erase --inputs {inputs}", f"{privacy.ERASED}/transactions", 3),
    ("decide --inputs {inputs}", models.DECISIONS, 3),
    (f"publish-alerts {STREAM_ARGS} --destination {{lake}}/out", "out", 1),
    (
        f"publish-enriched {STREAM_ARGS} --inputs {{inputs}} --destination {{lake}}/out",
        "out",
        3,
    ),
    (f"enforce-schema {STREAM_ARGS}", BRONZE, 3),
    (f"live-dedup {STREAM_ARGS} --finish", windows.DISTINCT_PAYMENTS, 3),
    (f"live-cases {STREAM_ARGS}", windows.ALERT_CASES, 1),
    (
        f"live-rules {STREAM_ARGS} --finish --warm --inputs {{inputs}} --arrived-to 2025-01-10",
        history.RULE_FINDINGS,
        2,
    ),
    (
        f"live-decisions {STREAM_ARGS} --finish --inputs {{inputs}}",
        history.DECISIONS,
        3,
    ),
    (
        f"live-ledger-match {STREAM_ARGS} --finish --inputs {{inputs}}",
        windows.LEDGER_MATCHES,
        3,
    ),
    ("live-hourly --inputs {inputs}", windows.HOURLY_FRAUD, 3),
    ("live-accounts --drain --inputs {inputs}", accounts.LIVE_ACCOUNTS, 1),
]


@pytest.fixture
def txwatch(spark, tmp_path, lake):
    input_dir = write_inputs(
        tmp_path / "inputs",
        transactions=PAYMENTS,
        raw_messages=[
            message(offset, row, offset * DAY + 1)
            for offset, row in enumerate(PAYMENTS)
        ],
        channel_feeds=[{"feed": "ATM", "payload": as_json(PAYMENTS[0])}],
        ledger_entries=[
            {"entry_id": 1, "transaction_id": "small", "booked_at": moment(0)}
        ],
        accounts=[{"account_id": "ACC1"}],
    )
    return lambda command: main(
        shlex.split(command.format(inputs=input_dir, lake=lake.root)), spark
    )


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    COMMANDS,
    ids=[line.split()[0] for line, _, _ in COMMANDS],
)
def test_command_writes_output_table(txwatch, lake, line, table, rows):
    assert txwatch(f"{line} --lake {{lake}}") == 0
    assert lake.read(table).count() == rows


def test_published_payments_flow_through_monitor_into_batch_jobs(spark, txwatch, lake):
    txwatch("publish --inputs {inputs} --destination {lake}/topic")
    txwatch("monitor --source {lake}/topic --start earliest --drain --lake {lake}")
    assert column(lake.read(ALERTS), "risk_level") == {"small": "HIGH"}

    txwatch("build-silver --bronze {lake} --inputs {inputs} --lake {lake}")
    assert lake.read(SILVER).dropna(subset="ingested_at").count() == 3

    txwatch(
        "backfill-alerts --bronze {lake} --lake {lake}/rebuilt --type-limit PURCHASE=5000 --card-testing-below 0"
    )
    assert column(Lake(spark, lake.path("rebuilt")).read(ALERTS), "risk_level") == {
        "large": "MEDIUM"
    }


def test_check_quality_records_failures_and_exits_nonzero(txwatch, lake, capsys):
    assert txwatch("check-quality --inputs {inputs} --lake {lake}") == 1
    assert "row_count (2.0)" in capsys.readouterr().err
    assert lake.read(quality.CHECK_RESULTS).count() == 9


def test_maintenance_commands_list_only_obsolete_files(
    txwatch, lake, capsys, later_run
):
    txwatch("file-bronze --inputs {inputs} --lake {lake}")
    txwatch(f"enforce-schema {STREAM_ARGS} --lake {{lake}}")
    later_run()
    txwatch("expire --as-of 2025-01-12 --days 1 --lake {lake}")
    assert {Path(line).parent.name for line in capsys.readouterr().out.split()} == {
        "day=10"
    }
    txwatch("compact --lake {lake}")
    txwatch("leftovers --lake {lake}")
    assert (len(capsys.readouterr().out.split()), len(lake.table(BRONZE).files())) == (
        6,
        2,
    )
    for command in (
        "replay-dead-letters",
        "alert-latency",
        "run-daily --date 2025-01-12 --inputs {inputs}",
    ):
        assert txwatch(f"{command} --lake {{lake}}") == 0
    assert lake.read(SILVER).count() == 1


def test_erase_in_place_fails_until_reported_files_are_deleted(
    txwatch, lake, capsys, later_run, tmp_path
):
    requests_dir = write_inputs(
        tmp_path / "requests", erasure_requests=[{"account_id": "ACC1"}]
    )
    txwatch("file-bronze --inputs {inputs} --lake {lake}")
    later_run()
    assert txwatch(f"erase-in-place --inputs {requests_dir} --lake {{lake}}") == 1
    for file_uri in capsys.readouterr().out.split():
        Path(file_uri.removeprefix("file:")).unlink()
    assert txwatch(f"erase-in-place --inputs {requests_dir} --lake {{lake}}") == 0
    assert not list(Path(lake.root).rglob("*.parquet"))


def test_mask_reads_salt_from_file(txwatch, lake, tmp_path):
    # Dummy secret for this test.
    (tmp_path / "salt").write_text("pepper\n")
    txwatch(f"mask --inputs {{inputs}} --lake {{lake}} --salt-file {tmp_path}/salt")
    masked_ids = column(lake.read(privacy.MASKED_EXTRACT), "account_id")
    assert set(masked_ids.values()) == {hashlib.sha256(b"pepper:ACC1").hexdigest()}


def test_decide_and_score_use_retrained_champion_model(txwatch, lake):
    txwatch("retrain --cutoff 2025-01-11 --inputs {inputs} --lake {lake}")
    txwatch("decide --alias champion --inputs {inputs} --lake {lake}")
    assert set(column(lake.read(models.DECISIONS), "fraud_score").values()) == {0.5}
    txwatch("score --inputs {inputs} --lake {lake}")
    assert set(column(lake.read(models.SCORES), "fraud_score").values()) == {0.5}


def test_register_model_preserves_external_model_bytes(txwatch, lake, tmp_path):
    # Dummy bytes, not a valid ONNX graph.
    (tmp_path / "model.onnx").write_bytes(b"\x08\xff")
    txwatch(f"register-model {tmp_path}/model.onnx --alias champion --lake {{lake}}")
    assert models.get_model_registry(lake).load_alias().graph == b"\x08\xff"


def test_query_prints_or_writes_results(txwatch, lake, capsys):
    txwatch("query channel_freshness --inputs {inputs}")
    assert "POS" in capsys.readouterr().out
    txwatch("query dq_fraud_rate --inputs {inputs} --output {lake}/rates")
    assert lake.read("rates").count() == 3
