"""CLI commands for streaming jobs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.cli.options import (
    DESTINATION_OPTIONS,
    INPUT_OPTIONS,
    LAKE,
    LIMIT_OPTIONS,
    MODEL_OPTIONS,
    PAYMENT_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    Options,
    Settings,
)
from txwatch.ml.features import category_lookup_from
from txwatch.sources.lake import Lake
from txwatch.sources.topics import ALERT_TOPIC, ENRICHED_TOPIC
from txwatch.streaming import accounts, history, windows
from txwatch.streaming.feed import PARTITION_DRIFT, TransactionFeed
from txwatch.streaming.lateness import filter_end_sentinels
from txwatch.streaming.monitor import (
    TAIL_START,
    build_alert_sink,
    build_enrichment_sink,
    monitor_sinks,
    schema_gate,
)
from txwatch.streaming.replay import Replay
from txwatch.streaming.sinks import LIVE_TRIGGER_INTERVAL, Job, Sinks, run

TRIGGER_OPTIONS: Options = {
    "--every": {
        "type": float,
        "default": LIVE_TRIGGER_INTERVAL.total_seconds(),
        "help": "seconds between micro-batches",
    },
    "--drain": {
        "action": "store_true",
        "help": "process what is available and then stop",
    },
}
START_OFFSET_OPTIONS: Options = {
    "--start": {
        "choices": ("latest", "earliest"),
        "default": "latest",
        "help": "where a first run joins the topic",
    }
}
ORDERING_OPTIONS: Options = {
    "--drift": {
        "type": float,
        "default": PARTITION_DRIFT.total_seconds(),
        "help": "seconds by which a partition with nothing to read may trail the foremost and still be waited for",
    },
    "--finish": {
        "action": "store_true",
        "help": "the topic has ended: write all that is held, and stop for good",
    },
}
STREAM_OPTIONS: Options = (
    {"--source": {"required": True, "help": "kafka://HOST:PORT, or a folder"}}
    | TOPIC_OPTIONS
    | START_OFFSET_OPTIONS
    | TRIGGER_OPTIONS
)
OPTIONAL_SOURCE_OPTIONS: Options = {
    "--source": {
        "help": "kafka://HOST:PORT, or a folder; without it, replay stored payments"
    }
}
STREAM_OR_REPLAY_OPTIONS: Options = (
    STREAM_OPTIONS | ORDERING_OPTIONS | PAYMENT_OPTIONS | OPTIONAL_SOURCE_OPTIONS
)
WARM_START_OPTIONS: Options = {
    "--warm": {
        "action": "store_true",
        "help": "start from the stored payments as history",
    }
}
MONITOR_OPTIONS: Options = {
    "--preview-rows": {"type": int, "default": 10, "help": "0 prints none"},
    "--flat-bronze": {
        "action": "store_true",
        "help": "land the fields alone, without date folders or arrival times",
    },
}

command = CommandRegistry()


@command(STREAM_OPTIONS | LAKE | LIMIT_OPTIONS | MONITOR_OPTIONS)
def monitor(settings: Settings) -> None:
    """Score payment messages, and keep the bronze table and the alert table up to date."""
    preview_rows = settings.given.preview_rows
    partition_by_date = not settings.given.flat_bronze
    _run_sinks(
        settings,
        monitor_sinks(
            _read_message_stream(settings),
            settings.lake,
            settings.limits,
            preview_rows,
            partition_by_date,
        ),
    )


@command(STREAM_OPTIONS | DESTINATION_OPTIONS | LAKE | LIMIT_OPTIONS)
def publish_alerts(settings: Settings) -> None:
    """Publish each suspicious payment to the alert topic."""
    topic = settings.topic(settings.given.destination, ALERT_TOPIC)
    _run_sinks(
        settings,
        build_alert_sink(_read_message_stream(settings), topic, settings.limits),
    )


@command(STREAM_OPTIONS | DESTINATION_OPTIONS | INPUT_OPTIONS | LAKE)
def publish_enriched(settings: Settings) -> None:
    """Publish each payment enriched with its nearest place and merchant reference data."""
    places_df, merchants_df = map(settings.inputs.read, ("places", "merchants"))
    topic = settings.topic(settings.given.destination, ENRICHED_TOPIC)
    _run_sinks(
        settings,
        build_enrichment_sink(
            _read_message_stream(settings), places_df, merchants_df, topic
        ),
    )


@command(STREAM_OPTIONS | LAKE | LIMIT_OPTIONS)
def enforce_schema(settings: Settings) -> None:
    """Monitor messages that pass schema validation and store the rest as dead letters."""
    _run_sinks(
        settings,
        schema_gate(_read_message_stream(settings), settings.lake, settings.limits),
    )


@command(STREAM_OR_REPLAY_OPTIONS | LAKE)
def live_dedup(settings: Settings) -> None:
    """Deduplicate and write payments that arrive on time."""
    _run_on_payments(settings, windows.dedup_sinks)


@command(STREAM_OR_REPLAY_OPTIONS | LAKE | LIMIT_OPTIONS)
def live_hourly(settings: Settings) -> None:
    """Write fraud counts as each hourly window closes."""
    _run_on_payments(
        settings, partial(windows.hourly_fraud_sink, limits=settings.limits)
    )


@command(STREAM_OR_REPLAY_OPTIONS | LAKE | LIMIT_OPTIONS)
def live_cases(settings: Settings) -> None:
    """Group each account's alerts into cases."""
    _run_on_payments(settings, partial(windows.alert_case_sink, limits=settings.limits))


@command(STREAM_OR_REPLAY_OPTIONS | LAKE | WARM_START_OPTIONS)
def live_rules(settings: Settings) -> None:
    """Evaluate the velocity, travel and amount rules for each payment against its account history."""
    stream = history.build_rule_stream(settings.lake)
    if settings.given.warm and settings.given.source:
        stream.starting_from(
            settings.transactions, settings.topic(settings.given.source).read()
        )
    _run_on_payments(settings, lambda transactions_df, _: stream.sink(transactions_df))


@command(STREAM_OR_REPLAY_OPTIONS | LAKE | MODEL_OPTIONS)
def live_decisions(settings: Settings) -> None:
    """Write a model decision for each payment, using category risks computed from stored payments and fraud labels."""
    category_lookup = category_lookup_from(
        settings.transactions, settings.inputs.read("fraud_labels")
    )
    _run_on_payments(
        settings,
        partial(
            history.decision_sinks, categories=category_lookup, model=settings.model
        ),
    )


@command(STREAM_OPTIONS | ORDERING_OPTIONS | INPUT_OPTIONS | LAKE)
def live_ledger_match(settings: Settings) -> None:
    """Match payments with ledger entries streamed from the input directory."""

    def build_sinks(payments_df: DataFrame, lake: Lake) -> Sinks:
        sentinels_df = filter_end_sentinels(payments_df).select(
            "transaction_id", F.col("ingested_at").alias("booked_at")
        )
        ledger_df = settings.inputs.stream("ledger_entries").unionByName(
            sentinels_df, allowMissingColumns=True
        )
        return windows.build_ledger_match_sink(payments_df, ledger_df, lake)

    _run_on_payments(settings, build_sinks)


@command(INPUT_OPTIONS | LAKE | TRIGGER_OPTIONS)
def live_accounts(settings: Settings) -> None:
    """Apply CDC events streamed from the input directory to the account table."""
    changes_df = settings.inputs.stream("account_changes")
    snapshot_df = settings.inputs.read("accounts")
    _run_sinks(
        settings,
        accounts.build_account_upsert_sink(changes_df, snapshot_df, settings.lake),
    )


def _read_message_stream(settings: Settings) -> DataFrame:
    topic = settings.topic(settings.given.source)
    if settings.given.start == "earliest":
        return topic.stream()
    return topic.tail(settings.lake.path(f"{TAIL_START}/{settings.given.command}"))


def _run_sinks(settings: Settings, sinks: Sinks) -> None:
    run(sinks, settings.lake, _get_trigger_interval(settings))


def _get_trigger_interval(settings: Settings) -> timedelta | None:
    return None if settings.given.drain else timedelta(seconds=settings.given.every)


def _run_on_payments(settings: Settings, job: Job) -> None:
    if settings.given.source:
        feed = TransactionFeed(
            _read_message_stream(settings),
            settings.lake,
            settings.given.command,
            timedelta(seconds=settings.given.drift),
        )
        feed.run(
            job(feed.transactions, settings.lake),
            _get_trigger_interval(settings),
            settings.given.finish,
        )
        if not settings.given.finish:
            print(
                "The newest payments are held for those that may still precede them; --finish writes them too."
            )
    else:
        replay = Replay(settings.transactions)
        replay.run(job(replay.transactions, settings.lake), settings.lake)
