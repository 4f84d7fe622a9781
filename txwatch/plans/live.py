"""Stateful streaming queries, run by replaying ingested payments in arrival order."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.ml.features import category_lookup_from
from txwatch.ml.models import load_starter_model
from txwatch.operators.dedup import fields_up_to
from txwatch.operators.history_rules import (
    PAYMENT_KEY,
    AmountAnomaly,
    HighVelocity,
    HistoryRule,
    ImpossibleTravel,
    fired_rules,
)
from txwatch.operators.reports import FRAUD_DIMENSIONS
from txwatch.operators.rules import RULE_INPUTS
from txwatch.schemas import TRANSACTION_FIELDS
from txwatch.session import run_concurrently
from txwatch.sources.inputs import Inputs, stream_parquet
from txwatch.sources.lake import Lake
from txwatch.sources.topics import RAW_TOPIC, FolderTopic
from txwatch.streaming import accounts, history, windows
from txwatch.streaming.feed import TransactionFeed
from txwatch.streaming.replay import Replay
from txwatch.streaming.sinks import Job, run
from txwatch.workspace import create_scratch_dir, short_lived


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the payment stream, dropping late arrivals."""
    payments = _replay_job(
        spark, sf_dir, windows.dedup_sinks, windows.DISTINCT_PAYMENTS
    )
    return payments.select(
        "transaction_id", "event_time", "account_id", "amount", "status"
    )


def stream_hourly_fraud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute streaming hourly fraud counts by country, channel and merchant category."""
    return _replay_job(
        spark,
        sf_dir,
        windows.hourly_fraud_sink,
        windows.HOURLY_FRAUD,
        RULE_INPUTS + FRAUD_DIMENSIONS,
    )


def stream_alert_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each account's alerts, returning one case per session."""
    return _replay_job(
        spark,
        sf_dir,
        windows.alert_case_sink,
        windows.ALERT_CASES,
        ["account_id", *RULE_INPUTS],
    )


@short_lived()
def stream_ledger_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each payment to the ledger entries booked within an hour of it."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    replay = Replay(
        _select_with_timestamps(inputs.read("transactions"), fields_up_to("account_id"))
    )
    ledger = replay.stream(inputs.read("ledger_entries"), "booked_at")
    replay.run(windows.build_ledger_match_sink(replay.transactions, ledger, lake), lake)
    return lake.read(windows.LEDGER_MATCHES)


def stream_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the velocity rule on the stream."""
    return _evaluate_rule_on_stream(spark, sf_dir, HighVelocity())


def stream_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the impossible-travel rule on the stream."""
    return _evaluate_rule_on_stream(spark, sf_dir, ImpossibleTravel())


def stream_amount_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the amount-anomaly rule on the stream."""
    return _evaluate_rule_on_stream(spark, sf_dir, AmountAnomaly())


@short_lived()
def fraud_decision_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the starter model's decision for each streamed payment, with the history rules that fired."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    transactions = inputs.read("transactions")
    build_lookup = partial(
        category_lookup_from, transactions, inputs.read("fraud_labels")
    )
    category_lookup, replay = run_concurrently(
        spark, [build_lookup, partial(Replay, transactions)]
    )
    replay.run(
        history.decision_sinks(
            replay.transactions, lake, category_lookup, load_starter_model()
        ),
        lake,
    )
    return lake.read(history.DECISIONS)


def stream_warm_start(spark: SparkSession, sf_dir: str, batches: int = 4) -> DataFrame:
    """Evaluate the history rules on the topic, bootstrapping state from the ingested payments.

    The topic is read in approximately ``batches`` micro-batches, a few partitions at a time.
    """
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    raw_messages = inputs.read("raw_messages")
    topic = FolderTopic(spark, lake.path("topic"), RAW_TOPIC)
    topic.mirror(raw_messages)
    rate_limited_topic = replace(
        topic,
        options={
            "maxFilesPerTrigger": str(len(topic.read().inputFiles()) // batches or 1)
        },
    )
    feed = TransactionFeed(rate_limited_topic.stream(), lake, "rules")
    stream = history.build_rule_stream(lake).starting_from(
        inputs.read("transactions"), raw_messages
    )
    feed.run(stream.sink(feed.transactions), finish=True)
    metric_cols = ("velocity_count", "previous_id", "history_count", "z_score")
    return lake.read(history.RULE_FINDINGS).select(
        *PAYMENT_KEY, *metric_cols, fired_rules().alias("fraud_flags")
    )


@short_lived()
def cdc_upsert_stream(
    spark: SparkSession, sf_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the account table after upserting out-of-order CDC events, with a restart between deliveries."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    changes = inputs.read("account_changes")
    landing_path = create_scratch_dir(spark, "changes").path
    delivery_bucket = F.pmod(F.xxhash64("change_id"), F.lit(deliveries))
    for bucket in range(deliveries):
        changes.where(delivery_bucket == bucket).write.mode("append").parquet(
            landing_path
        )
        change_stream = stream_parquet(spark, landing_path, changes.schema)
        run(
            accounts.build_account_upsert_sink(
                change_stream, inputs.read("accounts"), lake
            ),
            lake,
        )
    accounts.merge_account_updates(lake)
    return lake.read(accounts.LIVE_ACCOUNTS)


def _evaluate_rule_on_stream(
    spark: SparkSession, sf_dir: str, rule: HistoryRule
) -> DataFrame:
    job = partial(history.history_rule_sink, rules=[rule])
    return _replay_job(
        spark,
        sf_dir,
        job,
        history.RULE_FINDINGS,
        fields_up_to("account_id", *rule.reads),
    )


@short_lived()
def _replay_job(
    spark: SparkSession,
    sf_dir: str,
    job: Job,
    table: str,
    fields: Sequence[str] = TRANSACTION_FIELDS,
) -> DataFrame:
    """Run ``job`` and return its output table. Only ``fields`` and the timestamp columns are replayed."""
    lake = Lake.fresh(spark)
    replay = Replay(
        _select_with_timestamps(Inputs(spark, sf_dir).read("transactions"), fields)
    )
    replay.run(job(replay.transactions, lake), lake)
    return lake.read(table)


def _select_with_timestamps(
    transactions: DataFrame, fields: Sequence[str]
) -> DataFrame:
    return transactions.select(*dict.fromkeys([*fields, "timestamp", "ingested_at"]))
