"""Repair dead-letter messages and replay them through the monitor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.jobs.bronze import bronze_table
from txwatch.operators.dedup import deduplicate_messages, find_new_rows
from txwatch.operators.messages import decode_lenient
from txwatch.schemas import TRANSACTION_FIELDS, MESSAGE_POSITION_COLUMNS
from txwatch.sources.lake import Lake, IdempotencyKey
from txwatch.streaming.monitor import DEAD_LETTERS, land
from txwatch.workspace import materialize, short_lived

OUTCOMES = "quarantine/dead_letter_outcomes"
REPLAYED = "replayed"
DUPLICATE = "duplicate"
UNREPAIRED = "unrepaired"

# Columns that must be non-null for a repaired message to be replayed.
_REQUIRED_COLUMNS = ("transaction_id", "account_id", "amount", "timestamp")
_REPLAY = "dead letter replay"


@short_lived()
def replay_dead_letters(lake: Lake, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Replay repairable dead letters whose payments are not in bronze, and return all outcomes recorded so far.

    Outcomes are recorded first and then applied idempotently to each table, so the next run completes
    an interrupted replay without writing duplicates. The original dead letters are retained.
    """
    outcomes = lake.table(OUTCOMES, "replay")
    dead_letters = lake.read(DEAD_LETTERS)
    if outcomes.exists():
        _carry_out(lake, limits)
        dead_letters = dead_letters.join(
            outcomes.read(), list(MESSAGE_POSITION_COLUMNS), "left_anti"
        )
        if dead_letters.isEmpty():
            return outcomes.read()

    repaired = materialize(
        decode_lenient(
            dead_letters, keep=[*MESSAGE_POSITION_COLUMNS, "broker_time", "reason"]
        )
    )
    deduplicated = deduplicate_messages(repaired.where(_has_required_fields()))
    to_replay = find_new_rows(deduplicated, bronze_table(lake).read()).select(
        *MESSAGE_POSITION_COLUMNS, F.lit(REPLAYED).alias("outcome")
    )
    replay_number = outcomes.last_number(_REPLAY) + 1
    new_outcomes = repaired.join(
        to_replay, list(MESSAGE_POSITION_COLUMNS), "left"
    ).select(
        *MESSAGE_POSITION_COLUMNS,
        "reason",
        F.coalesce(
            "outcome", F.when(_has_required_fields(), DUPLICATE), F.lit(UNREPAIRED)
        ).alias("outcome"),
        *(
            F.when(_has_required_fields(), F.col(name)).alias(name)
            for name in TRANSACTION_FIELDS
        ),
        F.col("broker_time").alias("ingested_at"),
        F.lit(replay_number).alias("replay"),
    )
    outcomes.append(new_outcomes, IdempotencyKey(_REPLAY, replay_number))
    _carry_out(lake, limits)
    return outcomes.read()


def _has_required_fields() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS))


def _carry_out(lake: Lake, limits: RuleLimits) -> None:
    outcomes = lake.table(OUTCOMES)
    replay_number = outcomes.last_number(_REPLAY)
    payments = outcomes.read().where(
        (F.col("replay") == replay_number) & (F.col("outcome") == REPLAYED)
    )
    land(
        payments.select(*TRANSACTION_FIELDS, "ingested_at"),
        lake,
        IdempotencyKey(_REPLAY, replay_number),
        limits,
    )
