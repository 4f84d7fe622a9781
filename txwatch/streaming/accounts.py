"""Streaming upserts from the account change feed into the account table (merge-on-read).

Each micro-batch only appends its new account states to a small updates table, which readers merge with the
base table. The base table is rewritten once the updates exceed a fraction of its size, so cost scales with
change volume.
"""

from pyspark.sql import DataFrame

from txwatch.jobs.bronze import compact
from txwatch.operators.changes import (
    change_states,
    latest_states,
    merge_states,
    snapshot_states,
)
from txwatch.sources.lake import Lake, IdempotencyKey
from txwatch.streaming.sinks import Sinks, build_foreach_batch_sink

LIVE_ACCOUNTS = "live/accounts"
ACCOUNT_UPDATES = "live/account_updates"

_MAX_UPDATE_FILES = 256


def build_account_upsert_sink(
    changes: DataFrame, snapshot: DataFrame, lake: Lake, max_update_ratio: float = 0.1
) -> Sinks:
    """Build a sink that upserts each micro-batch of changes into the account table, initialized from ``snapshot``."""
    accounts = lake.table(LIVE_ACCOUNTS)
    updates = lake.table(ACCOUNT_UPDATES)
    if not accounts.exists():
        accounts.replace(latest_states(snapshot_states(snapshot)))

    def upsert_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        updates.append(latest_states(change_states(batch)), idempotency_key)
        if updates.read().count() > max_update_ratio * accounts.read().count():
            merge_account_updates(lake)
        elif len(updates.files()) > _MAX_UPDATE_FILES:
            compact(updates)

    return build_foreach_batch_sink(changes, LIVE_ACCOUNTS, upsert_batch)


def read_live_accounts(lake: Lake) -> DataFrame:
    """Return the state of every account as of the latest micro-batch."""
    accounts = lake.read(LIVE_ACCOUNTS)
    return merge_states(accounts, lake.read(ACCOUNT_UPDATES, accounts.schema))


def merge_account_updates(lake: Lake) -> None:
    """Merge pending updates into the base table. An interruption may leave updates in both tables, which is safe."""
    updates = lake.table(ACCOUNT_UPDATES)
    if files := updates.files():
        lake.save(LIVE_ACCOUNTS, read_live_accounts(lake))
        updates.drop(files)
