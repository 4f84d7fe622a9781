"""Change data capture (CDC) for the account master: current state, version history and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import MAX, MIN, SUM
from txwatch.operators.history_rules import PAYMENT_KEY
from txwatch.operators.lookback import has_account_and_time
from txwatch.operators.running import (
    FrameExtent,
    RunningAggregate,
    with_running_aggregates,
)
from txwatch.schemas import ACCOUNT_ATTRIBUTES
from txwatch.workspace import broadcast_if_small, materialize

# Create, update and snapshot read events all carry the full after-image of the row.
UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"

_MIN_TIME = -(2**63)


def snapshot_states(accounts: DataFrame) -> DataFrame:
    """Convert the account snapshot to state records. Their null ``change_id`` sorts before every change."""
    null_bigint = F.lit(None).cast("bigint")
    return accounts.select(
        "account_id",
        null_bigint.alias("change_id"),
        null_bigint.alias("ts_ms"),
        F.struct(*ACCOUNT_ATTRIBUTES).alias("state"),
    )


def change_states(changes: DataFrame) -> DataFrame:
    """Return the state after each change, null for deletes. Skip unknown ops and upserts without an after-image."""
    is_upsert = F.col("op").isin(*UPSERT_OPS) & F.col("row_after").isNotNull()
    return changes.where(is_upsert | (F.col("op") == DELETE_OP)).select(
        "account_id",
        "change_id",
        "ts_ms",
        F.when(is_upsert, F.col("row_after")).alias("state"),
    )


def union_states(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    return snapshot_states(accounts).unionByName(change_states(changes))


def latest_states(states: DataFrame) -> DataFrame:
    """Return each account's latest state by ``change_id``.

    Deleted accounts are kept as tombstones, so that a late-arriving older change cannot restore them.
    """
    return (
        states.groupBy("account_id")
        .agg(F.max(F.struct("change_id", "state")).alias("latest"))
        .select(
            "account_id",
            "latest.state.*",
            F.col("latest.change_id").alias("last_change_id"),
            F.col("latest.state").isNull().alias("is_deleted"),
        )
    )


def merge_states(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the large ``current`` table. Both hold output from ``latest_states``.

    The merge is idempotent and order-independent. Accounts without updates are not shuffled unless the
    changed keys are too many to broadcast.
    """
    changed_keys = broadcast_if_small(updates.select("account_id").distinct())
    candidates = current.join(changed_keys, "account_id", "left_semi").unionByName(
        updates
    )
    states = candidates.select(
        "account_id",
        F.col("last_change_id").alias("change_id"),
        F.when(~F.col("is_deleted"), F.struct(*ACCOUNT_ATTRIBUTES)).alias("state"),
    )
    return current.join(changed_keys, "account_id", "left_anti").unionByName(
        latest_states(states)
    )


def current_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to the snapshot and return the accounts that are not deleted."""
    return (
        latest_states(union_states(accounts, changes))
        .where(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one numbered version per validity period in which an account existed unchanged."""
    order_by = ["is_change", "change_id"]
    states = (
        union_states(accounts, changes)
        .distinct()
        .withColumn("is_change", F.col("change_id").isNotNull())
    )
    previous = RunningAggregate(
        MAX, F.struct(*order_by, "state"), FrameExtent.PRECEDING
    )
    state_transitions = (
        with_running_aggregates(
            materialize(states), ["account_id"], order_by, {"previous": previous}
        )
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    account_exists = F.col("state").isNotNull()
    version_aggregates = {
        "earlier": RunningAggregate(
            SUM, account_exists.cast("int"), FrameExtent.PRECEDING
        ),
        "next": RunningAggregate(
            MIN, F.struct(*order_by, "ts_ms"), FrameExtent.PRECEDING, backwards=True
        ),
    }
    return (
        with_running_aggregates(
            materialize(state_transitions), ["account_id"], order_by, version_aggregates
        )
        .where(account_exists)
        .select(
            "account_id",
            (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
            "state.*",
            F.col("ts_ms").alias("valid_from_ms"),
            F.col("next.ts_ms").alias("valid_to_ms"),
            F.col("next").isNull().alias("is_current"),
        )
    )


def with_account_state(
    payments: DataFrame, accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """As-of join each materialized payment to its account's state at the payment's event time.

    Payments and states are unioned into one timeline per account, to avoid joining each payment to every change.
    """
    payment_events = payments.where(has_account_and_time()).select(
        *PAYMENT_KEY, F.unix_millis("event_time").alias("at_ms")
    )
    state_events = union_states(accounts, changes).select(
        "account_id",
        "change_id",
        F.coalesce("ts_ms", F.lit(_MIN_TIME)).alias("at_ms"),
        F.struct("change_id", "state").alias("version"),
    )
    timeline = with_running_aggregates(
        payment_events.unionByName(state_events, allowMissingColumns=True),
        ["account_id"],
        ["at_ms", "transaction_id", "change_id"],
        {"deciding": RunningAggregate(MAX, F.col("version"))},
    )
    state = F.col("deciding.state")
    enriched = timeline.where(F.col("version").isNull()).select(
        *PAYMENT_KEY,
        "deciding.change_id",
        state.isNotNull().alias("account_existed"),
        *(
            state[name].alias(name)
            for name in ("segment", "home_country", "account_status")
        ),
    )
    return enriched.unionByName(
        payments.where(~has_account_and_time()).select(*PAYMENT_KEY),
        allowMissingColumns=True,
    )
