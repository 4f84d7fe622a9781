"""Evaluate streaming payments against account history.

A payment is buffered in a lake table until no earlier payment can arrive. It is then evaluated against its
account's stored history, using the same operators as the batch jobs. Streaming state keyed by account would
put a hot account's whole month into one task, whereas table-backed history is split like any other skewed
key. The checkpoint also holds no rows, so an account can be erased from all of the stream's state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import DecisionBands
from txwatch.functions.time import timestamp_literal, to_micros
from txwatch.ml.decisions import with_decisions
from txwatch.ml.features import FEATURE_FIELDS, device_measures, with_features
from txwatch.ml.models import Model
from txwatch.operators.arrival import ALLOWED_LATENESS, delay_micros, is_on_time
from txwatch.operators.dedup import (
    deduplicate_repeated_keys,
    fields_up_to,
    first_copies,
    find_existing_rows,
)
from txwatch.operators.history_rules import (
    ALL_RULES,
    PAYMENT_KEY,
    HistoryRule,
    apply_history_rules,
    rule_input_fields,
    rule_measures,
)
from txwatch.operators.lookback import History, Measures
from txwatch.operators.rules import with_event_time
from txwatch.session import run_concurrently
from txwatch.sources.lake import Lake, IdempotencyKey
from txwatch.streaming.lateness import (
    MIN_TIMESTAMP_MICROS,
    END_OF_INPUT,
    deduplicate_stream,
)
from txwatch.streaming.memory import AccountHistoryStore, Summaries
from txwatch.streaming.sinks import Sinks, build_foreach_batch_sink
from txwatch.workspace import broadcast_if_small, materialize, short_lived

RULE_FINDINGS = "live/rule_findings"
UNEVALUATED_PAYMENTS = "quarantine/unjudged_payments"
DECISIONS = "live/fraud_decisions"
UNDECIDED_PAYMENTS = "quarantine/undecided_payments"

Evaluator = Callable[[DataFrame, History | None], DataFrame]

_WARM_START = IdempotencyKey("warm start", 0)
_DEDUP_KEY = (*PAYMENT_KEY, "is_stored")


class HistoryStream:
    """Writes ``evaluator`` results for accepted payments to table ``name``, and rejected rows to ``quarantine_table``."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        quarantine_table: str,
        fields: Sequence[str],
        measures: Measures,
        evaluator: Evaluator,
    ):
        self._spark = lake.spark
        self._name = name
        self._fields = fields
        self._judge = evaluator
        self._ties = [
            field for field in fields_up_to(*fields) if field not in PAYMENT_KEY
        ]
        self._results = lake.table(name)
        self._set_aside = lake.table(quarantine_table)
        # This table's note stores the watermark: every earlier payment has been evaluated.
        self._pending = lake.table(f"memory/{name}/pending")
        self._memory = AccountHistoryStore(lake, name, measures)
        self._stored_ids: DataFrame | None = None

    def sink(self, transactions: DataFrame) -> Sinks:
        return build_foreach_batch_sink(
            with_event_time(transactions), self._name, self._handle
        )

    @short_lived()
    def starting_from(self, stored: DataFrame, messages: DataFrame) -> "HistoryStream":
        """Bootstrap history from ``stored`` on the first run, and quarantine streamed rows with the same IDs.

        Stored payments that a payment in ``messages`` could precede are buffered along with the streamed ones.
        """
        self._stored_ids = stored.select("transaction_id")
        if not self._pending.exists():
            deduplicated = with_event_time(
                first_copies(stored, "timestamp", *self._fields)
            )
            deduplicated = deduplicated.where(
                (delay_micros() >= 0) & F.isnotnull("account_id")
            )
            first_arrival = F.unix_micros(
                F.coalesce(F.min("broker_time"), F.current_timestamp())
            )
            watermark = messages.agg(first_arrival).first()[0] - to_micros(
                ALLOWED_LATENESS
            )
            historical, pending = _split_at_time(
                materialize(self._marked(deduplicated, True)), watermark
            )
            self._move_on(
                historical, pending, MIN_TIMESTAMP_MICROS, watermark, _WARM_START
            )
        return self

    def _handle(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Process a micro-batch. Writes are idempotent and the pending table commits last, so retries are always safe."""
        if self._pending.has(idempotency_key):
            return
        df = materialize(batch, self._spark)
        prev_watermark = self._pending.note or MIN_TIMESTAMP_MICROS
        lateness = to_micros(ALLOWED_LATENESS)
        is_sentinel = F.col("ingested_at") == timestamp_literal(END_OF_INPUT)
        max_arrival, has_sentinel = df.agg(
            F.max(F.when(is_on_time(), F.unix_micros("ingested_at"))),
            F.bool_or(is_sentinel),
        ).first()
        watermark = max(prev_watermark, (max_arrival or prev_watermark) - lateness) + (
            lateness + 1 if has_sentinel else 0
        )

        accepted, rejected = self._split(df.where(~is_sentinel), prev_watermark)
        candidates = (
            accepted.unionByName(self._pending.read())
            if self._pending.exists()
            else accepted
        )
        ready, pending = _split_at_time(candidates, watermark)
        # No more duplicates can arrive for payments behind the watermark, so drop the tie-breaker columns.
        ready = materialize(
            deduplicate_repeated_keys(ready, _DEDUP_KEY, self._settled).select(
                *_DEDUP_KEY, *self._fields
            )
        )
        self._memory.open_tables()
        tasks = [
            lambda: self._write_findings(ready, prev_watermark, idempotency_key),
            lambda: self._set_aside.append(rejected, idempotency_key),
            lambda: self._memory.sum_up(
                self._as_remembered(ready), prev_watermark, watermark
            ),
        ]
        *_, summaries = run_concurrently(self._spark, tasks)
        self._move_on(
            ready,
            self._settled(pending),
            prev_watermark,
            watermark,
            idempotency_key,
            summaries,
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(df, _DEDUP_KEY, self._ties)

    def _split(self, df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        is_accepted = (
            is_on_time()
            & F.isnotnull("account_id")
            & (_event_time_micros() >= watermark)
        )
        if self._stored_ids is not None:
            existing_ids = (
                find_existing_rows(self._stored_ids, df)
                .distinct()
                .withColumn("known", F.lit(True))
            )
            df = df.join(broadcast_if_small(existing_ids), "transaction_id", "left")
            is_accepted &= F.isnull("known")
        return self._marked(df.where(is_accepted), False), df.where(~is_accepted).drop(
            "known"
        )

    def _marked(self, df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            *PAYMENT_KEY,
            *self._ties,
            "ingested_at",
            F.lit(is_stored).alias("is_stored"),
        )

    def _write_findings(
        self, ready: DataFrame, prev_watermark: int, idempotency_key: IdempotencyKey
    ) -> None:
        min_event_time, max_event_time = ready.agg(
            F.min(_event_time_micros()), F.max(_event_time_micros())
        ).first()
        # Write the first batch even if it is empty, so that the table is readable from the start.
        if self._results.has(idempotency_key) or (
            max_event_time is None and self._results.exists()
        ):
            return
        history = (
            None
            if max_event_time is None
            else self._memory.recall(
                ready, prev_watermark, min_event_time, max_event_time
            )
        )
        evaluated = self._judge(
            ready.select(*PAYMENT_KEY, *self._fields, "is_stored"), history
        )
        self._results.append(
            evaluated.where("NOT is_stored").drop("is_stored", *self._fields),
            idempotency_key,
        )

    def _as_remembered(self, payments: DataFrame) -> DataFrame:
        return payments.select(*PAYMENT_KEY, *self._fields)

    def _move_on(
        self,
        ready: DataFrame,
        pending: DataFrame,
        prev_watermark: int,
        watermark: int,
        idempotency_key: IdempotencyKey,
        summaries: Summaries | None = None,
    ) -> None:
        if watermark > prev_watermark:
            self._memory.remember(
                self._as_remembered(ready),
                prev_watermark,
                watermark,
                idempotency_key,
                summaries,
            )
        self._pending.replace(pending, idempotency_key._replace(note=watermark))


def build_rule_stream(
    lake: Lake, rules: Sequence[HistoryRule] = ALL_RULES
) -> HistoryStream:
    def evaluate(payments: DataFrame, history: History | None) -> DataFrame:
        return apply_history_rules(payments, rules, history)

    return HistoryStream(
        lake,
        RULE_FINDINGS,
        UNEVALUATED_PAYMENTS,
        rule_input_fields(rules),
        rule_measures(rules),
        evaluate,
    )


def history_rule_sink(
    transactions: DataFrame, lake: Lake, rules: Sequence[HistoryRule] = ALL_RULES
) -> Sinks:
    """Write each accepted payment exactly once, with the metrics and flags computed by ``rules``."""
    return build_rule_stream(lake, rules).sink(transactions)


def decision_sinks(
    transactions: DataFrame,
    lake: Lake,
    categories: DataFrame,
    model: Model,
    bands: DecisionBands = DecisionBands(),
) -> Sinks:
    """Write a fraud decision for each accepted payment. ``categories`` comes from ``features.build_category_lookup``."""

    def evaluate(payments: DataFrame, history: History | None) -> DataFrame:
        decisions = with_decisions(
            with_features(payments, categories, history), model, bands
        )
        return decisions.select(
            *PAYMENT_KEY,
            "is_stored",
            "fraud_score",
            "fraud_flags",
            "is_fraud",
            "review_required",
        )

    measures = rule_measures(ALL_RULES) | device_measures()
    return HistoryStream(
        lake, DECISIONS, UNDECIDED_PAYMENTS, FEATURE_FIELDS, measures, evaluate
    ).sink(transactions)


def _split_at_time(df: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and the rest. Filters on the raw column so that scans can skip row groups."""
    is_earlier = F.col("event_time") < F.timestamp_micros(F.lit(cutoff))
    return df.where(is_earlier), df.where(~is_earlier)


def _event_time_micros() -> Column:
    return F.unix_micros("event_time")
