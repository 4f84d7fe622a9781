"""CLI commands for batch jobs."""

from txwatch.cli.options import (
    DATE,
    DESTINATION_OPTIONS,
    INPUT_OPTIONS,
    LAKE,
    LIMIT_OPTIONS,
    MODEL_OPTIONS,
    PAYMENT_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    Settings,
    key_value_option,
)
from txwatch.jobs import (
    bronze,
    daily,
    dead_letters,
    gold,
    layers,
    models,
    privacy,
    quality,
    silver,
)
from txwatch.ml.features import build_payment_features
from txwatch.ml.models import OnnxModel
from txwatch.ml.registry import CHALLENGER, CHAMPION
from txwatch.operators import health
from txwatch.operators.messages import encode
from txwatch.plans.catalogue import discover_queries
from txwatch.sources.files import Location
from txwatch.sources.lake import ALERTS, BRONZE, TARGET_FILE_BYTES
from txwatch.sources.warehouse import JdbcWarehouse

_LAYOUTS = {
    "event-date": bronze.EVENT_DATE_LAYOUT,
    "arrival-date": bronze.ARRIVAL_DATE_LAYOUT,
}

command = CommandRegistry()


@command(PAYMENT_OPTIONS | DESTINATION_OPTIONS | TOPIC_OPTIONS)
def publish(settings: Settings) -> None:
    """Publish stored payments as messages keyed by account, to feed or replay the monitor."""
    settings.topic(settings.given.destination).publish(encode(settings.transactions))


@command(INPUT_OPTIONS | LAKE | LIMIT_OPTIONS)
def run_layers(settings: Settings) -> None:
    """Process a stored message log into the bronze, quarantine, silver and alert tables."""
    layers.run_layers(
        *map(settings.inputs.read, ("raw_messages", "accounts")),
        settings.lake,
        settings.limits,
    )
    layers.get_message_outcomes(settings.lake).groupBy("fate").count().show()


@command(PAYMENT_OPTIONS | LAKE | LIMIT_OPTIONS)
def backfill_alerts(settings: Settings) -> None:
    """Rebuild the alert table from stored payments."""
    gold.backfill_alerts(settings.transactions, settings.lake, settings.limits)


@command(INPUT_OPTIONS | LAKE)
def combine_feeds(settings: Settings) -> None:
    """Combine the channel feeds into one payment table."""
    bronze.combine_feeds(settings.inputs.read("channel_feeds"), settings.lake)


@command(
    PAYMENT_OPTIONS | LAKE | {"--by": {"choices": _LAYOUTS, "default": "event-date"}}
)
def file_bronze(settings: Settings) -> None:
    """Overwrite bronze with stored payments, in date partitions that the monitor can append to."""
    bronze.overwrite_bronze(
        settings.transactions, settings.lake, _LAYOUTS[settings.given.by]
    )


@command(
    LAKE
    | {
        "--as-of": DATE | {"required": True},
        "--days": {"type": int, "default": bronze.RETENTION_DAYS},
    }
)
def expire(settings: Settings) -> None:
    """Delete bronze rows past the retention period and list the superseded files for deletion."""
    table = bronze.delete_expired_rows(
        bronze.bronze_table(settings.lake), settings.given.as_of, settings.given.days
    )
    print(*table.leftovers(), sep="\n")


@command(
    LAKE
    | {
        "--table": {"default": BRONZE},
        "--target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    }
)
def compact(settings: Settings) -> None:
    """Compact a table's small files from streaming writes into larger files."""
    bronze.compact(
        settings.lake.table(settings.given.table), settings.given.target_bytes
    )


@command(LAKE)
def leftovers(settings: Settings) -> None:
    """List superseded files from earlier runs that can be deleted from the lake."""
    lake = settings.lake
    print(
        *(file for name in lake.table_names() for file in lake.view(name).leftovers()),
        sep="\n",
    )


@command(LAKE | LIMIT_OPTIONS)
def replay_dead_letters(settings: Settings) -> None:
    """Repair dead-letter messages and ingest those that contain new payments."""
    dead_letters.replay_dead_letters(settings.lake, settings.limits).groupBy(
        "reason", "outcome"
    ).count().show()


@command(LAKE)
def alert_latency(settings: Settings) -> None:
    """Show detection latency for the most recent hours in the alert table."""
    health.alert_latency(settings.lake.read(ALERTS)).orderBy(
        "hour_start", ascending=False
    ).show(24)


@command(
    INPUT_OPTIONS
    | LAKE
    | LIMIT_OPTIONS
    | {
        "--date": DATE | {"required": True},
        "--since": DATE | {"help": "for a first load"},
    }
)
def run_daily(settings: Settings) -> None:
    """Process one arrival date from bronze through silver to gold."""
    args = settings.given
    daily.run_daily(
        settings.lake,
        settings.inputs,
        args.since or args.date,
        args.date,
        settings.limits,
    )


@command(PAYMENT_OPTIONS | LAKE)
def build_silver(settings: Settings) -> None:
    """Write one cleansed, enriched and validated row per payment."""
    silver.build_silver(
        settings.transactions,
        *map(settings.inputs.read, ("places", "merchants")),
        settings.lake,
    )


@command(PAYMENT_OPTIONS | LAKE)
def merge_messages(settings: Settings) -> None:
    """Merge new payments from a stored message log into the deduplicated payment table, creating it if needed."""
    table = settings.lake.table(silver.PAYMENTS)
    if not table.exists():
        silver.initialize_payments_table(settings.transactions, table)
    silver.merge_messages(settings.inputs.read("raw_messages"), table)


@command(PAYMENT_OPTIONS | LAKE)
def upsert_statuses(settings: Settings) -> None:
    """Upsert each payment's latest status and amount into the status table."""
    silver.upsert_statuses(settings.transactions, settings.lake.table(silver.STATUSES))


@command(INPUT_OPTIONS | LAKE)
def build_accounts(settings: Settings) -> None:
    """Apply the change feed to the account snapshot."""
    silver.build_accounts(
        *map(settings.inputs.read, ("accounts", "account_changes")), settings.lake
    )


@command(PAYMENT_OPTIONS | LAKE | LIMIT_OPTIONS)
def build_gold(settings: Settings) -> None:
    """Write the fraud aggregates, the account risk scores and the regulatory table."""
    gold.build_gold(
        settings.transactions,
        settings.inputs.read("accounts"),
        settings.lake,
        settings.limits,
    )


@command(PAYMENT_OPTIONS | LAKE | LIMIT_OPTIONS)
def refresh_daily(settings: Settings) -> None:
    """Incrementally update the daily fraud counts, rewriting only the affected dates."""
    gold.DailyCounts(settings.lake, settings.limits).add(settings.transactions)


@command(PAYMENT_OPTIONS | LAKE)
def build_star(settings: Settings) -> None:
    """Write the payment fact table and its dimension tables."""
    gold.build_star(
        settings.transactions,
        *map(settings.inputs.read, ("accounts", "merchants")),
        settings.lake,
    )


@command(PAYMENT_OPTIONS | LAKE | LIMIT_OPTIONS)
def dispatch_report(settings: Settings) -> None:
    """Write the compliance report by month."""
    gold.dispatch_report(settings.transactions, settings.lake, settings.limits)


@command(
    PAYMENT_OPTIONS
    | LIMIT_OPTIONS
    | {
        "--url": {"required": True, "help": "JDBC address of the warehouse"},
        "--table": {"default": gold.WAREHOUSE_TABLE},
        "--jdbc-option": key_value_option(
            "KEY=VALUE", "option for Spark's JDBC source"
        ),
    }
)
def sync_warehouse(settings: Settings) -> None:
    """Overwrite a warehouse table with the compliance report, and fail if the copy does not reconcile."""
    args = settings.given
    warehouse = JdbcWarehouse(
        settings.spark, args.url, args.table, dict(args.jdbc_option)
    )
    sync = gold.WarehouseSync(settings.transactions, warehouse, settings.limits)
    sync.load()
    quality.enforce_checks(sync.checks())


@command(PAYMENT_OPTIONS | LAKE)
def check_quality(settings: Settings) -> None:
    """Run and record the nine layer quality checks, and exit with an error if any fail."""
    messages_df, accounts_df, ledger_df = map(
        settings.inputs.read, ("raw_messages", "accounts", "ledger_entries")
    )
    quality.enforce_checks(
        quality.record_layer_checks(
            messages_df, settings.transactions, accounts_df, ledger_df, settings.lake
        )
    )


@command(PAYMENT_OPTIONS | LAKE)
def quarantine(settings: Settings) -> None:
    """Split payments into valid and quarantined rows."""
    quality.quarantine(
        settings.transactions, settings.inputs.read("accounts"), settings.lake
    )


@command(PAYMENT_OPTIONS | LAKE)
def gate_loads(settings: Settings) -> None:
    """Apply the quality gate to each daily load as a whole, and show the most recent blocked loads."""
    gate_results_df = quality.apply_load_quality_gate(
        settings.transactions, settings.lake
    )
    gate_results_df.where("NOT passed").orderBy("load_date", ascending=False).show()


@command(
    PAYMENT_OPTIONS
    | LAKE
    | {"--salt-file": {"required": True, "help": "file that holds the secret salt"}}
)
def mask(settings: Settings) -> None:
    """Write a payment extract with PII fields masked."""
    salt = (
        Location(settings.spark, settings.given.salt_file).read_bytes().decode().strip()
    )
    privacy.write_masked_extract(settings.transactions, salt, settings.lake)


@command(INPUT_OPTIONS | LAKE)
def erase(settings: Settings) -> None:
    """Write new copies of the payment and account tables, excluding accounts with erasure requests."""
    tables = {name: settings.inputs.read(name) for name in privacy.PERSONAL_TABLES}
    privacy.erase(tables, settings.inputs.read("erasure_requests"), settings.lake)
    _check_no_lingering_files(settings)


@command(INPUT_OPTIONS | LAKE)
def erase_in_place(settings: Settings) -> None:
    """Delete accounts with erasure requests from all lake tables and streaming state."""
    privacy.erase_in_place(settings.inputs.read("erasure_requests"), settings.lake)
    _check_no_lingering_files(settings)


def _check_no_lingering_files(settings: Settings) -> None:
    if files := privacy.lingering_files(
        settings.inputs.read("erasure_requests"), settings.lake
    ):
        print(*files, sep="\n")
        raise quality.ChecksFailed({"superseded files to delete": len(files)})


@command(PAYMENT_OPTIONS | LAKE | {"--cutoff": DATE | {"required": True}})
def retrain(settings: Settings) -> None:
    """Train a challenger as of the cutoff, compare it with the champion on the next week, and keep the better model."""
    labels_df = settings.inputs.read("fraud_labels")
    features_df = models.build_features(settings.transactions, labels_df, settings.lake)
    models.retrain(features_df, labels_df, settings.given.cutoff, settings.lake).show(
        truncate=False
    )


@command(
    LAKE
    | {
        "onnx_file": {"help": "a model trained elsewhere"},
        "--alias": {"default": CHALLENGER},
    }
)
def register_model(settings: Settings) -> None:
    """Register an ONNX model in the lake's model registry and assign it an alias."""
    registry = models.get_model_registry(settings.lake)
    model_bytes = Location(settings.spark, settings.given.onnx_file).read_bytes()
    registry.assign(settings.given.alias, registry.register(OnnxModel(model_bytes)))


@command(PAYMENT_OPTIONS | LAKE | {"--alias": {"default": CHAMPION}})
def score(settings: Settings) -> None:
    """Score every payment with a registered model and write the results."""
    features_df = build_payment_features(
        settings.transactions, settings.inputs.read("fraud_labels")
    )
    models.score_with_alias(features_df, settings.lake, settings.given.alias)


@command(PAYMENT_OPTIONS | LAKE | MODEL_OPTIONS)
def decide(settings: Settings) -> None:
    """Write the model decision, score, triggered rules and review flag for every payment."""
    features_df = build_payment_features(
        settings.transactions, settings.inputs.read("fraud_labels")
    )
    models.write_decisions(features_df, settings.model, settings.lake)


@command(
    {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    }
    | INPUT_OPTIONS
    | {
        "--output": {
            "help": "new folder for the whole result; without it, the first rows are shown"
        }
    }
)
def query(settings: Settings) -> None:
    """Run a predefined query over the input tables."""
    result_df = discover_queries()[settings.given.name](
        settings.spark, settings.given.inputs
    )
    if settings.given.output:
        result_df.write.parquet(settings.given.output)
    else:
        result_df.show(truncate=False)
