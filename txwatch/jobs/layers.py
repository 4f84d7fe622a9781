"""Process a message log through bronze, silver and gold in one run, and report each message's outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import RISK_LEVELS, RuleLimits
from txwatch.jobs.quality import split_by_reasons
from txwatch.operators.dedup import deduplicate_messages
from txwatch.operators.messages import decode
from txwatch.operators.quality import with_failure_reasons
from txwatch.operators.rules import build_alerts
from txwatch.schemas import MESSAGE_POSITION_COLUMNS
from txwatch.sources.lake import Lake
from txwatch.workspace import materialize, short_lived

BRONZE_MESSAGES = "bronze/messages"
REJECTED_MESSAGES = "quarantine/messages"
SILVER_MESSAGES = "silver/messages"
MESSAGE_ALERTS = "gold/message_alerts"

UNPARSED = "unparsed"


@short_lived()
def run_layers(
    messages: DataFrame,
    accounts: DataFrame,
    lake: Lake,
    limits: RuleLimits = RuleLimits(),
) -> None:
    """Write bronze, then quarantine and silver from the stored bronze, then alerts from the stored silver."""
    is_parsed = F.col("transaction_id").isNotNull()
    # Unparsed messages retain their raw payload and use the message key as account_id so erasure can find them.
    account_id = F.when(is_parsed, F.col("account_id")).otherwise(
        F.make_valid_utf8(F.col("msg_key").cast("string"))
    )
    decoded = materialize(
        decode(
            messages,
            keep=[*MESSAGE_POSITION_COLUMNS, "broker_time", "msg_key", "msg_value"],
        )
        .withColumns(
            {
                "msg_value": F.when(~is_parsed, F.col("msg_value")),
                "account_id": account_id,
            }
        )
        .drop("msg_key")
    )
    bronze = lake.save(BRONZE_MESSAGES, decoded.where(is_parsed).drop("msg_value"))

    valid, invalid = split_by_reasons(with_failure_reasons(bronze, accounts))
    unparsed = decoded.where(~is_parsed).withColumn("reasons", F.lit(UNPARSED))
    rejected = unparsed.unionByName(invalid, allowMissingColumns=True)
    silver, _ = lake.save_all(
        {SILVER_MESSAGES: deduplicate_messages(valid), REJECTED_MESSAGES: rejected}
    )

    lake.save(
        MESSAGE_ALERTS, build_alerts(silver, limits, keep=MESSAGE_POSITION_COLUMNS)
    )


def get_message_outcomes(lake: Lake) -> DataFrame:
    """Return each message's outcome, based on the furthest downstream table that contains it."""

    def read_outcomes(
        table_name: str, stage: int, status: Column, risk_level: Column
    ) -> DataFrame:
        outcome = F.struct(
            F.lit(stage),
            "transaction_id",
            status.alias("fate"),
            risk_level.alias("risk_level"),
        )
        return lake.read(table_name).select(
            *MESSAGE_POSITION_COLUMNS, outcome.alias("outcome")
        )

    null_risk_level = F.lit(None).cast("string")
    rejection_status = F.when(F.col("reasons") == UNPARSED, UNPARSED).otherwise(
        "quarantined"
    )
    return (
        read_outcomes(BRONZE_MESSAGES, 0, F.lit("duplicate"), null_risk_level)
        .union(read_outcomes(REJECTED_MESSAGES, 1, rejection_status, null_risk_level))
        .union(read_outcomes(SILVER_MESSAGES, 1, F.lit("clear"), F.lit(RISK_LEVELS[0])))
        .union(read_outcomes(MESSAGE_ALERTS, 2, F.lit("alert"), F.col("risk_level")))
        .groupBy(*MESSAGE_POSITION_COLUMNS)
        .agg(F.max("outcome").alias("furthest"))
        .select(
            *MESSAGE_POSITION_COLUMNS,
            "furthest.transaction_id",
            "furthest.fate",
            "furthest.risk_level"
        )
    )
