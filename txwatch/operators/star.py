"""The warehouse star schema: a payment fact table with account, merchant and risk dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.config import RISK_LEVELS
from txwatch.functions.text import is_not_blank
from txwatch.operators.enrich import with_merchant
from txwatch.workspace import broadcast_if_small

FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "account_id",
    "merchant_id",
    "risk_score",
    "amount",
    "currency",
)

# Payment columns required by the fact table and the account dimension.
STAR_INPUTS = (
    *(name for name in FACT_COLUMNS if name != "merchant_id"),
    *("merchant_name", "channel", "device_id", "event_time"),
)


def payment_facts(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    return with_merchant(payments, merchants).select(*FACT_COLUMNS)


def account_dimension(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every account in ``accounts`` or ``payments``, with a profile of its payments."""
    by_channel = F.col("by_channel")
    # Grouping sets compute both breakdowns in one pass, with partial aggregation before the shuffle.
    breakdowns = (
        payments.where(F.col("account_id").isNotNull())
        .groupingSets(
            [["account_id", "channel"], ["account_id", "device_id"]],
            "account_id",
            "channel",
            "device_id",
        )
        .agg(
            (F.grouping("channel") == 0).alias("by_channel"),
            F.count("*").alias("payments"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    channel_sort_key = F.when(
        F.col("channel").isNotNull(), F.struct(-F.col("payments"), "channel")
    )
    profiles = breakdowns.groupBy("account_id").agg(
        F.sum(F.when(by_channel, F.col("payments"))).alias("txn_count"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.count_if(is_not_blank("device_id")).alias("device_count"),
        F.min(channel_sort_key)["channel"].alias("usual_channel"),
    )
    master_accounts = accounts.select(
        "account_id",
        F.lit(True).alias("is_listed"),
        "customer_name",
        "segment",
        "home_country",
    )
    return master_accounts.join(profiles, "account_id", "full").fillna(
        {"is_listed": False, "txn_count": 0, "device_count": 0}
    )


def risk_dimension(spark: SparkSession) -> DataFrame:
    return spark.tvf.posexplode(F.lit(list(RISK_LEVELS))).toDF(
        "risk_score", "risk_level"
    )


@dataclass(frozen=True)
class StarSchema:
    """The stored fact and dimension tables. ``risks`` has one row per risk level."""

    facts: DataFrame
    accounts: DataFrame
    merchants: DataFrame
    risks: DataFrame

    def joined(self) -> DataFrame:
        """Left join the fact table to its dimensions. Null foreign keys yield null attributes."""
        accounts = self.accounts.select("account_id", "is_listed", "segment")
        merchants = self.merchants.select(
            "merchant_id",
            F.lit(True).alias("is_merchant"),
            F.col("merchant_category").alias("listed_category"),
        )
        return (
            self.facts.join(broadcast_if_small(accounts), "account_id", "left")
            .join(broadcast_if_small(merchants), "merchant_id", "left")
            .join(F.broadcast(self.risks), "risk_score", "left")
        )

    def orphan_counts(self) -> dict[str, int]:
        """For each foreign key, count the fact rows whose non-null value has no match in the dimension."""
        match_indicators = {
            "account_id": "is_listed",
            "merchant_id": "is_merchant",
            "risk_score": "risk_level",
        }
        count_exprs = (
            F.count_if(F.isnotnull(key) & F.isnull(indicator)).alias(key)
            for key, indicator in match_indicators.items()
        )
        return self.joined().agg(*count_exprs).first().asDict()
