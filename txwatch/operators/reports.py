"""Gold layer aggregations. Unless noted otherwise, inputs are deduplicated payments with event time and risk columns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch.functions.money import round_to_cents
from txwatch.functions.stats import alias_columns
from txwatch.functions.time import to_micros, utc_date, utc_hour
from txwatch.operators.arrival import ALLOWED_LATENESS, delay_micros, is_on_time
from txwatch.operators.enrich import with_merchant
from txwatch.operators.rules import SCORING_FLAGS

RISK_DAYS = 30
FRAUD_DIMENSIONS = ("location_country", "channel", "merchant_category")
REPORT_DIMENSIONS = (
    "transaction_date",
    "location_country",
    "currency",
    "transaction_type",
)
REPORT_INPUTS = (*REPORT_DIMENSIONS, "account_id", "amount", "is_fraud_suspect")

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def fraud_counts(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the payment count, suspect count and fraud rate per group. Supports batch and streaming input."""
    return (
        payments.groupBy(*group_cols)
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("is_fraud_suspect").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    )


def hourly_fraud(payments: DataFrame) -> DataFrame:
    """Compute fraud counts by event-time hour, including all late-arriving payments."""
    timestamped = payments.where(F.col("event_time").isNotNull())
    return fraud_counts(
        timestamped, utc_hour("event_time").alias("hour_start"), *FRAUD_DIMENSIONS
    )


def daily_fraud(payments: DataFrame) -> DataFrame:
    return fraud_counts(
        payments.where(F.col("transaction_date").isNotNull()),
        "transaction_date",
        *FRAUD_DIMENSIONS,
    )


def roll_up_hourly_to_daily(hourly_counts: DataFrame) -> DataFrame:
    """Roll up ``hourly_fraud`` output into the same result as ``daily_fraud``, without rereading the payments."""
    return (
        hourly_counts.groupBy(
            utc_date("hour_start").alias("transaction_date"), *FRAUD_DIMENSIONS
        )
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    )


def channel_summary(payments: DataFrame) -> DataFrame:
    """Count payments, suspect payments and accounts by channel and risk level, with channel subtotals and a grand total."""
    per_account = fraud_counts(payments, "channel", "risk_level", "account_id")
    metrics = alias_columns(
        {
            "txn_count": F.coalesce(F.sum("txn_count"), F.lit(0)),
            "fraud_count": F.coalesce(F.sum("fraud_count"), F.lit(0)),
            "account_count": F.count_distinct("account_id"),
        }
    )
    grain = (
        F.when(F.grouping("risk_level") == 1, "channel")
        .otherwise("detail")
        .alias("grain")
    )
    grouping_sets = [["channel", "risk_level"], ["channel"]]
    by_channel = per_account.groupingSets(grouping_sets, "channel", "risk_level").agg(
        grain, *metrics
    )
    # Compute the grand total separately because grouping sets return no total row for empty input.
    grand_total = per_account.agg(F.lit("total").alias("grain"), *metrics)
    return by_channel.unionByName(grand_total, allowMissingColumns=True).select(
        "grain",
        "channel",
        "risk_level",
        "txn_count",
        "fraud_count",
        "account_count",
        F.try_divide("fraud_count", "txn_count").alias("fraud_rate"),
    )


def trailing_days_window(partition_key: str, days: int) -> WindowSpec:
    """Build a trailing window of ``days`` days. Expects one row per key and date, which bounds the partition size."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(1 - days, 0)
    )


def daily_account_totals(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute payment counts, suspect counts, risk points and any ``extra_aggs`` by account and date."""
    return (
        payments.dropna(subset=["account_id", "transaction_date"])
        .groupBy("account_id", "transaction_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("is_fraud_suspect").alias("suspect_count"),
            F.sum("risk_score").alias("risk_points"),
            *extra_aggs,
        )
    )


def rolling_risk(days: int = RISK_DAYS) -> list[Column]:
    """Build rolling sums of ``daily_account_totals`` over ``days`` days, plus the ratio of actual to maximum risk points."""
    window = trailing_days_window("account_id", days)
    totals = {
        name: F.sum(name).over(window)
        for name in ("txn_count", "suspect_count", "risk_points")
    }
    totals["risk"] = totals["risk_points"] / (len(SCORING_FLAGS) * totals["txn_count"])
    return [total.alias(f"{name}_{days}d") for name, total in totals.items()]


def account_risk(payments: DataFrame, days: int = RISK_DAYS) -> DataFrame:
    """Compute ``rolling_risk`` for each account and date with at least one payment."""
    return daily_account_totals(payments).select(
        "account_id", "transaction_date", *rolling_risk(days)
    )


def regulatory_report(payments: DataFrame) -> DataFrame:
    """Compute counts and exact amount totals by date, country, currency and type. Never sums across currencies."""
    return (
        payments.withColumn("cents", round_to_cents(F.col("amount")))
        .groupBy(*REPORT_DIMENSIONS)
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("cents").alias("total_amount"),
            F.max("cents").alias("max_amount"),
            F.count_if("is_fraud_suspect").alias("suspect_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )


def riskiest_merchants(
    payments: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by suspect payment count for each month and ``listed_category``."""
    is_suspect = F.col("is_fraud_suspect")
    rank_window = Window.partitionBy("month_start", "listed_category").orderBy(
        F.desc("fraud_count"), "merchant_id"
    )
    return (
        with_merchant(payments, merchants)
        .withColumn("month_start", F.trunc("transaction_date", "month"))
        .dropna(subset=["month_start", "merchant_id"])
        .groupBy("month_start", "listed_category", "merchant_id", "listed_name")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_suspect).alias("fraud_count"),
            F.count_distinct(F.when(is_suspect, F.col("account_id"))).alias(
                "suspect_accounts"
            ),
        )
        .where(F.col("fraud_count") > 0)
        .select(
            "month_start",
            "listed_category",
            F.row_number().over(rank_window).alias("rank_no"),
            "merchant_id",
            "listed_name",
            "txn_count",
            "fraud_count",
            "suspect_accounts",
        )
        .where(F.col("rank_no") <= top_n)
    )


def active_accounts(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct active and suspect accounts per channel over a trailing window of ``days`` days.

    Daily HyperLogLog sketches are built once and merged, so rows are read and shuffled once rather than
    once per window. Duplicates do not affect the result, so ``transactions`` need not be deduplicated.
    """
    account_hash = F.xxhash64("account_id")
    sketch_inputs = {
        "active_accounts": account_hash,
        "suspect_accounts": F.when(F.col("is_fraud_suspect"), account_hash),
    }
    sketches = (
        transactions.dropna(subset=["account_id", "transaction_date"])
        .groupBy("transaction_date", "channel")
        .agg(
            *(
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            )
        )
    )
    window = trailing_days_window("channel", days)
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union_agg(name).over(window))
            for name in sketch_inputs
        }
    )


def speed_batch_differences(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare hourly speed layer counts of on-time ``transactions`` with batch layer counts of deduplicated ``payments``."""
    is_suspect = F.col("is_fraud_suspect")
    hour = utc_hour("event_time").alias("hour_start")
    speed_counts = transactions.groupBy(hour).agg(
        F.count_if(is_on_time()).alias("speed_count"),
        F.count_if(is_on_time() & is_suspect).alias("speed_frauds"),
        F.count_if(delay_micros() > to_micros(ALLOWED_LATENESS)).alias("late_rows"),
        F.count_if(delay_micros() < 0).alias("early_rows"),
    )
    batch_counts = payments.groupBy(hour).agg(
        F.count("*").alias("batch_count"), F.count_if(is_suspect).alias("batch_frauds")
    )
    has_mismatch = (F.col("speed_count") != F.col("batch_count")) | (
        F.col("speed_frauds") != F.col("batch_frauds")
    )
    return (
        speed_counts.where(F.col("hour_start").isNotNull())
        .join(batch_counts, "hour_start", "left")
        .fillna(0, ["batch_count", "batch_frauds"])
        .select(
            "hour_start",
            "speed_count",
            "batch_count",
            "speed_frauds",
            "batch_frauds",
            "late_rows",
            "early_rows",
        )
        .withColumn("needs_repair", has_mismatch)
    )
