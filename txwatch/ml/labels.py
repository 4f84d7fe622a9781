"""Point-in-time labels and category fraud rates derived from investigators' verdicts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal, utc_date


def filter_labelled_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keep only verdicts labelled as fraud (1) or legitimate (0)."""
    return verdicts.where(F.col("label").isin(0, 1))


def latest_labels(verdicts: DataFrame, known_before: date | None = None) -> DataFrame:
    """Return each payment's latest ``label``, using only verdicts from before ``known_before`` if it is given."""
    labelled = filter_labelled_verdicts(verdicts)
    if known_before is not None:
        labelled = labelled.where(
            F.col("labelled_at") < timestamp_literal(known_before)
        )
    return labelled.groupBy("transaction_id").agg(
        F.max_by("label", F.struct("labelled_at", "label_id")).alias("label")
    )


def with_label(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``label``, which is null for a payment without a verdict."""
    return payments.join(latest_labels(verdicts), "transaction_id", "left")


def category_risks(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """For each category and day with payments, compute the fraud rate among the verdicts given before that day."""
    categorised = payments.where(F.col("merchant_category").isNotNull())
    label_events = (
        filter_labelled_verdicts(verdicts)
        .join(
            categorised.select("transaction_id", "merchant_category"), "transaction_id"
        )
        .select(
            "merchant_category",
            F.date_add(utc_date("labelled_at"), 1).alias("transaction_date"),
            "label",
        )
    )
    lookup_keys = categorised.select("merchant_category", "transaction_date").dropna()
    # The window runs after aggregation, so it sees one row per category and day regardless of payment volume.
    cumulative_window = Window.partitionBy("merchant_category").orderBy(
        "transaction_date"
    )
    return (
        lookup_keys.unionByName(label_events, allowMissingColumns=True)
        .groupBy("merchant_category", "transaction_date")
        .agg(
            F.bool_or(F.isnull("label")).alias("has_payments"),
            F.sum(F.count("label")).over(cumulative_window).alias("verdict_count"),
            F.sum(F.count_if(F.col("label") == 1))
            .over(cumulative_window)
            .alias("fraud_count"),
        )
        .where("has_payments")
        .drop("has_payments")
        .withColumn("category_risk", F.try_divide("fraud_count", "verdict_count"))
    )
