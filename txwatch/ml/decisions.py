"""Convert model scores into fraud decisions and analyst review queues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.config import DecisionBands
from txwatch.ml.models import Model
from txwatch.operators.history_rules import fired_rules
from txwatch.workspace import materialize

DECISION_COLUMNS = ("is_fraud", "fraud_score", "fraud_flags", "review_required")


def with_decisions(
    features: DataFrame, model: Model, bands: DecisionBands = DecisionBands()
) -> DataFrame:
    """Add the ``DECISION_COLUMNS``. Decisions depend only on the score; fired rules are included as explanation."""
    score = F.col("fraud_score")
    return model.score(features).withColumns(
        {
            "is_fraud": score > bands.fraud_above,
            "fraud_flags": fired_rules(),
            "review_required": score.between(bands.review_from, bands.fraud_above),
        }
    )


def daily_review_queue(decisions: DataFrame, capacity: int = 5) -> DataFrame:
    """Return each day's ``capacity`` highest-scoring payments that need review, with that day's total backlog."""
    pending_reviews = materialize(
        decisions.where(
            F.col("review_required") & F.col("transaction_date").isNotNull()
        ).select("transaction_date", "transaction_id", "account_id", "fraud_score")
    )
    # Round scores to six decimals so that floating-point noise cannot reorder the queue.
    rank_window = Window.partitionBy("transaction_date").orderBy(
        F.round("fraud_score", 6).desc(), "transaction_id"
    )
    backlog = pending_reviews.groupBy("transaction_date").agg(
        F.count("*").alias("waiting_count")
    )
    return (
        pending_reviews.withColumn("queue_position", F.row_number().over(rank_window))
        .where(F.col("queue_position") <= capacity)
        .join(backlog, "transaction_date")
        .select(
            "transaction_date",
            "queue_position",
            "transaction_id",
            "account_id",
            "fraud_score",
            "waiting_count",
        )
    )
