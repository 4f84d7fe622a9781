"""Classification metrics that compare fraud flags with verdict labels.

These aggregates run over pre-aggregated payments, where each row has a ``label`` and a ``count``.
A report with many metrics therefore still needs only one counter update per payment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Count the payments that match ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


class ConfusionMatrix:
    """Confusion matrix of ``flagged`` over labelled payments, optionally filtered by ``among``."""

    def __init__(self, flagged: Column, among: Column | None = None):
        label = F.col("label") if among is None else F.when(among, F.col("label"))
        self.true_positives = count_where(flagged & (label == 1))
        self.false_positives = count_where(flagged & (label == 0))
        self.false_negatives = count_where(~flagged & (label == 1))
        self.true_negatives = count_where(~flagged & (label == 0))

    def counts(self) -> dict[str, Column]:
        return {
            "true_positives": self.true_positives,
            "false_positives": self.false_positives,
            "false_negatives": self.false_negatives,
        }

    def rates(self) -> dict[str, Column]:
        """Return precision and recall; each is null when its denominator is zero."""
        return {
            "precision_rate": F.try_divide(
                self.true_positives, self.true_positives + self.false_positives
            ),
            "recall_rate": F.try_divide(
                self.true_positives, self.true_positives + self.false_negatives
            ),
        }
