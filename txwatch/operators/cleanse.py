"""Normalize payment fields without dropping any rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.geo import has_position
from txwatch.functions.money import round_to_cents, is_usable_amount
from txwatch.functions.text import concat_true_condition_names, strip_to_null
from txwatch.functions.time import parse_iso_timestamp
from txwatch.operators.rules import with_event_time
from txwatch.schemas import TRANSACTION_FIELDS

CODE_FIELDS = ("currency", "transaction_type", "channel", "merchant_category", "status")

# Columns that must be non-null after cleansing for a payment to be valid.
REQUIRED_COLUMNS = ("transaction_id", "account_id", "amount", "event_time")


def missing_after_cleansing() -> Column:
    """Report which ``REQUIRED_COLUMNS`` of a raw row would be null after cleansing; null if there are none."""
    return concat_true_condition_names(
        {
            "missing_transaction_id": strip_to_null("transaction_id").isNull(),
            "missing_account_id": strip_to_null("account_id").isNull(),
            "missing_amount": ~is_usable_amount(F.col("amount")),
            "missing_event_time": parse_iso_timestamp(F.col("timestamp")).isNull(),
        }
    )


def cleanse(
    transactions: DataFrame, passthrough_columns: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Trim text, replace blanks with nulls, uppercase codes, cast the amount and convert timestamps to UTC.

    Amounts that cannot be summed and invalid coordinates become null.
    """
    columns = (column for name in TRANSACTION_FIELDS for column in _cleanse_field(name))
    return with_event_time(transactions).select(*columns, *passthrough_columns)


def _cleanse_field(name: str) -> list[Column]:
    if name == "timestamp":
        return [F.col("event_time"), F.col("transaction_date")]
    if name == "amount":
        value = round_to_cents(F.col(name))
    elif name in ("latitude", "longitude"):
        value = F.when(has_position(), F.col(name))
    elif name in CODE_FIELDS:
        value = F.upper(strip_to_null(name))
    else:
        value = strip_to_null(name)
    return [value.alias(name)]
