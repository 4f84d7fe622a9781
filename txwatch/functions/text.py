"""Clean strings and normalize names and IDs for matching."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Return false for null, empty or space-only strings and true otherwise; never null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks; return null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def normalize_account_id(account_id: Column | str) -> Column:
    """Trim spaces from an account ID and uppercase its ASCII letters; return null if blank."""
    return F.translate(
        F.nullif(F.trim(account_id), F.lit("")), ascii_lowercase, ascii_uppercase
    )


def normalize_merchant_name(name: Column | str) -> Column:
    """Trim spaces from a merchant name and lowercase it; return null if blank."""
    return F.lower(F.nullif(F.trim(name), F.lit("")))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; return null if there are none."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        ),
        F.lit(""),
    )
