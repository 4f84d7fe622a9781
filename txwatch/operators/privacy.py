"""PII masking, row-level access control and account erasure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.text import normalize_account_id
from txwatch.workspace import broadcast_if_small

MASKED_NAME = "***"
ALL_COUNTRIES = "*"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"^(?:{_OCTET}\.){{3}}{_OCTET}\z"


def mask_pii(transactions: DataFrame, salt: str) -> DataFrame:
    """Redact names, replace account and device IDs with salted hashes, and truncate IPv4 addresses to their /24 network.

    Hashing is deterministic, so records can still be linked by ID. Non-IPv4 addresses are set to null.
    """

    def hash_with_salt(col_name: str) -> Column:
        return F.sha2(F.concat(F.lit(f"{salt}:"), col_name), 256)

    network = F.concat(F.substring_index("ip_address", ".", 3), F.lit(".0"))
    return transactions.withColumns(
        {
            "customer_name": F.when(F.col("customer_name").isNotNull(), MASKED_NAME),
            "account_id": hash_with_salt("account_id"),
            "device_id": hash_with_salt("device_id"),
            "ip_address": F.when(F.col("ip_address").rlike(_IPV4), network),
        }
    )


def filter_by_grants(transactions: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each payment once per ``reader`` with access to its country or to all countries."""
    country = F.col("country")
    valid_grants = grants.select("reader", "country").dropna().distinct()
    wildcard_grants = valid_grants.where(country == ALL_COUNTRIES)
    # Drop country grants already covered by a wildcard so that a payment matches at most one grant per reader.
    effective_grants = wildcard_grants.unionByName(
        valid_grants.join(wildcard_grants.select("reader"), "reader", "left_anti")
    )
    join_keys = F.array(
        F.lit(ALL_COUNTRIES), F.nullif(F.col("location_country"), F.lit(ALL_COUNTRIES))
    )
    return (
        transactions.withColumn("country", F.explode(join_keys))
        .join(broadcast_if_small(effective_grants), "country")
        .select("reader", *transactions.columns)
    )


def accounts_to_erase(requests: DataFrame) -> DataFrame:
    """Return the distinct normalized account IDs in erasure requests, for use with ``drop_erased_accounts``."""
    return broadcast_if_small(
        requests.select(normalize_account_id("account_id").alias("_erased"))
        .dropna()
        .distinct()
    )


def erasure_join_condition(account_id: Column) -> Column:
    """Build the join condition for ``accounts_to_erase``, ignoring case and padding in IDs."""
    return normalize_account_id(account_id) == F.col("_erased")


def drop_erased_accounts(df: DataFrame, erased_accounts: DataFrame) -> DataFrame:
    return df.join(
        erased_accounts, erasure_join_condition(F.col("account_id")), "left_anti"
    )
