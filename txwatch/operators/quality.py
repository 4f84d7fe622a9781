"""Data quality checks for rows, daily loads and whole tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import QualityLimits
from txwatch.functions.money import round_to_cents, is_iso_currency, is_valid_amount
from txwatch.functions.stats import null_as_false, alias_columns, compute_summary_rows
from txwatch.functions.text import (
    normalize_account_id,
    is_not_blank,
    concat_true_condition_names,
)
from txwatch.functions.time import parse_iso_timestamp, utc_date
from txwatch.operators.dedup import deduplicate_payments
from txwatch.operators.messages import with_rejection
from txwatch.operators.reports import fraud_counts
from txwatch.schemas import TRANSACTION_FIELDS, NUMERIC_FIELDS
from txwatch.workspace import broadcast_if_small

# Fields that downstream consumers require in every load.
ESSENTIAL_FIELDS = ("account_id", "amount", "currency", "timestamp")


def with_account_match(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``_listed_account``, which is null unless ``account_id`` has an exact match in the account master."""
    master_ids = broadcast_if_small(
        accounts.select(F.col("account_id").alias("_listed_account"))
    )
    return transactions.join(
        master_ids, F.col("account_id") == F.col("_listed_account"), "left"
    )


def row_failures() -> dict[str, Column]:
    """Return failure conditions by reason for the output of ``with_account_match``. Conditions are never null."""
    return {
        "blank_id": ~is_not_blank("transaction_id"),
        "bad_time": parse_iso_timestamp(F.col("timestamp")).isNull(),
        "unknown_account": F.col("_listed_account").isNull(),
        "bad_amount": ~is_valid_amount(F.col("amount")),
        "bad_currency": ~is_iso_currency(F.col("currency")),
    }


def with_failure_reasons(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reasons``, listing the row's failed checks, or null if all checks pass."""
    reasons = concat_true_condition_names(row_failures()).alias("reasons")
    return with_account_match(transactions, accounts).select(
        *transactions.columns, reasons
    )


def worst_null_rate(columns: tuple[str, ...]) -> Column:
    """Build an aggregate expression for the highest null rate across ``columns``. It is null for empty input."""
    return F.try_divide(F.count("*") - F.least(*map(F.count, columns)), F.count("*"))


def null_rates(
    transactions: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Report each field's null count and null rate, with a separate count of blank or NaN values."""

    def build_field_metrics(name: str) -> dict[str, Column]:
        null_count = F.count("*") - F.count(name)
        null_rate = F.try_divide(null_count, F.count("*"))
        return {
            "field_name": F.lit(name),
            "row_count": F.count("*"),
            "null_count": null_count,
            "blank_count": F.count_if(
                F.isnan(name) if name in NUMERIC_FIELDS else F.trim(name) == ""
            ),
            "null_rate": null_rate,
            "passed": null_as_false(null_rate < limits.null_rate_below),
        }

    return compute_summary_rows(
        transactions, map(build_field_metrics, TRANSACTION_FIELDS)
    )


def _arrival_span() -> list[Column]:
    return [
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    ]


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs, with the number of distinct ``versions`` and the fields that differ."""
    duplicate_ids = broadcast_if_small(
        transactions.groupBy("transaction_id")
        .agg(F.count("*").alias("copies"), *_arrival_span())
        .where("copies > 1")
    )

    def has_conflict(name: str) -> Column:
        return F.expr(
            f"count({name}) BETWEEN 1 AND count(*) - 1 OR min({name}) <> max({name})"
        )

    # Compare fields only for duplicate IDs. Use a hash as the join key: after a join on the ID itself,
    # downstream steps would reuse its partitioning, which would prevent splitting skewed partitions.
    same_hash = F.xxhash64(transactions["transaction_id"]) == F.xxhash64(
        duplicate_ids["transaction_id"]
    )
    conflicts = (
        transactions.join(duplicate_ids, same_hash, "left_semi")
        .select(*TRANSACTION_FIELDS)
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("versions"),
            concat_true_condition_names(
                {name: has_conflict(name) for name in TRANSACTION_FIELDS[1:]}
            ).alias("differing_fields"),
        )
    )
    return conflicts.join(duplicate_ids, "transaction_id").select(
        "transaction_id",
        "copies",
        "versions",
        "differing_fields",
        "first_seen",
        "last_seen",
    )


def find_unknown_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find payment account IDs missing from the account master, with a likely match by normalized ID if any."""
    normalized_lookup = accounts.groupBy(
        _normalized_account_id().alias("_spelling")
    ).agg(F.min("account_id").alias("likely_account"))
    referenced_ids = transactions.select("account_id").distinct()
    unmatched_ids = broadcast_if_small(
        referenced_ids.join(accounts, "account_id", "left_anti").toDF("_unlisted")
    )
    return (
        transactions.join(
            unmatched_ids,
            F.col("account_id").eqNullSafe(F.col("_unlisted")),
            "left_semi",
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("txn_count"),
            *_arrival_span(),
        )
        .join(normalized_lookup, _normalized_account_id() == F.col("_spelling"), "left")
        .drop("_spelling")
    )


def _normalized_account_id() -> Column:
    return F.coalesce(normalize_account_id("account_id"), F.trim("account_id"))


def daily_fraud_rates(
    payments: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Compute and classify daily fraud rates. "high" suggests a fraud spike; "low" suggests rules stopped firing."""
    rate = F.col("fraud_rate")
    verdict = F.when(rate < limits.least_fraud_rate, "low").when(
        rate > limits.greatest_fraud_rate, "high"
    )
    daily_counts = fraud_counts(payments, "transaction_date").where(
        F.col("transaction_date").isNotNull()
    )
    return daily_counts.withColumn("verdict", verdict.otherwise("ok"))


def daily_pass_rates(
    transactions: DataFrame,
    accounts: DataFrame,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Compute the row-level pass rate and the most common failure reason for each load date."""
    failures = row_failures()
    failed = reduce(or_, map(F.col, failures))
    reason_sort_keys = (
        F.struct((-F.count_if(reason)).alias("rarity"), F.lit(reason).alias("reason"))
        for reason in failures
    )
    pass_rate = F.count_if(~failed) / F.count("*")
    return (
        with_account_match(transactions, accounts)
        .select(utc_date("ingested_at").alias("load_date"), *alias_columns(failures))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~failed).alias("passed_count"),
            pass_rate.alias("pass_rate"),
            (pass_rate < limits.least_pass_rate).alias("alert"),
            F.when(F.bool_or(failed), F.least(*reason_sort_keys)["reason"]).alias(
                "top_reason"
            ),
        )
    )


def validate_daily_loads(
    transactions: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Validate each daily load as a whole. Any invalid amount, invalid currency or duplicate ID fails the load."""
    failures = row_failures()
    failure_counts = {
        "repeated_rows": F.count("*") - F.count_distinct("transaction_id"),
        "bad_amounts": F.count_if(failures["bad_amount"]),
        "bad_currencies": F.count_if(failures["bad_currency"]),
    }
    passed = (F.col("worst_null_rate") < limits.null_rate_below) & (
        F.greatest(*failure_counts) == 0
    )
    return (
        transactions.groupBy(utc_date("ingested_at").alias("load_date"))
        .agg(
            *alias_columns(
                {
                    "row_count": F.count("*"),
                    "worst_null_rate": worst_null_rate(ESSENTIAL_FIELDS),
                    **failure_counts,
                }
            )
        )
        .withColumn("passed", passed)
    )


def layer_checks(
    messages: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Report ``observed`` and ``passed`` for the nine checks across the three layer transitions.

    Each check runs on its full input, regardless of the results of other checks.
    """
    rejected_count = F.count("reason")
    null_rate = worst_null_rate(TRANSACTION_FIELDS)
    return (
        compute_summary_rows(
            with_rejection(messages),
            [check_result("bronze_to_silver", "schema", rejected_count)],
        )
        .union(
            compute_summary_rows(
                transactions,
                [
                    check_result(
                        "bronze_to_silver",
                        "null_rate",
                        null_rate,
                        null_rate < limits.null_rate_below,
                    )
                ],
            )
        )
        .union(_payment_checks(transactions, accounts, ledger, limits))
    )


def _payment_checks(
    transactions: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    limits: QualityLimits,
) -> DataFrame:
    """Run the checks that need deduplicated payments, sharing one deduplication and one aggregation by currency."""
    failures = row_failures()
    row_checks = ("unknown_account", "bad_amount", "bad_currency")
    payments = with_account_match(deduplicate_payments(transactions), accounts).select(
        "currency",
        F.lit(1).alias("payments"),
        F.col("is_fraud_suspect").cast("int").alias("suspects"),
        round_to_cents(F.col("amount")).alias("balance"),
        *(failures[name].cast("int").alias(name) for name in row_checks),
    )
    ledger_entries = ledger.select(
        "currency", F.lit(1).alias("entries"), (-F.col("amount")).alias("balance")
    )
    raw_count_df = transactions.agg(F.count("*").alias("arrivals"))
    combined = payments.unionByName(
        ledger_entries, allowMissingColumns=True
    ).unionByName(raw_count_df, allowMissingColumns=True)
    by_currency = combined.groupBy("currency").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    fraud_rate = F.try_divide(sum_or_zero("suspects"), sum_or_zero("payments"))
    in_range = fraud_rate.between(limits.least_fraud_rate, limits.greatest_fraud_rate)
    checks = [
        check_result(
            "bronze_to_silver",
            "unique_id",
            sum_or_zero("arrivals") - sum_or_zero("payments"),
        ),
        *(
            check_result("silver_to_gold", name, sum_or_zero(name))
            for name in row_checks
        ),
        check_result(
            "gold_to_warehouse",
            "row_count",
            sum_or_zero("payments") - sum_or_zero("entries"),
        ),
        check_result(
            "gold_to_warehouse", "amount_sum", F.count_if(F.col("balance") != 0)
        ),
        check_result("gold_to_warehouse", "fraud_rate", fraud_rate, in_range),
    ]
    return compute_summary_rows(by_currency, checks)


def silver_checks(
    silver: DataFrame,
    required_columns: tuple[str, ...],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Check ID uniqueness and the null rates of ``required_columns`` before a silver table is published."""
    null_rate = worst_null_rate(required_columns)
    checks = [
        check_result(
            "bronze_to_silver",
            "unique_id",
            F.count("*") - F.count_distinct("transaction_id"),
        ),
        check_result(
            "bronze_to_silver",
            "null_rate",
            null_rate,
            null_rate.isNull() | (null_rate < limits.null_rate_below),
        ),
    ]
    return compute_summary_rows(silver, checks)


def check_result(
    stage: str, name: str, observed: Column, passed: Column | None = None
) -> dict[str, Column]:
    """Build one row of a check report. By default, the check passes only if ``observed`` is zero."""
    return {
        "stage": F.lit(stage),
        "check_name": F.lit(name),
        "observed": observed.cast("double"),
        "passed": null_as_false(observed == 0 if passed is None else passed),
    }
