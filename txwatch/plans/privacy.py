"""Masked extracts, row-level security and the right to erasure."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.stats import null_as_false
from txwatch.functions.time import timestamp_literal
from txwatch.jobs import layers, privacy
from txwatch.operators.history_rules import ImpossibleTravel
from txwatch.operators.privacy import filter_by_grants
from txwatch.sources.inputs import Inputs, stream_parquet
from txwatch.sources.lake import Lake
from txwatch.streaming import history
from txwatch.streaming.lateness import append_end_sentinel
from txwatch.streaming.sinks import run
from txwatch.workspace import create_scratch_dir, short_lived, write_scratch


def mask_pii(spark: SparkSession, sf_dir: str, salt: str = "example-salt") -> DataFrame:
    """Write and return a PII-masked extract of the payments. Pass a secret ``salt`` outside of testing."""
    return privacy.write_masked_extract(
        Inputs(spark, sf_dir).read("transactions"), salt, Lake.fresh(spark)
    )


def entitled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that each reader is authorized to access."""
    inputs = Inputs(spark, sf_dir)
    transactions = inputs.read("transactions").select(
        "transaction_id", "account_id", "amount", "currency", "location_country"
    )
    return filter_by_grants(transactions, inputs.read("reader_grants"))


def erase_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the erasure requests and count the remaining rows per table and account."""
    inputs = Inputs(spark, sf_dir)
    tables = {name: inputs.read(name) for name in privacy.PERSONAL_TABLES}
    purged_tables = privacy.erase(
        tables, inputs.read("erasure_requests"), Lake.fresh(spark)
    )
    retained_dfs = (
        df.select(F.lit(name).alias("table_name"), "account_id")
        for name, df in purged_tables.items()
    )
    return (
        reduce(DataFrame.union, retained_dfs)
        .groupBy("table_name", "account_id")
        .agg(F.count("*").alias("rows_kept"))
    )


@short_lived()
def erase_across_lake(
    spark: SparkSession,
    sf_dir: str,
    stop_at: date = date(2025, 1, 1),
    first_requests_until: date = date(2024, 8, 1),
) -> DataFrame:
    """Run erasure twice while the impossible-travel stream is stopped, resume it, and return the lake's remaining rows."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    landing_dir = create_scratch_dir(spark, "inbox")
    transactions = inputs.read("transactions")
    requests = inputs.read("erasure_requests")

    def run_travel_stream(new_transactions: DataFrame) -> None:
        write_scratch(new_transactions, landing_dir)
        stream = stream_parquet(spark, landing_dir.path, transactions.schema)
        run(history.history_rule_sink(stream, lake, [ImpossibleTravel()]), lake)

    is_before_stop = F.col("ingested_at") < timestamp_literal(stop_at)
    is_first_batch = null_as_false(
        F.col("requested_at") < timestamp_literal(first_requests_until)
    )
    layers.run_layers(inputs.read("raw_messages"), inputs.read("accounts"), lake)
    run_travel_stream(transactions.where(is_before_stop))
    for request_filter in (is_first_batch, ~is_first_batch):
        privacy.erase_in_place(requests.where(request_filter), Lake(spark, lake.root))
    run_travel_stream(append_end_sentinel(transactions.where(~is_before_stop)))

    tables = {
        "bronze": layers.BRONZE_MESSAGES,
        "quarantine": layers.REJECTED_MESSAGES,
        "silver": layers.SILVER_MESSAGES,
        "alerts": layers.MESSAGE_ALERTS,
        "travel": history.RULE_FINDINGS,
    }
    tagged_dfs = (
        lake.read(table).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(
        "table_name", "transaction_id", "account_id", "previous_id"
    )
