"""Graph analysis of accounts linked by shared devices.

Accounts are linked through the device rather than pairwise, so the number of edges grows linearly
with the number of accounts that share a device.
"""

import math
from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.text import is_not_blank
from txwatch.operators.graph import connected_components
from txwatch.sources.files import Location
from txwatch.workspace import (
    broadcast_if_small,
    materialize,
    create_scratch_dir,
    distribute_library,
    write_scratch,
)

_REACHED_SCHEMA = "account_id string, hops int, source_account string"
_HOPS_BETWEEN_SPLITS = 6


def device_links(transactions: DataFrame) -> DataFrame:
    """Return one row per account and shared device, with the device's lowest account ID as ``first_account``."""
    valid_transactions = transactions.where(
        is_not_blank("account_id") & is_not_blank("device_id")
    )
    account_devices = materialize(
        valid_transactions.select("account_id", "device_id").distinct()
    )
    shared_devices = (
        account_devices.groupBy("device_id")
        .agg(F.min("account_id").alias("first_account"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    return account_devices.join(broadcast_if_small(shared_devices), "device_id")


def device_rings(transactions: DataFrame) -> DataFrame:
    """Return accounts in rings (connected components) of two or more, with the ring's ID, size and suspect account count."""
    links = device_links(transactions).select(
        F.col("account_id").alias("a"), F.col("first_account").alias("b")
    )
    suspect_accounts = (
        transactions.where("is_fraud_suspect")
        .select("account_id", "is_fraud_suspect")
        .distinct()
    )
    members = materialize(
        connected_components(links)
        .withColumnRenamed("node", "account_id")
        .join(suspect_accounts, "account_id", "left")
    )
    rings = members.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.count("is_fraud_suspect").alias("suspect_accounts"),
    )
    return members.join(broadcast_if_small(rings), "component").select(
        "account_id", *rings.columns[1:]
    )


def compute_exposure_hops(
    transactions: DataFrame, sources: DataFrame, links_per_task: int = 200_000
) -> DataFrame:
    """Compute ``hops`` to the nearest source for each account reachable from ``sources`` through shared devices.

    Rings with up to ``links_per_task`` links are searched within a single task, regardless of depth. Larger rings use
    a distributed breadth-first search, one hop at a time, pruning visited links until they split into small rings.
    """
    spark = transactions.sparkSession
    links = materialize(device_links(transactions).drop("accounts"))
    output_dir = create_scratch_dir(spark, "reached")
    source_ids = (
        sources.where(is_not_blank("account_id")).select("account_id").distinct()
    )
    frontier = broadcast_if_small(
        source_ids.selectExpr("account_id", "0 AS hops", "account_id AS source_account")
    )
    for hops in count():
        write_scratch(frontier, output_dir)
        if hops % _HOPS_BETWEEN_SPLITS == 0:
            links = _search_small_rings(links, frontier, links_per_task, output_dir)
        if links.isEmpty() or frontier.isEmpty():
            return spark.read.schema(_REACHED_SCHEMA).parquet(output_dir.path)
        devices = broadcast_if_small(
            _min_source_per_key(links.join(frontier, "account_id"), "device_id")
        )
        neighbors = links.join(devices, "device_id").join(
            frontier, "account_id", "left_anti"
        )
        frontier = broadcast_if_small(
            _min_source_per_key(neighbors, "account_id").withColumn(
                "hops", F.lit(hops + 1)
            )
        )
        links = materialize(links.join(devices, "device_id", "left_anti"))


def _min_source_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("source_account").alias("source_account"))


def _search_small_rings(
    links: DataFrame, frontier: DataFrame, links_per_task: int, output_dir: Location
) -> DataFrame:
    """Search small rings from ``frontier``, append the results to ``output_dir`` and return the large rings' links."""
    spark = links.sparkSession
    components = connected_components(
        links.selectExpr("account_id AS a", "first_account AS b")
    )
    component_links = materialize(
        links.join(components.withColumnRenamed("node", "account_id"), "account_id")
    )
    large_rings = broadcast_if_small(
        component_links.groupBy("component")
        .count()
        .where(F.col("count") > links_per_task)
    )
    num_buckets = max(math.ceil(component_links.count() / links_per_task), 1)
    small_ring_links = component_links.join(large_rings, "component", "left_anti").join(
        frontier, "account_id", "left"
    )
    distribute_library(spark)
    by_bucket = small_ring_links.groupBy(
        F.pmod(F.xxhash64("component"), F.lit(num_buckets))
    )
    write_scratch(
        by_bucket.applyInPandas(_breadth_first_search, _REACHED_SCHEMA), output_dir
    )
    return component_links.join(large_rings, "component", "left_semi").drop("component")


def _breadth_first_search(links: pd.DataFrame) -> pd.DataFrame:
    """Return accounts newly reached from those with non-null ``hops``. Sources are sorted, so the lowest ID wins ties."""
    devices_by_account = defaultdict(list)
    accounts_by_device = defaultdict(list)
    for account, device in zip(links.account_id, links.device_id):
        devices_by_account[account].append(device)
        accounts_by_device[device].append(account)
    frontier = (
        links[["account_id", "hops", "source_account"]]
        .dropna()
        .drop_duplicates()
        .sort_values("source_account")
    )
    queue = list(frontier.itertuples(index=False, name=None))
    visited = set(frontier.account_id)
    for account, hops, source in queue:
        for neighbor in (
            neighbor
            for device in devices_by_account[account]
            for neighbor in accounts_by_device.pop(device, ())
        ):
            if neighbor not in visited:
                visited.add(neighbor)
                queue.append((neighbor, hops + 1, source))
    return pd.DataFrame(queue[len(frontier) :], columns=frontier.columns)
