"""Tests for the tables and files that batch jobs write to the lake, beyond each predefined query's result."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    column,
    collect_transaction_ids,
    collect_rows,
)
from tests.records import DAY, as_json, payment, table, write_inputs
from txwatch.config import QualityLimits
from txwatch.jobs import bronze, gold, privacy, quality, silver
from txwatch.jobs.daily import run_daily
from txwatch.operators.star import StarSchema
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import SILVER, Table
from txwatch.sources.warehouse import CatalogWarehouse, default_warehouse


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Inputs:
    return Inputs(spark, str(data_dir / "sf0.001"))


def read_column_by_file(directory: str, column_name: str) -> list[list]:
    """Return a column's values per Parquet file under ``directory``, including files no table references."""
    return [
        pq.ParquetFile(file).read()[column_name].to_pylist()
        for file in Path(directory).rglob("*.parquet")
    ]


def test_silver_keeps_first_complete_record_and_quarantines_incomplete_rows(
    spark, sample, lake
):
    rows = [
        payment("a", amount=None, timestamp="soon"),
        payment(" a\t", delay=2, amount=1.005, currency=" ngn"),
        payment("a", delay=3),
        payment("\n"),
    ]
    lookups = sample.read("places"), sample.read("merchants")
    (silver_row,) = collect_rows(
        silver.build_silver(table(spark, rows), *lookups, lake)
    )
    assert (
        silver_row["transaction_id"],
        str(silver_row["amount"]),
        silver_row["currency"],
    ) == ("a", "1.01", "NGN")
    reasons = column(lake.read(silver.INCOMPLETE), "reasons")
    assert reasons == {
        "a": "missing_amount,missing_event_time",
        "\n": "missing_transaction_id",
    }

    with pytest.raises(quality.ChecksFailed, match="null_rate"):
        silver.build_silver(
            table(spark, [payment("b")]),
            *lookups,
            lake,
            QualityLimits(null_rate_below=0),
        )
    assert collect_rows(lake.read(SILVER)) == [silver_row]


def test_status_upsert_is_order_independent_and_preserves_unaffected_files(spark, lake):
    status_table = lake.table(silver.STATUSES)
    initial_files = set(
        silver.upsert_statuses(
            table(spark, [payment(f"b{n}") for n in range(200)]), status_table
        ).files()
    )
    silver.upsert_statuses(
        table(spark, [payment("a", delay=90 * DAY, status=None)]), status_table
    )
    older_df = table(spark, [payment("a", status="PENDING"), payment("c")])
    current_files = set(silver.upsert_statuses(older_df, status_table).files())
    assert column(status_table.read(current_files - initial_files), "status") == {
        "a": None,
        "c": "SUCCESS",
    }
    assert column(status_table.read(), "first_seen")["a"] == payment("a")["ingested_at"]
    assert (
        initial_files
        < current_files
        == set(silver.upsert_statuses(older_df, status_table).files())
    )


def test_gold_tables_account_for_every_payment(sample, lake):
    transactions_df = sample.read("transactions")
    gold.build_gold(transactions_df, sample.read("accounts"), lake)
    valid_count = (
        transactions_df.select("transaction_id").distinct().count()
        - lake.read(gold.INVALID_PAYMENTS).count()
    )
    for table_name in (
        gold.HOURLY_AGGREGATES,
        gold.DAILY_AGGREGATES,
        gold.REGULATORY_REPORTS,
    ):
        assert lake.read(table_name).agg(F.sum("txn_count")).first()[0] == valid_count
    assert (
        lake.read(gold.RISK_SCORES)
        .agg(F.bool_and(F.col("risk_30d").between(0, 1)))
        .first()[0]
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    counts = gold.DailyCounts(lake)
    counts.add(table(spark, [payment("a"), payment("b", DAY)]))
    files_before = set(counts.read().inputFiles())
    batch_df = table(
        spark, [payment("a", delay=9 * DAY), payment("late", DAY, delay=8 * DAY)]
    )
    counts.add(batch_df)
    files_after = set(counts.read().inputFiles())
    counts.add(batch_df)
    assert ["2025-01-10" in file for file in files_before & files_after] == [True]
    assert set(counts.read().inputFiles()) == files_after
    assert column(counts.read(), "txn_count", by="transaction_date") == {
        date(2025, 1, 10): 1,
        date(2025, 1, 11): 2,
    }


def test_refresh_recovers_from_failure_without_double_counting(
    spark, lake, monkeypatch
):
    gold.DailyCounts(lake).add(table(spark, [payment("a")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_partitions", lambda *_: 1 / 0)
        gold.DailyCounts(lake).add(table(spark, [payment("b")]))
    gold.DailyCounts(lake).add(table(spark, [payment("b"), payment("c")]))
    assert column(lake.read(gold.DAILY_COUNTS), "txn_count", by="transaction_date") == {
        date(2025, 1, 10): 3
    }


def test_daily_run_recomputes_up_to_29_days_after_late_payment(spark, lake, tmp_path):
    lookups = Inputs(
        spark, write_inputs(tmp_path / "inputs", accounts=[{"account_id": "ACC1"}])
    )
    existing_rows = [payment("day 29", 29 * DAY), payment("day 30", 30 * DAY)]
    new_rows = [
        payment("late", delay=40 * DAY, amount=0.5),
        payment("day 30 ", 30 * DAY, delay=10 * DAY, amount=0.5),
        payment("incomplete", 40 * DAY, amount=None),
        payment("stranger", 40 * DAY, account_id="ACC9"),
    ]
    bronze.overwrite_bronze(
        table(spark, existing_rows + new_rows), lake, bronze.ARRIVAL_DATE_LAYOUT
    )
    run_date = date(2025, 2, 19)
    assert bronze.read_by_arrival_date(lake, run_date, run_date).count() == len(
        new_rows
    )

    def list_files() -> set[Path]:
        return set(Path(lake.root).rglob("*.parquet"))

    run_daily(lake, lookups, date.min, date(2025, 2, 18))
    files_before = list_files()
    with pytest.raises(quality.ChecksFailed):
        run_daily(
            lake, lookups, run_date, run_date, quality=QualityLimits(null_rate_below=0)
        )
    assert list_files() == files_before
    run_daily(lake, lookups, run_date, run_date)
    files_after = list_files()
    run_daily(lake, lookups, run_date, run_date)

    assert list_files() == files_after
    assert [file.parts[-3:-1] for file in files_before - files_after] == [
        ("customer_risk_scores", "transaction_date=2025-02-08")
    ]
    risk_df = lake.read(gold.RISK_SCORES).select(
        "transaction_date", "txn_count_30d", "risk_points_30d", "last_arrival"
    )
    assert sorted(map(tuple, risk_df.collect())) == [
        (date(2025, 1, 10), 1, 2, run_date),
        (date(2025, 2, 8), 2, 2, run_date),
        (date(2025, 2, 9), 2, 0, date(2025, 2, 9)),
    ]
    assert column(lake.read(silver.INCOMPLETE), "reasons") == {
        "incomplete": "missing_amount"
    }
    assert column(lake.read(gold.INVALID_PAYMENTS), "reasons") == {
        "stranger": "unknown_account"
    }
    for table_name in (
        gold.HOURLY_AGGREGATES,
        gold.DAILY_AGGREGATES,
        gold.REGULATORY_REPORTS,
    ):
        assert lake.read(table_name).agg(F.sum("txn_count")).first()[0] == 3


def test_initial_load_does_not_materialize_extra_copy_of_payments(
    spark, lake, tmp_path, whole_rows_stored
):
    lookups = Inputs(
        spark, write_inputs(tmp_path / "inputs", accounts=[{"account_id": "ACC1"}])
    )
    rows = [
        payment("a"),
        payment(" a", delay=2, amount=0.5),
        payment("b", DAY),
        payment("c", account_id="ACC9"),
    ]
    bronze.overwrite_bronze(table(spark, rows), lake, bronze.ARRIVAL_DATE_LAYOUT)
    run_daily(lake, lookups, date.min, date.max)
    assert column(lake.read(SILVER), "amount") == {"a": 100, "b": 100, "c": 100}
    counts = column(lake.read(gold.RISK_SCORES), "txn_count_30d", by="transaction_date")
    assert counts == {date(2025, 1, 10): 1, date(2025, 1, 11): 2}
    assert column(lake.read(gold.INVALID_PAYMENTS), "customer_name") == {
        "c": "Test Holder"
    }
    assert sum(whole_rows_stored) == 0


def test_clustered_file_count_scales_inversely_with_target_size(spark, lake):
    df = spark.range(40_000).selectExpr(
        "date_from_unix_date(int(id % 300)) AS transaction_date", "id AS account_id"
    )
    n_large_files, n_small_files = (
        len(gold.write_clustered(df, lake, "z", size).inputFiles())
        for size in (20_000, 5_000)
    )
    assert n_large_files > gold.MIN_CLUSTERED_FILES and n_small_files == pytest.approx(
        4 * n_large_files, abs=4
    )


def test_clustered_files_are_sorted_and_do_not_overlap(sample, lake):
    gold.cluster_scored_payments(sample.read("transactions"), lake)
    z_values_by_file = sorted(read_column_by_file(lake.root, "z_value"))
    assert len(z_values_by_file) >= 4
    assert all(values == sorted(values) for values in z_values_by_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(z_values_by_file)
    )


def test_report_is_partitioned_by_month_with_default_partition_for_null_dates(
    spark, lake
):
    gold.dispatch_report(table(spark, [payment("gone", -60 * DAY)]), lake)
    gold.dispatch_report(
        table(spark, [payment("a"), payment("b", DAY), payment("c", timestamp=None)]),
        lake,
    )
    partitions = sorted(
        directory.name
        for directory in Path(lake.path(gold.DISPATCHED_REPORTS)).glob("*/")
    )
    assert partitions == [
        "report_month=2025-01-01",
        "report_month=__HIVE_DEFAULT_PARTITION__",
    ]


@pytest.mark.parametrize("kind", ["database", "catalog"])
def test_warehouse_load_overwrites_and_stale_data_fails_reconciliation(
    spark, lake, kind
):
    """The database is embedded in the test process and does not listen on a port."""
    warehouse = (
        CatalogWarehouse(spark, lake.root, "copy")
        if kind == "catalog"
        else default_warehouse(spark, "copy")
    )
    currencies = ["NGN", "NGN ", "ngn", "", None]
    stale_sync = gold.WarehouseSync(table(spark, [payment("a", amount=5.0)]), warehouse)
    fresh_sync = gold.WarehouseSync(
        table(spark, [payment(str(code), currency=code) for code in currencies]),
        warehouse,
    )
    stale_sync.load()
    with pytest.raises(quality.ChecksFailed):
        quality.enforce_checks(fresh_sync.checks())
    fresh_sync.load()
    assert column(fresh_sync.reconcile(), "reconciled", by="currency") == dict.fromkeys(
        currencies, True
    )


def test_counts_orphaned_fact_rows(spark, sample, lake):
    df = table(spark, [payment("a"), payment("b", account_id=None)])
    star = gold.build_star(df, sample.read("accounts"), sample.read("merchants"), lake)
    star_with_orphans = StarSchema(
        star.facts, star.accounts.where("is_listed"), star.merchants, star.risks
    )
    assert star_with_orphans.orphan_counts() == {
        "account_id": 1,
        "merchant_id": 0,
        "risk_score": 0,
    }


def test_retention_deletes_expired_rows_from_all_files(spark, lake):
    rows = [
        payment("edge", -90 * DAY),
        payment("old", -91 * DAY, delay=91 * DAY),
        payment("ahead", 400 * DAY),
        payment("undated", timestamp=None),
        payment("old and undated", -91 * DAY, timestamp=None),
    ]
    bronze.overwrite_bronze(
        table(
            spark, [*rows, payment("year 10000", timestamp="9999-12-31T23:59:59-05:00")]
        ),
        lake,
    )
    for _ in range(2):
        bronze.delete_expired_rows(bronze.bronze_table(lake), as_of=date(2025, 1, 10))
        assert set().union(*read_column_by_file(lake.root, "transaction_id")) == {
            "edge",
            "ahead",
            "undated",
            "year 10000",
        }


def test_compaction_uses_target_file_size_and_preserves_rows(sample, lake):
    transactions_df = sample.read("transactions").where(
        "ingested_at >= '2025-02-01 00:00:00Z'"
    )
    monthly_table = bronze.append_daily_loads(
        transactions_df, bronze.monthly_table(lake)
    )
    stats_before = bronze.files_by_month(monthly_table).first()
    assert all(
        len({ts.date() for ts in timestamps}) == 1
        for timestamps in read_column_by_file(lake.root, "ingested_at")
    )
    for target_bytes, expected_file_count in [
        (stats_before.bytes // 2 + 1, 2),
        (bronze.TARGET_FILE_BYTES, 1),
    ]:
        bronze.compact(monthly_table, target_bytes)
        assert (
            stats_before.files
            > len(monthly_table.read().inputFiles())
            == expected_file_count
        )
        assert_same_rows(
            collect_rows(monthly_table.read().drop("load_month")),
            collect_rows(transactions_df),
        )


def test_versioned_loads_write_only_columns_in_their_schema_version(spark, lake):
    feed_rows = [
        {
            "schema_version": n,
            "payload": as_json(payment(f"v{n}"), auth_method="PIN", fee=2),
        }
        for n in (1, 2, 3)
    ]
    loads_df = bronze.append_versioned_loads(
        table(spark, feed_rows, "channel_feeds"), lake
    )
    assert column(loads_df, "fee") == {"v1": None, "v2": None, "v3": 2.0}
    assert {
        len(pq.read_schema(file)) for file in Path(lake.root).rglob("*.parquet")
    } == {19, 20, 21}


def test_quality_gate_quarantines_entire_failed_load_without_blocking_others(
    spark, lake
):
    quality.apply_load_quality_gate(
        table(spark, [payment("a"), payment("b", amount=0.0), payment("a", DAY)]), lake
    )
    assert collect_transaction_ids(lake.read(quality.HELD_LOADS)) == {"a", "b"}
    assert column(lake.read(quality.PASSED_LOADS), "load_date") == {
        "a": date(2025, 1, 11)
    }


def test_erasure_deletes_requested_accounts_from_all_files(spark, lake):
    tables = {
        "transactions": table(
            spark,
            [payment("t", account_id=a) for a in ("ACC1", " acc1", "ACC2", " ", None)],
        )
    }
    requests_df = table(
        spark,
        [{"account_id": a} for a in ("Acc1 ", "ACC1", "", None)],
        "erasure_requests",
    )
    for _ in range(2):
        assert privacy.erase(tables, requests_df, lake)["transactions"].count() == 3
        assert set().union(*read_column_by_file(lake.root, "account_id")) == {
            "ACC2",
            " ",
            None,
        }
    privacy.erase(
        tables,
        requests_df.union(table(spark, [{"account_id": "ACC2"}], "erasure_requests")),
        lake,
    )
    assert set().union(*read_column_by_file(lake.root, "account_id")) == {" ", None}


def test_erasure_in_later_run_preserves_unaffected_files_and_reports_undeleted_files(
    spark, lake, later_run
):
    payments_table = lake.table("payments").append(
        table(spark, [payment("other", account_id="ACC2")]).coalesce(1)
    )
    (unaffected_file,) = payments_table.files()
    payments_table.append(
        table(spark, [payment("gone"), payment("neighbour", account_id=None)]).coalesce(
            1
        )
    )
    requests_df = table(spark, [{"account_id": "acc1"}], "erasure_requests")
    later_run()
    privacy.erase_in_place(requests_df, lake)
    assert (
        collect_transaction_ids(spark.read.parquet(lake.path("payments")))
        == {"other", "neighbour"}
        and unaffected_file in payments_table.files()
    )
    assert collect_transaction_ids(
        spark.read.parquet(*privacy.lingering_files(requests_df, lake))
    ) == {"gone", "neighbour"}
