import pytest

from tests.compare import column
from tests.records import payment, table
from txwatch.operators.rings import device_rings, compute_exposure_hops
from txwatch.operators.rules import with_risk


def make_shared_device_chain(prefix: str, size: int) -> list[dict]:
    """Build payments for a chain of accounts, each sharing one device with the next."""
    return [
        payment("t", account_id=f"{prefix}{n:03}", device_id=f"{prefix}{n + d}")
        for n in range(size)
        for d in (0, 1)
    ]


def test_rings_span_long_chains_and_high_degree_devices(spark):
    rows = [
        *make_shared_device_chain("long", 300),
        *(
            payment("t", account_id=f"crowd{n:03}", device_id="kiosk")
            for n in range(500)
        ),
        *(
            payment("t", account_id=account, device_id=" ")
            for account in ("long007", "crowd007", "loner")
        ),
        *(
            payment("t", account_id=" ", device_id=device)
            for device in ("kiosk", "long1")
        ),
        payment("t", account_id="long123", device_id=None, amount=0.5),
    ]
    rings_df = (
        device_rings(with_risk(table(spark, rows)))
        .groupBy("ring_id", "ring_size", "suspect_accounts")
        .count()
    )
    assert sorted(map(tuple, rings_df.collect())) == [
        ("crowd000", 500, 0, 500),
        ("long000", 300, 1, 300),
    ]


def test_exposure_reports_nearest_source_and_breaks_ties_by_account_id(spark):
    sources_df = spark.createDataFrame(
        [("a000",), ("a006",), ("a006",), ("alone",), (" ",)], ["account_id"]
    )
    exposure_df = compute_exposure_hops(
        table(
            spark,
            make_shared_device_chain("a", 9) + make_shared_device_chain("apart", 2),
        ),
        sources_df,
    )
    expected_hops = {f"a{n:03}": min(n, abs(n - 6)) for n in range(9)}
    assert column(exposure_df, "hops", by="account_id") == expected_hops | {"alone": 0}
    nearest_source = column(exposure_df, "source_account", by="account_id")
    assert (
        nearest_source["a003"],
        nearest_source["a004"],
        nearest_source["alone"],
    ) == ("a000", "a006", "alone")


@pytest.mark.parametrize(
    "task_links",
    [200_000, 600],
    ids=["in one task", "hop by hop until the ring is small"],
)
def test_exposure_traverses_chain_of_300_accounts(spark, task_links):
    hub_payments = [
        payment("t", account_id=f"crowd{n}", device_id="long1") for n in range(200)
    ]
    sources_df = table(spark, [{"account_id": "long000"}], "accounts")
    exposure_df = compute_exposure_hops(
        table(spark, make_shared_device_chain("long", 300) + hub_payments),
        sources_df,
        task_links,
    )
    expected_hops = {f"long{n:03}": n for n in range(300)} | {
        f"crowd{n}": 1 for n in range(200)
    }
    assert column(exposure_df, "hops", by="account_id") == expected_hops
