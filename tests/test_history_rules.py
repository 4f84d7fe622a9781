import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    column,
    collect_transaction_ids,
    collect_rows,
)
from tests.records import ABUJA, ACCRA, DAY, HOUR, MINUTE, NULL_POSITION, payment, table
from txwatch.functions.aggregates import MAX, SUM
from txwatch.operators.history_rules import (
    AmountAnomaly,
    HighVelocity,
    ImpossibleTravel,
    apply_history_rules,
)
from txwatch.operators.lookback import BUSY_ROWS_SETTING
from txwatch.operators.rules import with_event_time
from txwatch.operators.running import (
    SLICE_ROWS_SETTING,
    FrameExtent,
    RunningAggregate,
    with_running_aggregates,
)
from txwatch.workspace import materialize


@pytest.fixture(params=["quiet", "busy"])
def judge(request, spark, setting):
    """Return a callable that applies a rule, either with no hot keys or with every account sliced as a hot key."""
    if request.param == "busy":
        setting(BUSY_ROWS_SETTING, 1)
        setting(SLICE_ROWS_SETTING, 2)
    return lambda rule, rows: materialize(
        apply_history_rules(with_event_time(table(spark, rows)), [rule])
    )


def make_payment_series(
    account_id: str, times: list[float], **columns: list
) -> list[dict]:
    """Build payments for one account, using the account ID plus an index as the transaction ID."""
    return [
        payment(
            f"{account_id}{n}",
            at,
            account_id=account_id,
            **{name: values[n] for name, values in columns.items()},
        )
        for n, at in enumerate(times)
    ]


def test_velocity_window_is_inclusive_and_counts_tied_timestamps(judge):
    times = [n * MINUTE for n in range(6)]
    rows = [
        *make_payment_series("spaced", times),
        *make_payment_series("slower", [*times[:5], times[5] + 1e-6]),
        *make_payment_series("burst", [0] * 6),
        payment("nobody", account_id=None),
        payment("never", account_id="burst", timestamp=None),
    ]
    result_df = judge(HighVelocity(), rows)
    assert collect_transaction_ids(result_df.where("high_velocity")) == {
        "spaced5",
        *(f"burst{n}" for n in range(6)),
    }
    counts = column(result_df, "velocity_count")
    assert [counts[txn_id] for txn_id in ("slower5", "burst0", "nobody", "never")] == [
        5,
        6,
        0,
        0,
    ]


def test_travel_is_measured_from_previous_payment_with_coordinates(judge):
    rows = [
        payment("lagos"),
        payment("unplaced", MINUTE, **NULL_POSITION),
        payment("abuja", 2 * HOUR - 1e-6, **ABUJA),
        payment("back", 4 * HOUR - 1e-6),
        payment("close", 4 * HOUR, **ACCRA),
        payment("same instant", 4 * HOUR, latitude=-5.6, longitude=179.8),
    ]
    result_df = judge(ImpossibleTravel(), rows)
    flagged_df = result_df.where("geo_impossible")
    assert column(flagged_df, "previous_id") == {
        "abuja": "lagos",
        "same instant": "close",
    }
    assert column(flagged_df, "distance_km") == pytest.approx(
        {"abuja": 536, "same instant": 20_015}, abs=1
    )
    assert collect_transaction_ids(result_df.where("distance_km IS NULL")) == {
        "lagos",
        "unplaced",
    }


def test_z_score_boundary_cases(judge):
    rows = [
        *make_payment_series(
            "limit", [0, 1, 2, 3, 3], amount=[90.0, 100.0, 110.0, 130.0, 130.01]
        ),
        *make_payment_series(
            "flat", [n * 4 * DAY for n in range(8)], amount=[0.1] * 7 + [500.0]
        ),
        *make_payment_series(
            "giant",
            [0, DAY, 2 * DAY, 30 * DAY, 30 * DAY + 1e-6],
            amount=[9e11, 1.01, 1.02, 1.03, 1.06],
        ),
    ]
    result_df = judge(AmountAnomaly(), rows)
    assert column(result_df.where("amount_anomaly"), "z_score") == pytest.approx(
        {"limit4": 3.001, "giant4": 4}
    )
    assert column(result_df, "z_score")["flat7"] is None
    assert column(result_df, "history_count")["giant3"] == 3


def test_z_scores_match_brute_force(judge):
    rng = random.Random(1)
    times = [rng.randrange(200) * 12 * HOUR for _ in range(300)]
    amounts = [rng.lognormvariate(5, 3) for _ in times]
    expected = {}
    for n, event_time in enumerate(times):
        history = [
            amount
            for at, amount in zip(times, amounts)
            if event_time - 30 * DAY <= at < event_time
        ]
        expected[f"a{n}"] = (
            (amounts[n] - statistics.mean(history)) / statistics.stdev(history)
            if len(history) > 1
            else None
        )
    assert column(
        judge(AmountAnomaly(), make_payment_series("a", times, amount=amounts)),
        "z_score",
    ) == pytest.approx(expected)


@pytest.mark.parametrize("instants", [1, 7, 10_000])
def test_hot_key_is_split_across_partitions_without_changing_aggregates(
    spark, setting, instants
):
    setting(SLICE_ROWS_SETTING, 10)
    rng = random.Random(instants)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.randrange(instants), n)
        for n in range(1_200)
    ]
    aggregates = {
        "through": RunningAggregate(SUM, F.col("n")),
        "before": RunningAggregate(SUM, F.col("n"), FrameExtent.BEFORE),
        "following": RunningAggregate(
            MAX, F.col("n"), FrameExtent.PRECEDING, backwards=True
        ),
    }
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at long, n long"),
        ["key"],
        ["at", "n"],
        aggregates,
    )

    def compute_expected_row(key, at, n):
        key_rows = [row[1:] for row in rows if row[0] == key]
        earlier_values = [value for time, value in key_rows if time < at]
        return {
            "n": n,
            "through": sum(value for time, value in key_rows if time <= at),
            "before": sum(earlier_values) if earlier_values else None,
            "following": max(
                (value for time, value in key_rows if (time, value) > (at, n)),
                default=None,
            ),
        }

    assert_same_rows(
        collect_rows(result_df.select("n", *aggregates)),
        [compute_expected_row(*row) for row in rows],
    )
    assert max(map(len, result_df.rdd.glom().collect())) < len(rows) / 3


def test_hot_key_slicing_scales_to_many_shuffle_partitions(spark, setting):
    setting(SLICE_ROWS_SETTING, 4)
    setting("spark.sql.shuffle.partitions", 600)
    ranked_df = with_running_aggregates(
        spark.range(20_000), [], ["id"], {"rank": RunningAggregate(SUM, F.lit(1))}
    )
    assert tuple(
        ranked_df.agg(
            F.count("*"), F.bool_and(F.col("rank") == F.col("id") + 1)
        ).first()
    ) == (20_000, True)
