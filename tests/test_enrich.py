import math
import random

import pytest

from tests.compare import column
from tests.records import payment, table
from txwatch import workspace
from txwatch.operators.enrich import PlaceIndex, with_merchant

# (latitude, longitude, relative width) for a city, the antimeridian, both poles and the origin.
REGIONS = [(6.5, 3.4, 0.2), (-17, 180, 1), (90, 0, 180), (-89.8, 0, 180), (0, 0, 1)]


def great_circle_km(a: dict, b: dict) -> float:
    def to_unit_vector(point):
        lat = math.radians(point["latitude"])
        lon = math.radians(point["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_nearest_place_matches_brute_force_in_all_regions(
    spark, setting, monkeypatch, broadcast
):
    if not broadcast:
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(workspace, "SURELY_SMALL_BYTES", 0)
        monkeypatch.setattr(workspace, "BROADCAST_MAX_ROWS", 0)
    rng = random.Random(2)

    def sample_point(spread: float) -> dict:
        latitude, longitude, width = rng.choice(REGIONS)
        return {
            "latitude": max(-89.99, min(89.99, latitude + rng.gauss(0, spread / 2))),
            "longitude": (longitude + rng.gauss(0, spread * width) + 180) % 360 - 180,
        }

    places = [{"place_id": n, **sample_point(0.5)} for n in range(200)]
    rows = [payment(str(n), **sample_point(1)) for n in range(1_000)]
    expected = {}
    for row in rows:
        distance_km, place_id = min(
            (great_circle_km(row, place), place["place_id"]) for place in places
        )
        expected[row["transaction_id"]] = place_id if distance_km <= 50 else None

    enriched_df = PlaceIndex.build(table(spark, places, "places")).with_place(
        table(spark, rows)
    )
    assert column(enriched_df, "place_id") == expected
    assert 100 < list(expected.values()).count(None) < 900


def test_merchant_lookup_ignores_case_and_surrounding_spaces(spark):
    merchants = [
        {"merchant_id": n, "merchant_name": name}
        for n, name in enumerate([" ", "CAFÉ X ", "Café X", None])
    ]
    expected_ids = {
        "café x": 1,
        "  Café X": 1,
        "Cafe X": None,
        "Café  X": None,
        " ": None,
        None: None,
    }
    df = table(spark, [payment("t", merchant_name=name) for name in expected_ids])
    assert (
        column(
            with_merchant(df, table(spark, merchants, "merchants")),
            "merchant_id",
            by="merchant_name",
        )
        == expected_ids
    )
