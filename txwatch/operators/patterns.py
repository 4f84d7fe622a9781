"""Detection of fraud patterns that span multiple payments from one account.

Each function takes a persisted table of deduplicated payments and returns the payments that complete the pattern.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import DISTINCT, MAX, MIN, SUM
from txwatch.functions.geo import has_position
from txwatch.functions.text import strip_to_null
from txwatch.operators.enrich import PlaceIndex, distance_to_place
from txwatch.operators.history_rules import PAYMENT_KEY
from txwatch.operators.lookback import Measure, with_lookback_measures
from txwatch.operators.running import FrameExtent
from txwatch.workspace import broadcast_if_small


def cross_border_payments(
    payments: DataFrame, lookback: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find payments whose account paid in multiple countries less than ``lookback`` apart. Coordinates are not required."""
    country = F.col("country")
    payment_countries = payments.select(
        *PAYMENT_KEY, F.upper(strip_to_null("location_country")).alias("country")
    )
    window_duration = lookback - timedelta.resolution
    measures = {
        "txn_count": Measure(SUM, F.lit(1), FrameExtent.THROUGH, window_duration),
        "visited": Measure(DISTINCT, country, FrameExtent.THROUGH, window_duration),
    }
    return (
        with_lookback_measures(payment_countries.where(country.isNotNull()), measures)
        .where(F.size("visited") >= 2)
        .select(
            *PAYMENT_KEY,
            "txn_count",
            F.size("visited").alias("country_count"),
            F.array_join(F.sort_array("visited"), ",").alias("countries"),
        )
    )


def cashouts_after_probes(
    payments: DataFrame, lookback: timedelta = timedelta(hours=1), min_probes: int = 3
) -> DataFrame:
    """Find over-limit payments that follow a series of small card-testing payments, a sign of stolen-card cash-out."""
    is_probe = F.col("card_testing_flag")
    is_cashout = F.col("high_amount_flag")
    probe_time = F.when(is_probe, F.col("event_time"))
    measures = {
        "probe_count": Measure(SUM, F.when(is_probe, 1), FrameExtent.BEFORE, lookback),
        "first_probe": Measure(MIN, probe_time, FrameExtent.BEFORE, lookback),
        "last_probe": Measure(MAX, probe_time, FrameExtent.BEFORE),
    }
    candidates = payments.where(is_probe | is_cashout).select(
        *PAYMENT_KEY, "amount", is_probe, is_cashout
    )
    return (
        with_lookback_measures(candidates, measures)
        .where(is_cashout & (F.col("probe_count") >= min_probes))
        .select(*PAYMENT_KEY, "amount", *measures)
    )


def far_from_usual_place(
    payments: DataFrame, place_index: PlaceIndex, threshold_km: float = 500.0
) -> DataFrame:
    """Find payments made more than ``threshold_km`` from the account's most frequent payment location."""
    geolocated = payments.where(F.col("account_id").isNotNull() & has_position())
    base_places = (
        place_index.with_place(geolocated.select("account_id", "latitude", "longitude"))
        .where(F.col("place_id").isNotNull())
        .groupBy("account_id", "place_id")
        .count()
        .groupBy("account_id")
        .agg(
            F.min_by("place_id", F.struct(-F.col("count"), "place_id")).alias(
                "place_id"
            )
        )
        .join(place_index.places, "place_id")
    )
    return (
        geolocated.join(broadcast_if_small(base_places), "account_id")
        .select(
            "transaction_id",
            "account_id",
            F.col("place_id").alias("base_place_id"),
            F.col("geo_city").alias("base_city"),
            distance_to_place().alias("distance_km"),
        )
        .where(F.col("distance_km") > threshold_km)
    )
