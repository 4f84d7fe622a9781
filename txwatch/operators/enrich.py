"""Enrichment of batch or streaming payments with the nearest place and merchant reference data.

Each lookup is a left join with at most one match, so it never adds, drops or regroups payments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    has_position,
)
from txwatch.functions.text import normalize_merchant_name
from txwatch.workspace import broadcast_if_small

PLACE_COLUMNS = ("place_id", "geo_city", "geo_country")
ENRICHED_COLUMNS = (*PLACE_COLUMNS, "merchant_id", "listed_category")

_AXES = ("x", "y", "z")
_CUBE = [f"_cube_{axis}" for axis in _AXES]
_CUBES_PER_RANGE = 3
# Floating-point tolerance for the comparisons that prune candidates.
_SLACK_KM2 = 1e-3


@dataclass(frozen=True)
class PlaceIndex:
    """Spatial index mapping each cube of a global grid to its nearest-neighbour candidate places.

    The grid is three-dimensional, so it has no discontinuity at the antimeridian and no distortion at the poles.
    """

    cubes: DataFrame
    places: DataFrame
    max_km: float

    @classmethod
    def build(cls, places: DataFrame, max_km: float = 50.0) -> "PlaceIndex":
        geolocated = places.where(has_position())
        details = geolocated.select(
            "place_id",
            F.col("city").alias("geo_city"),
            F.col("country").alias("geo_country"),
            F.col("latitude").alias("place_latitude"),
            F.col("longitude").alias("place_longitude"),
        )
        return cls(
            broadcast_if_small(_candidates_by_cube(geolocated, max_km)),
            broadcast_if_small(details),
            max_km,
        )

    def with_place(self, df: DataFrame) -> DataFrame:
        """Add the nearest place within ``max_km`` and its ``distance_km``, or nulls. Ties go to the lowest id."""
        cube_size = self.max_km / _CUBES_PER_RANGE
        point = [F.col(f"_{axis}") for axis in _AXES]

        def dot_product(place: Column) -> Column:
            """Return the dot product with the payment's position. On a sphere, the nearest place maximizes it."""
            return (
                place["_x"] * point[0] + place["_y"] * point[1] + place["_z"] * point[2]
            )

        nearest_index = (
            F.array_position("_closeness", F.array_max("_closeness")).cast("int") - 1
        )
        nearest = (
            df.withColumns(
                {
                    name: F.when(has_position(), value)
                    for name, value in _cartesian_columns().items()
                }
            )
            .withColumns(
                {
                    cube_col: F.floor(coord / cube_size)
                    for cube_col, coord in zip(_CUBE, point)
                }
            )
            .join(self.cubes, _CUBE, "left")
            .withColumn("_closeness", F.transform("candidates", dot_product))
            .select(
                *df.columns,
                F.get("candidates", nearest_index)["place_id"].alias("_nearest"),
            )
        )
        in_range = (F.col("_nearest") == F.col("place_id")) & (
            distance_to_place() <= self.max_km
        )
        return nearest.join(self.places, in_range, "left").select(
            *df.columns, *PLACE_COLUMNS, distance_to_place().alias("distance_km")
        )


def distance_to_place() -> Column:
    """Return the distance in km from a payment to its joined ``PlaceIndex.places`` row."""
    return distance_km(
        *map(F.col, ("latitude", "longitude", "place_latitude", "place_longitude"))
    )


def _cartesian_columns() -> dict[str, Column]:
    return {
        f"_{axis}": coord
        for axis, coord in zip(
            _AXES, cartesian_km(F.col("latitude"), F.col("longitude"))
        )
    }


def _sum_over_axes(template: str) -> Column:
    """Sum a SQL expression over the three axes, substituting each axis name for ``@``."""
    return F.expr(" + ".join(template.replace("@", axis) for axis in _AXES))


def _candidates_by_cube(places: DataFrame, max_km: float) -> DataFrame:
    """Assign each place to the cubes within ``max_km``, then prune it from those where it cannot be the nearest."""
    cube_size = max_km / _CUBES_PER_RANGE
    points = (
        places.groupBy("latitude", "longitude")
        .agg(F.min("place_id").alias("place_id"))
        .withColumns(_cartesian_columns())
    )
    for cube_col, axis in zip(_CUBE, _AXES):
        cube_range_sql = f"sequence(floor((_{axis} - {max_km}) / {cube_size}), floor((_{axis} + {max_km}) / {cube_size}))"
        points = points.withColumn(cube_col, F.explode(F.expr(cube_range_sql)))
    candidates = (
        points.withColumns(
            {
                f"centre_{axis}": (F.col(cube_col) + 0.5) * cube_size
                for cube_col, axis in zip(_CUBE, _AXES)
            }
        )
        .where(
            F.abs(F.sqrt(_sum_over_axes("centre_@ * centre_@")) - EARTH_RADIUS_KM)
            <= cube_size
        )
        .where(
            _sum_over_axes(f"pow(greatest(abs(_@ - centre_@) - {cube_size / 2}, 0), 2)")
            <= max_km**2 + _SLACK_KM2
        )
        .select(
            *_CUBE,
            "place_id",
            "_x",
            "_y",
            "_z",
            _sum_over_axes("pow(_@ - centre_@, 2)").alias("remoteness"),
        )
    )
    nearest_to_centre = candidates.groupBy(*_CUBE).agg(
        F.min("remoteness").alias("least_remoteness"),
        *(
            F.min_by(f"_{axis}", "remoteness").alias(f"central_{axis}")
            for axis in _AXES
        ),
    )
    # A place can be the nearest only if its bisector with the place closest to the cube's centre intersects the cube.
    pruning_margin = cube_size * _sum_over_axes("abs(_@ - central_@)") + _SLACK_KM2
    return (
        candidates.join(nearest_to_centre, _CUBE)
        .where(F.col("remoteness") - F.col("least_remoteness") <= pruning_margin)
        .groupBy(*_CUBE)
        .agg(
            F.sort_array(F.collect_list(F.struct("place_id", "_x", "_y", "_z"))).alias(
                "candidates"
            )
        )
    )


def with_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_id``, ``listed_name`` and ``listed_category`` by normalized name. Ties go to the lowest id."""
    listing = F.struct(
        "merchant_id",
        F.col("merchant_name").alias("listed_name"),
        F.col("merchant_category").alias("listed_category"),
    )
    lookup = merchants.groupBy(
        normalize_merchant_name("merchant_name").alias("_name")
    ).agg(F.min(listing).alias("_listing"))
    joined = df.join(
        broadcast_if_small(lookup),
        normalize_merchant_name("merchant_name") == F.col("_name"),
        "left",
    )
    return joined.select(*df.columns, "_listing.*")


def enrich(df: DataFrame, places: PlaceIndex, merchants: DataFrame) -> DataFrame:
    """Add the place and merchant columns in ``ENRICHED_COLUMNS``."""
    return with_merchant(places.with_place(df), merchants).select(
        *df.columns, *ENRICHED_COLUMNS
    )
