"""Geospatial column expressions for coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are valid. Null, NaN and out-of-range values return false; the result is never null."""
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False))


def has_position() -> Column:
    """Check whether the ``latitude`` and ``longitude`` columns hold valid coordinates."""
    return is_valid_position(F.col("latitude"), F.col("longitude"))


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    delta_lat = F.radians(latitude_b - latitude_a)
    delta_lon = F.radians(longitude_b - longitude_a)
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    haversine = F.sin(delta_lat / 2) ** 2 + cos_lat_product * F.sin(delta_lon / 2) ** 2
    # Clamp to 1, which rounding can exceed at antipodal points. Check for nulls because F.least would turn them into 1.
    return F.when(
        (delta_lat + delta_lon).isNotNull(),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))),
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z coordinates, which need no special handling at the poles or the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )
