"""Geospatial helpers for coordinates, elevations and distances."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import parse_number

METRES_PER_FOOT = Decimal("0.3048")
EARTH_RADIUS_KM = 6371.0


def split_coordinates(
    text: Column | str, data_type: str = "double"
) -> dict[str, Column]:
    """Parse a "longitude, latitude" string. Missing or non-numeric parts become null."""
    parts = F.split(text, ",")
    return {
        name: parse_number(F.trim(F.get(parts, position)), data_type)
        for position, name in enumerate(("longitude", "latitude"))
    }


def feet_to_metres(feet: Column) -> Column:
    """Convert feet to metres using exact decimal arithmetic, rounding up to an integer."""
    return F.ceil(feet * F.lit(METRES_PER_FOOT)).cast("int")


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
