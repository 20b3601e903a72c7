"""Map geometry as WKT text with SRID 4326 (longitude first, five decimals)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SRID = 4326
# Five decimals is about one metre at these latitudes; coordinates go through a
# decimal so that a FLOAT prints by its rounded value, never in exponent form.
_COORD_TYPE = "decimal(38,5)"


def coordinate_text(c: Column) -> Column:
    return c.cast("double").try_cast(_COORD_TYPE).cast("string")


def coordinate_pair(lon: Column, lat: Column) -> Column:
    """'x y' text; NULL if either coordinate is NULL."""
    return F.concat(coordinate_text(lon), F.lit(" "), coordinate_text(lat))


def point_wkt(lon: Column, lat: Column) -> Column:
    return F.concat(F.lit("POINT("), coordinate_pair(lon, lat), F.lit(")"))


def line_wkt(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    return F.concat(
        F.lit("LINESTRING("), coordinate_pair(lon1, lat1), F.lit(", "),
        coordinate_pair(lon2, lat2), F.lit(")"),
    )


EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    a, b = (F.radians(c.cast("double")) for c in (lat1, lat2))
    across = F.radians(lon2.cast("double") - lon1.cast("double"))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Direction in which the great circle leaves the first point, clockwise from north, from 0 to below 360."""
    a, b = (F.radians(c.cast("double")) for c in (lat1, lat2))
    across = F.radians(lon2.cast("double") - lon1.cast("double"))
    east, north = F.sin(across) * F.cos(b), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(across)
    degrees = F.degrees(F.atan2(east, north))
    turned = F.when(degrees < 0, degrees + 360).otherwise(degrees)
    return F.when(turned >= 360, 0.0).otherwise(turned)
