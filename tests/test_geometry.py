"""Distances and directions between points with known answers."""

import pytest
from pyspark.sql import functions as F

from aerowx.functions.geometry import EARTH_RADIUS_KM, bearing, distance_km

QUARTER = EARTH_RADIUS_KM * 3.141592653589793 / 2


@pytest.mark.parametrize(
    "point,km,degrees",
    [((0.0, 90.0), QUARTER, 90), ((0.0, -90.0), QUARTER, 270), ((90.0, 0.0), QUARTER, 0), ((-90.0, 0.0), QUARTER, 180), ((0.0, 0.0), 0, 0)],
)
def test_from_the_origin(spark, point, km, degrees):
    ends = [F.lit(0.0), F.lit(0.0), *map(F.lit, point)]
    found = spark.range(1).select(distance_km(*ends), bearing(*ends)).first()
    assert found[0] == pytest.approx(km) and found[1] == pytest.approx(degrees)
