"""Sensor-document jobs against their reference SQL over the sf0.01 and odd tables."""

import pytest

from aerowx.plans import readings
from tests.helpers import duck, same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(readings.REFERENCE_SQL))
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    ok, why = same_rows(getattr(readings, name)(spark, tables), duck(tables), readings.REFERENCE_SQL[name])
    assert ok, why
