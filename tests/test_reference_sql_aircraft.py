"""Aircraft jobs against their reference SQL over the sf0.01 and odd tables."""

import pytest

from aerowx.plans import aircraft
from tests.helpers import duck, same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(aircraft.REFERENCE_SQL))
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    ok, why = same_rows(getattr(aircraft, name)(spark, tables), duck(tables), aircraft.REFERENCE_SQL[name])
    assert ok, why
