"""Dashboard, weekly, maintenance and SBS ingest jobs against their reference SQL."""

import pytest

from aerowx.plans import dashboard, ingest, maintenance, weekly
from tests.helpers import duck, same_rows

CASES = [
    (module, name)
    for module in (dashboard, weekly, maintenance, ingest)
    for name in sorted(module.REFERENCE_SQL)
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, request, folder, module, name):
    tables = request.getfixturevalue(folder)
    ok, why = same_rows(getattr(module, name)(spark, tables), duck(tables), module.REFERENCE_SQL[name])
    assert ok, why
