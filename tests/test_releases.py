"""Release cadence against its reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from eventlens.operators.releases import RELEASE_CADENCE_SQL
from eventlens.plans import jobs


@pytest.mark.parametrize("folder, tables", [("data_dir", "duck"), ("odd_dir", "duck_odd")])
def test_release_cadence_matches_sql(spark, request, folder, tables):
    found = jobs.release_cadence(spark, request.getfixturevalue(folder))
    assert_same(found, request.getfixturevalue(tables), RELEASE_CADENCE_SQL)
