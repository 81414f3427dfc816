"""Each query that has a SQL statement returns the same rows as that statement, on two table sets."""

from __future__ import annotations

import pytest

from martlake.plans import jobs
from martlake.plans.statements import statements
from tests.compare import assert_same_rows

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), STATEMENTS[name], data_dir)
