"""Every job that has DuckDB SQL beside its plan returns the same rows."""

from __future__ import annotations

import pytest

from craftmart import jobs
from craftmart.plans import oracles
from tests.helpers import assert_same

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, oracles.sql_for(name))
