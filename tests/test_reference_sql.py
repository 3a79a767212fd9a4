"""Every job that has a reference SQL statement returns exactly its rows."""

import pytest

from tests.compare import assert_same_rows
from visitlake import jobs
from visitlake.oracle import reference_sql

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, sql)
