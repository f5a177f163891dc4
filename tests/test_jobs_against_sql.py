"""Check that jobs exactly match their reference SQL on typical, edge-case and empty tables."""

import pytest

from starcube.plans.listing import JOBS
from starcube.plans.statements import list_sql_jobs, get_job_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(job, result, duck):
    assert_same_table(result, duck.sql(get_job_sql(job)).to_arrow_table())


def test_every_reference_query_has_a_registered_job():
    assert set(list_sql_jobs()) <= set(JOBS)
