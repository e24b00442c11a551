"""Tests that each job with a SQL definition returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.cli import JOBS
from landfall.definitions import get_definition_path
from tests.support import assert_meets_definition

DEFINED_JOBS = [job for job in JOBS.values() if get_definition_path(job).exists()]


@pytest.fixture(
    scope="module", params=["generated_sources", "odd_sources", "empty_sources"]
)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    sources = request.getfixturevalue(request.param)
    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(callspec.params["job"] for callspec in callspecs)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(assert_meets_definition, spark, job, sources)
            for job in jobs
        }


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()
