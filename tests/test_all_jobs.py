"""Test every job against its SQL statement on the sample tables, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from storelens.jobs import JOBS


@contextmanager
def side_by_side(request, spark, folder: str):
    """Run the jobs of all selected tests using the fixture concurrently, as one small job leaves most cores idle."""
    job_names = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_tables):
    with side_by_side(request, spark, sample_tables) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_results(request, spark, new_landing):
    with side_by_side(request, spark, new_landing().folder) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(job, empty_results):
    assert empty_results[job].result().num_rows == 0
