"""Tests that each job matches its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook import sqlspec
from duebook.catalog import JOBS
from tests.compare import assert_tables_equal, run_reference_sql

JOBS_WITH_SQL_SPEC = [name for name in JOBS if name in sqlspec.names()]


@pytest.fixture(scope="module", params=["small_book", "awkward_book", "empty_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, unbroadcast, book, awkward_book):
    """Yield a future per selected job. Query planning dominates small jobs, so they run concurrently."""
    session = unbroadcast if book == awkward_book else spark
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda job: job(session, book).toArrow(), JOBS[name])
        for name in JOBS_WITH_SQL_SPEC
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_its_statement(book, results, name):
    expected = run_reference_sql(name, book)
    assert_tables_equal(results[name].result(timeout=300), expected)
