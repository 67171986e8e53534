"""Test that every job with a SQL specification returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverledger.jobs import JOBS
from coverledger.specs import load_specifications
from tests.support import assert_same_table, run_sql

SPECIFICATIONS = load_specifications()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' jobs, run concurrently as small jobs are mostly idle."""
    # Force large-table plans on the edge-case data: shuffle joins over many partitions.
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if "results" in test.fixturenames:
            name, folder = test.callspec.params["name"], test.callspec.params["folder"]
            session = shuffle_session if folder == "awkward_dir" else spark
            futures[name, folder] = pool.submit(
                run_job, name, session, request.getfixturevalue(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_sql_specification(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), SPECIFICATIONS[name])
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_table(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SPECIFICATIONS])
def test_jobs_without_specification_accept_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
