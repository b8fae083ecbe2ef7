"""Run every job on generated, edge-case and empty tables, comparing with reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from revspine.jobs import JOBS
from tests.support import STATEMENTS, assert_matches_reference_sql, event_log


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def source_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def runs(request, spark, source_dir):
    """Return the selected jobs' futures and an event log reader.

    Jobs run concurrently because query planning dominates the runtime on tables this small.
    """
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if item.module is request.module
    }
    jobs_to_run = [job for job in JOBS if job in selected_jobs] or JOBS
    with event_log(spark) as read_events, ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(lambda run: run(spark, source_dir).toArrow(), JOBS[job])
            for job in jobs_to_run
        }, read_events


@pytest.fixture(scope="module")
def results(runs):
    return runs[0]


def test_physical_plans_have_no_cartesian_products_nested_loop_joins_or_python_udfs(
    runs,
):
    plans = [event["physicalPlanDescription"] for event in runs[1]("SQLExecutionStart")]
    forbidden_operators = re.compile(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    assert plans and not list(filter(forbidden_operators.search, plans))


@pytest.mark.parametrize("job", [job for job in JOBS if job in STATEMENTS])
def test_result_matches_reference_sql(results, source_dir, job):
    assert_matches_reference_sql(results[job].result(), job, source_dir)


@pytest.mark.parametrize("job", [job for job in JOBS if job not in STATEMENTS])
def test_job_without_reference_sql_returns_rows_for_nonempty_input(
    results, source_dir, empty_dir, job
):
    assert results[job].result().num_rows > 0 or source_dir == empty_dir
