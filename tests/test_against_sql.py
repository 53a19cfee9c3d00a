"""Check that every job with reference SQL matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import discover_jobs, get_reference_sql
from tests.compare import assert_same_table, run_sql
from tests.plans import get_executed_plan, recorded_plans
from tests.sessions import create_large_scale_session

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_bank, awkward):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""

    def compare_job(name: str, dataset: str) -> None:
        session, data_dir = {
            "bank": (spark.newSession(), small_bank),
            "awkward": (create_large_scale_session(spark), awkward),
        }[dataset]
        job = JOBS[name]
        result_df = job(session, data_dir)
        assert_same_table(result_df, run_sql(get_reference_sql(job), data_dir))
        plan = "".join([*plans.pop(session, []), get_executed_plan(result_df)])
        for banned_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert banned_operator not in plan

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with recorded_plans() as plans:
        yield {case: pool.submit(compare_job, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["bank", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
