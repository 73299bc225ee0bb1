"""Tests each built-in job against its reference SQL on sample, edge-case and empty tables."""

import importlib
import inspect
import pkgutil
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from railstar import queries
from railstar.plans.warehouse import Warehouse
from railstar.queries import common
from tests.support import assert_matches_sql, get_physical_plan

# These have no exact result; test_estimates.py checks their accuracy.
APPROXIMATE_QUERIES = {
    "approx_trains_per_location",
    "location_profile_clusters",
    "stops_count_forecast",
    "train_status_classifier",
}
DISALLOWED_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def discover_jobs_with_sql():
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - {"common"}
    for name in sorted(name for name in module_names if not name.endswith("_sql")):
        module = importlib.import_module(f"{queries.__name__}.{name}")
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for job_name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = function.__module__ == module.__name__ and not job_name.startswith(
                "_"
            )
            if is_job and job_name not in APPROXIMATE_QUERIES:
                yield pytest.param(
                    function, getattr(sql_module, job_name.upper()), id=job_name
                )


def check(spark, job, sql, data_dir):
    result_df = job(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [node for node in DISALLOWED_PLAN_NODES if node in plan]
    assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs.

    Each warehouse gets its own catalog database to avoid table name collisions.
    """

    def create_isolated_warehouse(session, root, _, **options):
        return Warehouse(session, root, f"test_{uuid.uuid4().hex}", **options)

    def submit_check(pool, job, sql, tables):
        return pool.submit(
            check, spark, job, sql, request.getfixturevalue(f"{tables}_exports")
        )

    cases = [item for item in request.session.items if "checks" in item.fixturenames]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(common, "Warehouse", create_isolated_warehouse)
        yield {case: submit_check(pool, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), list(discover_jobs_with_sql()))
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_job_matches_reference_sql(checks, request, tables, job, sql):
    checks[request.node].result()
