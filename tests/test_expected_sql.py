"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import pkgutil
import threading
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from stridelake import queries
from tests.compare import assert_matches_sql

STATEMENTS = queries.expected_sql()


def find_query(name):
    for module in pkgutil.iter_modules(queries.__path__, "stridelake.queries."):
        query = getattr(import_module(module.name), name, None)
        if query and query.__module__ == module.name:
            return query
    raise LookupError(name)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since each is too small to saturate a machine."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    }
    thread_local = threading.local()

    def init_session():
        thread_local.session = spark.newSession()

    def run_comparison(name):
        assert_matches_sql(
            find_query(name)(thread_local.session, folder), STATEMENTS[name], folder
        )

    with ThreadPoolExecutor(max_workers=5, initializer=init_session) as pool:
        yield {
            name: pool.submit(run_comparison, name)
            for name in sorted(selected_names, reverse=True)
        }


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_its_statement(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    ["file_manifest", "overlapping_activities", "personal_records", "summary_history"],
)
def test_history_queries_are_independent_of_partitioning(
    spark, odd_folder, many_tasks, name
):
    assert_matches_sql(
        find_query(name)(spark, odd_folder), STATEMENTS[name], odd_folder
    )
