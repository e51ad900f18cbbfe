"""Check every deterministic query against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from ordermart.cli import get_available_queries
from ordermart.definitions import SqlDefinitions
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import LARGE_DATA_SETTINGS

DEFINITIONS = SqlDefinitions()
QUERIES = get_available_queries()
DEFINED_QUERIES = [name for name in QUERIES if name in DEFINITIONS]

# These queries profile or audit the tables themselves, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_audit": 1,
    "export_column_profile": 20,
    "quality_catalog_report": 13,
    "quality_report": 9,
    "quality_summary": 1,
}


@contextmanager
def running(spark, folder, names):
    """Yield a future per query name. Queries mostly wait on tiny jobs, so they run concurrently."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def get_selected_queries(request):
    """Return the query names needed by the selected tests that use the requested fixture."""
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [test.callspec.params["name"] for test in dependent_tests]


@pytest.fixture(scope="module")
def on_samples(request, spark, small_data):
    with running(spark, small_data, get_selected_queries(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_data):
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.crossJoin.enabled", False)
    with running(session, awkward_data, get_selected_queries(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_data):
    with running(spark, empty_data, get_selected_queries(request)) as futures:
        yield futures


def assert_matches_definition(name, futures, folder):
    dtypes, rows = futures[name].result()
    expected_dtypes, expected_rows = run_sql(DEFINITIONS.sql(name), folder)
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_matches_sql_definition(on_samples, small_data, name):
    assert_matches_definition(name, on_samples, small_data)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_matches_sql_definition_on_edge_case_rows(on_awkward_rows, awkward_data, name):
    assert_matches_definition(name, on_awkward_rows, awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, name):
    _, rows = on_empty_tables[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
