"""Every query with an exact result against the same question in plain SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from anteroom import plans
from anteroom.plans import plain_sql, published, publishing
from anteroom.sources.scratch import create_scratch_folder
from tests.compare import assert_matches_sql
from tests.conftest import large_data_paths

QUERIES = {
    name: function
    for area in pkgutil.iter_modules(plans.__path__, "anteroom.plans.")
    for name, function in inspect.getmembers(
        importlib.import_module(area.name), inspect.isfunction
    )
    if function.__module__ == area.name
}
QUERIES_REQUIRING_POSTING_TIME = ["daily_refresh", "refresh_dry_run"]


def compare_selected_queries(request, spark, data_dir):
    """Compare the queries of a class's selected tests, several at a time since each is small.

    Each name maps to a future that holds the number of rows or raises that query's failure.
    """

    def compare(name):
        query, source = QUERIES[name], data_dir
        if query.__module__ == published.__name__:
            publishing.publish_all(
                spark, data_dir, output := create_scratch_folder(spark)
            )
            source = f"{output}/published"
        return assert_matches_sql(
            query(spark, source), plain_sql.build_statement(name), data_dir
        )

    tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(compare, name) for name in names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def compared(request, spark, sample_dir):
        return compare_selected_queries(request, spark, sample_dir)

    @pytest.mark.parametrize("name", plain_sql.names())
    def test_rows_match(self, compared, name):
        assert compared[name].result() > 0


class TestOddTablesOnThePathsForLargeData:
    @pytest.fixture(scope="class")
    @staticmethod
    def compared(request, spark, odd_dir):
        with large_data_paths(spark):
            return compare_selected_queries(request, spark, odd_dir)

    @pytest.mark.parametrize("name", plain_sql.names())
    def test_rows_match(self, compared, name):
        assert compared[name].result() > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def compared(request, spark, empty_dir):
        return compare_selected_queries(request, spark, empty_dir)

    @pytest.mark.parametrize(
        "name", sorted(set(plain_sql.names()) - set(QUERIES_REQUIRING_POSTING_TIME))
    )
    def test_rows_match(self, compared, name):
        compared[name].result()
