"""Cross-check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.catalog import all_queries
from adtally.crosscheck import get_crosscheck_sql
from tests.support import assert_same_result, query_duckdb_table

CROSSCHECKED_QUERIES = {
    name: query for name, query in all_queries().items() if get_crosscheck_sql(query)
}
TABLE_FIXTURES = ("sample_tables", "odd_tables", "empty_tables")


def compare(spark, name, folder):
    query = CROSSCHECKED_QUERIES[name]
    assert_same_result(
        query(spark, folder), query_duckdb_table(folder, get_crosscheck_sql(query))
    )


@pytest.fixture(scope="module", params=CROSSCHECKED_QUERIES)
def comparisons(spark, request):
    """Return one query's comparison futures by table fixture, run concurrently to save time."""
    folders = {name: request.getfixturevalue(name) for name in TABLE_FIXTURES}
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(compare, spark, request.param, folders[name])
            for name in TABLE_FIXTURES
        }


def test_only_estimates_and_models_lack_crosscheck_sql():
    unchecked_modules = {
        query.__module__
        for name, query in all_queries().items()
        if name not in CROSSCHECKED_QUERIES
    }
    exempt_prefixes = ("adtally.models", "adtally.reports.estimates")
    assert all(module.startswith(exempt_prefixes) for module in unchecked_modules)
