"""Check that every query with reference SQL returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tillroll.catalog import find_queries, load_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if load_reference_sql(query)
}
DATASET_KINDS = ("typical", "odd", "extreme", "empty")


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected test case. Comparisons run concurrently to save time."""

    def compare(name, kind):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dirs[kind]),
            QUERIES_WITH_SQL[name],
            data_dirs[kind],
        )

    data_dirs = {kind: request.getfixturevalue(f"{kind}_dir") for kind in DATASET_KINDS}
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["kind"]) for test in tests
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()
