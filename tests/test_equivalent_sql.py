"""Test that each named query returns the same result as its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from vitrine.queries.equivalent_sql import has_equivalent_sql
from vitrine.queries.registry import discover_queries

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if has_equivalent_sql(name)
}
MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    tests = (item for item in request.session.items if item.module is request.module)
    selected = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(compare, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
