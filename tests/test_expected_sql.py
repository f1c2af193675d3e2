"""Check each query's result against its reference SQL statement, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerload.cli import raw_layer_queries
from ledgerload.expected import expected_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_EXPECTED_SQL = {
    name: query for name, query in raw_layer_queries().items() if expected_sql(query)
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one raw layer, keyed by query name.

    Each comparison spends most of its time waiting, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(compare_with_sql, QUERIES_WITH_EXPECTED_SQL[name])
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(comparisons, name):
    comparisons[name].result()
