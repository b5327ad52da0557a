"""Tests that every query with a SQL definition matches that SQL on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stardelta.plans.registry import all_queries, get_query_sql
from tests.support.compare import assert_same_rows, run_sql

DEFINED_QUERIES = [query for query in all_queries().values() if get_query_sql(query)]
SESSION_FIXTURE_BY_DATASET = {
    "small_tables": "spark",
    "odd_tables": "tight_spark",
    "empty_tables": "spark",
}


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple, Future]]:
    """Yield result futures for the selected test cases.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(query, spark, tables_dir):
        return query(spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for params in (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ):
        query, tables = params["query"], params["tables"]
        spark, tables_dir = request.getfixturevalue(
            SESSION_FIXTURE_BY_DATASET[tables]
        ), request.getfixturevalue(tables)
        futures[query, tables] = pool.submit(run_query, query, spark, tables_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("query", DEFINED_QUERIES)
def test_query_matches_sql_definition(request, results, query, tables):
    actual = results[query, tables].result()
    expected = run_sql(request.getfixturevalue(tables), get_query_sql(query))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
