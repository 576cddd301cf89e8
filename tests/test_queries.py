"""Test every registered query on three datasets, against its equivalent SQL where defined."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from eventmere import registry
from eventmere.equivalent_sql import get_equivalent_sql
from tests.support import NO_BROADCAST_CONF, assert_matches_sql

QUERIES = registry.queries()


class QueryRuns(NamedTuple):
    kind: str
    data_dir: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["traffic", "odd_rows", "no_rows"])
def runs(request, spark, test_data, odd_dir, empty_dir) -> Iterator[QueryRuns]:
    """Submit the selected queries concurrently, since each is too small to saturate Spark.

    Broadcast joins are disabled for the edge-case dataset to exercise the large-table join path.
    """
    dataset = request.param
    session = spark.newSession()
    data_dirs = {
        "traffic": str(test_data / "sf0.001"),
        "odd_rows": odd_dir,
        "no_rows": empty_dir,
    }
    if dataset == "odd_rows":
        for setting in NO_BROADCAST_CONF.items():
            session.conf.set(*setting)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["runs"] == dataset]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(QUERIES[name], session, data_dirs[dataset])
            for name in query_names
        }
        yield QueryRuns(dataset, data_dirs[dataset], futures)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query(runs, name):
    result_df = runs.results[name].result()
    if get_equivalent_sql(QUERIES[name]):
        assert_matches_sql(result_df, QUERIES[name], runs.data_dir)
    elif runs.kind == "no_rows":
        assert result_df.count() == 0
    elif runs.kind == "traffic":
        assert result_df.count() > 0
