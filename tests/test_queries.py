"""Test registered queries against their reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery.registry import all_queries, expected_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if expected_sql(query)
)
# These queries return random, timing-dependent or approximate results, but their row counts
# on empty input are deterministic.
EMPTY_INPUT_ROW_COUNTS = {
    "amount_tiers": 0,
    "approx_amount_quantiles": 0,
    "approx_distinct_events": 0,
    "approx_frequent_types": 0,
    "hourly_volume_forecast": 672,
    "refresh_metrics": 3,
    "synthetic_medallion_run": 0,
    "synthetic_raw_events": 0,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since each leaves most cores idle on small data."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["data"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_its_sql(results, request, data, name):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(expected_sql(QUERIES[name]), data_dir)
    assert_same_rows(results[name, data_dir].result(), expected)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
