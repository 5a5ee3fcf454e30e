"""Verify that every query with a reference SQL implementation returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from railgauge.catalog import QUERIES
from railgauge.sqltext import has_sql
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield result futures for the selected cases. Queries run concurrently, as each uses one core on tiny tables."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    inputs = [(case["name"], request.getfixturevalue(case["tables"])) for case in cases]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {args: pool.submit(run_query, *args) for args in inputs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_duckdb_sql(data_dir, name)
    actual = results[name, data_dir].result()
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(actual, expected)
