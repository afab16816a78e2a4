"""Check that each query with DuckDB reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricetrail.operators.joins import BROADCAST_SETTING
from pricetrail.operators.skew import HOT_KEY_SETTING
from pricetrail.queries.catalog import QUERIES
from pricetrail.queries.duckdb_sql import has_statement
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}

# Lower the thresholds so that small tables exercise the code paths meant for very large ones.
LARGE_DATA_CONF = {HOT_KEY_SETTING: "20", BROADCAST_SETTING: "0"}


def assert_matches_sql(spark, folder, name):
    result_df = QUERIES[name](spark, str(folder))
    expected = run_duckdb_query(folder, name)
    expected_types = [str(dtype).lower() for dtype in expected.types]
    assert result_df.dtypes == [
        (c, DUCKDB_TYPES.get(t, t)) for c, t in zip(expected.columns, expected_types)
    ]
    assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run all comparisons for one dataset concurrently, since each uses only a few cores."""
    folder = request.getfixturevalue(request.param)

    def compare_query(name):
        session = spark.newSession()
        if request.param == "awkward":
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        assert_matches_sql(session, folder, name)

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_query, name) for name in QUERIES_WITH_SQL}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
