"""Tests that every query with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tacit.cli import discover_jobs
from tacit.plans.definitions import load_sql_definitions
from tacit.session import configured
from tests.compare import assert_matches_definition
from tests.sizing import TINY_SIZING

# Maps each data directory fixture to the Spark configuration it runs with.
SCENARIOS = {
    "sample_dir": {},
    "awkward_dir": TINY_SIZING | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request):
    """Yield comparison futures for one dataset, keyed by query name. The queries are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_definition(
            discover_jobs()[name](spark, data_dir), name, data_dir
        )

    with configured(spark, SCENARIOS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name) for name in sorted(load_sql_definitions())
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(load_sql_definitions()))
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
