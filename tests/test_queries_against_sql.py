"""Every query with a DuckDB reference implementation returns the same columns and rows as it.

Queries run on the sample tables, the edge-case tables (with default and minimum size thresholds)
and empty tables. Queries without reference SQL are only checked to return no rows on empty input.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from newsframe.plans.catalog import all_queries
from tests.support import MIN_THRESHOLD_SETTINGS, assert_matches_sql, physical_plan

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


CASES = [
    *[
        (data, name)
        for data in ("sample", "odd", "large")
        for name in QUERIES
        if get_reference_sql(name)
    ],
    *[("empty", name) for name in QUERIES],
]


def compare(spark, dataset: str, name: str) -> None:
    result_df = QUERIES[name](spark, dataset)
    if get_reference_sql(name):
        assert_matches_sql(result_df, dataset, get_reference_sql(name))
    else:
        assert result_df.collect() == []
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dataset, empty_dataset):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    min_threshold_session = spark.newSession()
    for key, value in MIN_THRESHOLD_SETTINGS.items():
        min_threshold_session.conf.set(key, value)
    inputs = {
        "sample": (spark, str(data_root / "sf0.01")),
        "odd": (spark, odd_dataset),
        "large": (min_threshold_session, odd_dataset),
        "empty": (spark, empty_dataset),
    }
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["data"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data, name): pool.submit(compare, *inputs[data], name) for data, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
