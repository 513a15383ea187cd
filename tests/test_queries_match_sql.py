"""Tests that every query with reference SQL matches DuckDB's result on typical, edge case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from gaitway.plans.catalog import AREAS, area_queries
from gaitway.plans.sql_text import read_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = {
    f"{area}/{name}": query
    for area in AREAS
    for name, query in area_queries(area).items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if resources.files("gaitway.plans").joinpath(f"{name}.sql").is_file()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, odd_data, empty_data):
    """Run the selected comparisons concurrently in separate Spark sessions, since jobs this small mostly wait."""
    data_dirs = {"small": small_data, "odd": odd_data, "empty": empty_data}

    def compare(name: str, data: str) -> None:
        assert_same_table(
            QUERIES[name](spark.newSession(), data_dirs[data]),
            run_sql(read_sql(name), data_dirs[data]),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(spark.sparkContext.defaultParallelism, 8))
    yield {
        (params["name"], params["data"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(name, odd_data):
    assert run_sql(read_sql(name), odd_data).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_handle_empty_tables(spark, name, empty_data):
    fixed_row_counts = {
        "models/fit_bands_kmeans": 4,
        "models/fit_magnitude_mixture": 4,
        "storage/erase_devices": 9,
    }
    assert QUERIES[name](spark, empty_data).count() == fixed_row_counts.get(name, 0)
