"""Test that each query with a DuckDB reference statement returns the same columns and rows."""

import importlib
from functools import partial

import pytest

from tests.helpers import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    run_sql,
    running_ahead,
    create_session,
)
from tillwatch.queries import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}

# These subtract a mean from an amount of similar magnitude, causing floating-point cancellation.
CANCELLATION_PRONE_QUERIES = {"rolling_amount_deviation", "stream_origin_velocity"}

# Run the edge-case dataset through the large-input code paths in a time zone far from UTC.
SETTINGS = {
    "sample": {},
    "awkward": {**LARGE_INPUT_CONFIG, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures holding the Spark and DuckDB results for each selected test case."""
    sessions = {
        data: create_session(spark, config) for data, config in SETTINGS.items()
    }
    data_dirs = {data: request.getfixturevalue(f"{data}_dir") for data in SETTINGS}

    def run_on_both_engines(data, name):
        actual = QUERIES[name](sessions[data], data_dirs[data]).toArrow()
        return actual, run_sql(data_dirs[data], STATEMENTS[name])

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    calls = {
        (case["data"], case["name"]): partial(run_on_both_engines, **case)
        for case in cases
    }
    with running_ahead(calls) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(results, data, name):
    actual, expected = results[data, name].result()
    assert actual.column_names == expected.column_names
    rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(
        *rows, absolute=1e-4 if name in CANCELLATION_PRONE_QUERIES else 1e-9
    )
    assert actual.num_rows > 0 or data == "empty"
