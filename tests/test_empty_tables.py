"""Tests that every job handles empty input tables."""

import pytest

from orderbook.jobs import all_jobs
from tests.running import run_concurrently, get_job_with_sample_params

# These jobs return a fixed set of rows, with all counts zero on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "source_load": 12,
    "history_archive": 12,
    "broken_references": 19,
    "approx_distinct_reach": 1,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, extracts):
    empty_source = extracts()
    return run_concurrently(
        request,
        lambda name: get_job_with_sample_params(name)(spark, empty_source).collect(),
    )


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_on_empty_tables(on_empty_tables, name):
    result = on_empty_tables[name].result()
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(value == 0 for row in result for value in row if type(value) is int)
