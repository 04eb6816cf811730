"""Helpers for test cases whose expected results were calculated by hand from each job's specification."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.compare import nulls_first, rows
from tests.running import run_concurrently, get_job_with_sample_params


class Case(NamedTuple):
    """A job's input rows by table and its full expected output. Floats represent decimals or ratios."""

    tables: dict[str, list[dict]]
    expected: list[tuple]


def run_cases(request, spark, extracts, cases: dict[str, Case]):
    input_dirs = {name: extracts(**case.tables) for name, case in cases.items()}
    return run_concurrently(
        request,
        lambda name: rows(get_job_with_sample_params(name)(spark, input_dirs[name])),
    )


def assert_as_expected(actual: list[tuple], case: Case) -> None:
    def to_comparable(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else pytest.approx(value) if isinstance(value, float) else value
        )

    assert [tuple(map(to_comparable, row)) for row in actual] == sorted(
        case.expected, key=nulls_first
    )
