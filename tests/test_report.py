"""Tests for the yearly report on the worked example, varying one input at a time."""

from decimal import Decimal

import pytest

from orderbook import trials
from orderbook.plans.audits.bridges import report_bridge
from orderbook.plans.listings.orders import orders_by_product
from tests.builders import CONTRACT, DOMAIN, END, START, entry, field, order
from tests.compare import nulls_first, rows
from tests.worked_example import build_example_tables

AMOUNTS = ("scheduled", "invoiced", "paid")
NORTH_2024 = [
    ("C01", 100, 100, 100),
    ("C02", 300, 300, 150),
    ("C03", 1000, 1000, 500),
    ("C04", 300, 250, 275),
    ("C05", 200, 170, 170),
    ("C06", 100, 0, 0),
    ("C07", 100, 200, 200),
    ("C09", 60, Decimal("66.666667"), Decimal("66.666667")),
    ("C11", 80, 50, None),
    ("C12", None, None, None),
    ("C13", 2, 0, 0),
    ("C14", None, None, None),
    ("C16", None, None, None),
]


@pytest.fixture
def book():
    """Return the worked example's rows by table name, for a test to modify."""
    return build_example_tables()


def header(tables, order_id):
    return tables["billing_docs"][order_id - 1]


def set_field(tables, order_id, field_id, *values):
    other_rows = [
        row
        for row in tables["custom_fields"]
        if (row["entity_id"], row["field_id"]) != (order_id, field_id)
    ]
    tables["custom_fields"] = other_rows + [
        field(order_id, field_id, value) for value in values
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [trials.order_report_user, orders_by_product])
def test_rows_are_sorted_by_code_point_with_nulls_first(spark, messy, job):
    sort_keys = [
        (row.product_code, row.order_ref) for row in job(spark, messy).collect()
    ]
    assert len(set(sort_keys)) > 10
    assert sort_keys == sorted(sort_keys, key=nulls_first)


def test_bridge_reconciles_to_centre_report_total(spark, extracts, book):
    set_field(book, 1, CONTRACT, "5", "5", "6")
    report_total = sum(row[2] or 0 for row in NORTH_2024) + 200
    disabled_order_amount = Decimal("33.333333")
    assert rows(report_bridge(spark, extracts(**book))) == [
        (10, 2240, 70, disabled_order_amount, 200, report_total)
    ]
