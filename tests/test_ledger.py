"""Tests for ledger amounts on the worked example, and for the ledger's invariants."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderbook import Codes, Tables
from orderbook.operators.invoicing import with_net_amount
from orderbook.operators.ledger import build_year_ledger
from orderbook.operators.proration import prorate_instalments
from orderbook.plans.ledger import amounts, steps
from tests.builders import instalment, invoice, line, assign_instalment_ids, order
from tests.compare import rows
from tests.worked_example import build_example_tables

LEDGER_2024 = [
    (1, 1011, 100, 100, 100),  # the copied link of superseded order 8 is ignored
    (2, 1021, 300, 300, 150),  # two instalments on one line
    (3, 1031, 900, 900, 250),  # the payment is split equally, not by amount
    (3, 1032, 100, 100, 250),
    (4, 1041, 200, 150, 125),  # the credit is divided by the invoice's line count (2)
    (4, 1042, 100, 100, 150),
    (
        5,
        1051,
        200,
        170,
        170,
    ),  # two credit lines cause the invoice line to be counted twice
    (6, None, 100, 0, 0),
    (
        7,
        1071,
        100,
        200,
        200,
    ),  # the full line amount is counted in both this year and the next
    (9, 1091, 60, Decimal("66.666667"), Decimal("66.666667")),
    (
        10,
        1091,
        40,
        Decimal("33.333333"),
        Decimal("33.333333"),
    ),  # a disabled order is still allocated its share
    (
        11,
        1111,
        80,
        50,
        None,
    ),  # any line referencing this one counts as a credit; the paid amount is null
    (12, 1121, 70, 70, 70),  # invoiced by another structure
    (13, None, 2, 0, 0),  # only one of three instalments belongs to the year
]


@pytest.fixture(scope="module")
def example(extracts):
    return extracts(**build_example_tables())


def get_ledger_rows_for_orders(*order_ids):
    return [row for row in LEDGER_2024 if row[0] in order_ids]


def test_ledger_matches_worked_example(spark, example):
    assert rows(amounts.order_year_ledger(spark, example)) == LEDGER_2024


def test_structure_filter_uses_invoice_for_billed_rows_and_order_for_unbilled_rows(
    spark, example
):
    assert rows(amounts.order_year_ledger(spark, example, structure=10)) == [
        r for r in LEDGER_2024 if r[0] != 12
    ]
    assert rows(
        amounts.order_year_ledger(spark, example, structure=20)
    ) == get_ledger_rows_for_orders(12)


@pytest.mark.parametrize(
    ("year", "expected"),
    [
        (2025, [(7, 1071, 100, 200, 200)]),
        (2023, [(13, None, 1, 0, 0)]),
        (9999, []),
        (None, []),
    ],
)
def test_ledger_filters_by_year(spark, example, year, expected):
    assert rows(amounts.order_year_ledger(spark, example, year=year)) == expected


def test_structure_ledger_splits_into_single_multi_and_unbilled_rows(spark, example):
    assert rows(
        amounts.amounts_single(spark, example, structure=10)
    ) == get_ledger_rows_for_orders(1, 3, 4, 5, 7, 11)
    assert rows(
        amounts.amounts_multi(spark, example, structure=10)
    ) == get_ledger_rows_for_orders(2, 9, 10)
    assert rows(
        amounts.amounts_unbilled(spark, example, structure=10)
    ) == get_ledger_rows_for_orders(6, 13)
    assert rows(amounts.amounts_unbilled(spark, example, structure=20)) == []


def test_instalments_without_invoice_line_form_one_group_unless_filtered_by_structure(
    spark, example
):
    billed_rows = [(102, 1021, 2), (109, 1091, 3)]
    assert rows(steps.multi_instalment_lines(spark, example)) == [
        (None, None, 4),
        *billed_rows,
    ]
    assert (
        rows(steps.multi_instalment_lines(spark, example, structure=10)) == billed_rows
    )
    assert rows(steps.single_instalment_lines(spark, example, structure=20)) == [
        (112, 1121, 1)
    ]
    assert rows(steps.instalment_lineage(spark, example, structure=20)) == [
        (18, 12, 112, 1121, 70)
    ]


def test_ledger_uses_configured_status_codes(spark, example):
    tables = Tables.from_folder(spark, example, Codes(superseded_status=-1))
    ledger_df = amounts.order_year_ledger(spark, tables).filter(
        "invoice_line_id = 1011"
    )
    assert rows(ledger_df) == [(1, 1011, 100, 50, 50), (8, 1011, 100, 50, 50)]


def test_allocation_by_amount_counts_lines_and_credits_once(spark, example):
    ledger_df = amounts.ledger_by_amount(spark, example).filter(
        "order_id in (3, 5, 7, 9)"
    )
    assert rows(ledger_df) == [
        (3, 2024, 1000, 1000, 500),
        (5, 2024, 100, 70, 70),
        (7, 2024, 100, 100, 100),
        (7, 2025, 100, 100, 100),
        (9, 2024, 60, 60, 60),
    ]


def test_large_amounts_preserve_decimal_precision(spark, extracts):
    large_amount = Decimal("9999999999999999.98")
    source = extracts(
        billing_docs=[order(1), order(2), invoice(3, paid_amount=large_amount)],
        billing_lines=[line(1, 1), line(2, 2), line(3, 3, large_amount)],
        instalments=assign_instalment_ids(
            [
                instalment(1, 3, large_amount),
                instalment(1, 3, large_amount),
                instalment(2, 3, large_amount),
            ]
        ),
    )
    two_thirds = Decimal("6666666666666666.653333")
    one_third = Decimal("3333333333333333.326667")
    assert rows(amounts.order_year_ledger(spark, source)) == [
        (1, 3, 2 * large_amount, two_thirds, two_thirds),
        (2, 3, large_amount, one_third, one_third),
    ]
    # When allocating by amount, each instalment's share is rounded before summing per order.
    assert rows(amounts.ledger_by_amount(spark, source)) == [
        (1, 2024, 2 * large_amount, 2 * one_third, 2 * one_third),
        (2, 2024, large_amount, one_third, one_third),
    ]


def test_allocations_by_count_sum_to_line_total(spark, messy):
    line_total_col = coalesce("n_credits", lit(1)) * col("line_amount") + coalesce(
        "credit_amount", lit(0)
    )
    lines_df = (
        build_year_ledger(Tables.from_folder(spark, messy), 2024)
        .filter("line_amount is not null")
        .groupBy("invoice_line_id")
        .agg(
            F.sum("invoiced"), F.max(line_total_col), F.sum("n_own"), F.max("n_sharing")
        )
    )
    for _, allocated_total, line_total, n_own, n_sharing in rows(lines_df):
        assert n_own == n_sharing
        assert abs(allocated_total - line_total) <= n_sharing * Decimal("0.0000005")


def test_allocations_by_amount_sum_to_net_line_amount_across_years(spark, messy):
    tables = Tables.from_folder(spark, messy)
    net_by_line = {
        row.line_id: (row.amount or 0) + row.credit_amount
        for row in with_net_amount(tables.billing_lines).collect()
    }
    lines_df = (
        prorate_instalments(tables)
        .groupBy("invoice_line_id")
        .agg(F.sum("invoiced"), count("*"))
    )
    for line_id, allocated_total, n_shares in rows(lines_df):
        assert abs(allocated_total - net_by_line[line_id]) <= n_shares * Decimal(
            "0.0000005"
        )
