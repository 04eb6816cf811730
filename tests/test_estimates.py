"""Tests comparing sketch estimates with exact results, on groups large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from orderbook.plans.analytics import estimates
from tests.builders import ABANDONED, invoice, order
from tests.compare import rows

STRUCTURES = [1] * 6 + [2] * 3 + [None]


@pytest.fixture(scope="module")
def invoices():
    rng = random.Random(0)
    payers = [*[1] * 25, *[2] * 21, *[3] * 15, *[4] * 8, *[None] * 30]
    return [
        invoice(
            0, structure_id=3, total_amount=Decimal("9999999999999999.99"), payer_id=9
        ),
        invoice(1, structure_id=4),
        *(
            invoice(
                doc_id,
                structure_id=rng.choice(STRUCTURES),
                total_amount=Decimal(int(rng.lognormvariate(11, 2)) - 500).scaleb(-2),
                payer_id=(
                    rng.choice(payers)
                    if rng.random() < 0.1
                    else rng.randrange(10, 50_000)
                ),
            )
            for doc_id in range(2, 120_000)
        ),
    ]


def test_distinct_counts_are_within_five_percent(spark, extracts):
    rng = random.Random(1)
    active_orders = [
        order(n, structure_id=rng.choice(STRUCTURES), customer_id=rng.randrange(40_000))
        for n in range(60_000)
    ]
    active_orders.append(order(-1, structure_id=3))
    links = [
        {"doc_id": rng.choice([0, rng.randrange(70_000)]), "enrolment_id": n // 2}
        for n in range(150_000)
    ]
    source = extracts(
        billing_docs=[*active_orders, order(-2, structure_id=4, status_id=ABANDONED)],
        enrolment_links=links,
    )

    result = rows(estimates.approx_distinct_reach(spark, source))
    assert [row[:2] for row in result] == [
        (False, None),
        (False, 1),
        (False, 2),
        (False, 3),
        (True, None),
    ]
    for is_total, structure, n_orders, n_customers, n_enrolments in result:
        customer_by_order = {
            row["doc_id"]: row.get("customer_id")
            for row in active_orders
            if is_total or row["structure_id"] == structure
        }
        enrolment_ids = {
            link["enrolment_id"]
            for link in links
            if link["doc_id"] in customer_by_order
        }
        assert n_orders == len(customer_by_order)
        assert n_customers == pytest.approx(
            len(set(customer_by_order.values()) - {None}), rel=0.05
        )
        assert n_enrolments == pytest.approx(len(enrolment_ids), rel=0.05)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, extracts, invoices):
    result = rows(
        estimates.approx_invoice_quantiles(spark, extracts(billing_docs=invoices))
    )
    assert [row[0] for row in result] == [None, 1, 2, 3]
    for structure, n_invoices, *quantiles in result:
        totals = sorted(
            row["total_amount"] for row in invoices if row["structure_id"] == structure
        )
        assert n_invoices == len(totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.002 * n_invoices + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * n_invoices <= max_rank + tolerance
            )


def test_includes_frequent_payers_and_excludes_rare_payers(spark, extracts, invoices):
    result = rows(
        estimates.approx_frequent_payers(spark, extracts(billing_docs=invoices))
    )
    for structure in (None, 1, 2, 3):
        exact_counts = Counter(
            row["payer_id"]
            for row in invoices
            if row["structure_id"] == structure and row["payer_id"]
        )
        n_invoices = exact_counts.total()
        frequent_payers = {
            payer: (total, estimate)
            for structure_id, payer, total, estimate in result
            if structure_id == structure
        }
        assert {
            payer for payer, count in exact_counts.items() if count >= 0.02 * n_invoices
        } <= frequent_payers.keys()
        for payer, (total, estimate) in frequent_payers.items():
            assert total == n_invoices
            assert exact_counts[payer] >= 0.01 * n_invoices
            assert abs(estimate - exact_counts[payer]) <= 0.005 * n_invoices
