"""Test each audit job on small edge-case inputs against hand-calculated results."""

import pytest

from orderbook.jobs import all_jobs
from tests.builders import (
    ABANDONED,
    CONTRACT,
    CREDIT_NOTE,
    QUOTE,
    START,
    SUPERSEDED,
    entry,
    field,
    instalment,
    invoice,
    line,
    assign_instalment_ids,
    order,
    period,
)
from tests.by_hand import Case, assert_as_expected, run_cases

ORDER_FOREIGN_KEYS = {"product_id": 1, "customer_id": 1, "payer_id": 1}
DIMENSION_TABLES = {"products": [{"product_id": 1}], "parties": [{"party_id": 1}]}

# Invoice 5 has two lines and a paid amount of 60. Its line 51 (amount 100) has credits of -10 and -20, and
# bills two instalments of order 1, one in 2023 and one in 2024. Each year therefore has 2 * 100 - 30 = 170
# invoiced and (2 * 60 - 30) / 2 = 45 paid. In 2024, credit line 61 has its own instalment, and structure 20
# invoices 8 on order 2, which has no dates. Order 1's product belongs to two families.
CREDIT_NOTE_TABLES = DIMENSION_TABLES | {
    "billing_docs": [
        order(1, **ORDER_FOREIGN_KEYS),
        order(2, **ORDER_FOREIGN_KEYS),
        invoice(5, total_amount=141, paid_amount=60),
        invoice(6, total_amount=-30, doc_type=CREDIT_NOTE),
        invoice(7, total_amount=8, paid_amount=8, structure_id=20),
    ],
    "billing_lines": [
        line(1, 1),
        line(2, 2),
        line(51, 5, 100),
        line(52, 5, 40),
        line(71, 7, 8),
    ]
    + [line(61, 6, -10, source=51), line(62, 6, -20, source=51)],
    "instalments": assign_instalment_ids(
        [
            instalment(1, 51, 25, "2023-05-01"),
            instalment(1, 51, 75),
            instalment(2, 61, -10),
            instalment(2, 71, 8),
        ]
    ),
    "custom_fields": period(1, "1/1/2023", "1/1/2024") + [field(1, START, "1/1/2025")],
    "product_families": [{"product_id": 1, "family_id": n} for n in (1, 2)],
}
VALID_FOREIGN_KEYS = [
    *(
        f"billing_docs.{name}_id"
        for name in ("customer", "payer", "author", "product", "status", "structure")
    ),
    *(
        "billing_lines.doc_id",
        "billing_lines.source_line_id",
        "instalments.order_line_id",
        "instalments.invoice_line_id",
    ),
    *(
        "custom_fields.entity_id",
        "enrolment_links.doc_id",
        "parties.category_id",
        "products.theme_id",
    ),
    "product_families.family_id",
]
# Synthetic company names and registration numbers.
COMPANIES = [
    ("Café du Port", None),
    ("CAFE-DU-PORT ", "111 222 333 00044"),
    ("Other", "11122233300044"),
]
COMPANIES += [("!!", "0" * 14), ("?", "0" * 14), (None, "123"), (None, "123")]

CASES = {
    "repeated_credit_overcount": Case(CREDIT_NOTE_TABLES, [(1, 51, 2, 75, 100, 30)]),
    "cross_year_invoice_lines": Case(
        CREDIT_NOTE_TABLES, [(51, 5, 2023, 2024, 2, 100, 100)]
    ),
    "cross_structure_billing": Case(CREDIT_NOTE_TABLES, [(10, 20, 1, 1, 8, 8, 8)]),
    "double_counted_credits": Case(CREDIT_NOTE_TABLES, [(61, -10, 2024, 51, 2023)]),
    "unscheduled_invoice_lines": Case(CREDIT_NOTE_TABLES, [(52, 5, 10, 40, 30)]),
    "report_fanout_audit": Case(CREDIT_NOTE_TABLES, [(1, 2, 1, 2, 170, 170)]),
    "report_bridge": Case(CREDIT_NOTE_TABLES, [(10, 168, 8, -10, 170, 340)]),
    "allocation_gap": Case(
        CREDIT_NOTE_TABLES, [(10, 2023, 170, 17.5, 152.5), (10, 2024, 168, 50.5, 117.5)]
    ),
    "invoice_reconciliation": Case(
        CREDIT_NOTE_TABLES,
        [
            (10, "invoiced", 111, -1, -20, 70, 170, 330),
            (10, "paid", 60, 0, -30, 15, 45, 90),
        ]
        + [(20, measure, 8, 0, 0, 0, 0, 8) for measure in ("invoiced", "paid")],
    ),
    # To test precedence, each instalment also meets the conditions of later outcomes where possible.
    "instalment_reconciliation": Case(
        {
            "billing_docs": [
                order(1),
                order(2, status_id=None),
                order(3, doc_type=QUOTE, status_id=ABANDONED),
                invoice(4, doc_type=None),
            ],
            "billing_lines": [line(n, n) for n in range(1, 6)],
            "instalments": assign_instalment_ids(
                [
                    instalment(None, None, 1, due=None, start="2024-01-01"),
                    instalment(3, None, 2),
                    instalment(2, None, 4),
                ]
                + [
                    instalment(1, None, None),
                    instalment(1, 5, 8),
                    instalment(1, 99, 16),
                    instalment(1, 3, 32),
                ]
                + [instalment(1, 4, 64, start="2023-12-31")]
            ),
        },
        [
            (None, "no_due_date", 1, 1),
            (2024, "no_order", 1, 2),
            (2024, "order_not_live", 1, 4),
            (2024, "unbilled", 1, 0),
        ]
        + [
            (2024, "no_invoice", 2, 24),
            (2024, "other_type", 1, 32),
            (2023, "billed", 1, 64),
        ],
    ),
    # To test precedence, each order also matches all later exclusion reasons.
    "order_exclusion_reasons": Case(
        DIMENSION_TABLES
        | {
            "billing_docs": [
                order(1, status_id=SUPERSEDED, disabled=1),
                order(2, disabled=None),
                order(3, product_id=2),
            ]
            + [
                order(4, product_id=1, customer_id=1, payer_id=2),
                *(order(n, **ORDER_FOREIGN_KEYS) for n in (5, 6, 7)),
            ],
            "custom_fields": period(5, "1/1/2030", "soon")
            + period(6, "1/1/2023", "31/12/2023")
            + period(7, "1/1/2025", "1/1/2024")
            + period(7, "31/12/2024", "1/1/2020"),
        },
        list(
            enumerate(
                [
                    "not_live",
                    "disabled",
                    "no_product",
                    "no_party",
                    "no_dates",
                    "other_year",
                    "reported",
                ],
                1,
            )
        ),
    ),
    "amendment_link_audit": Case(
        {
            "billing_docs": [
                order(1, status_id=SUPERSEDED),
                order(2, disabled=1),
                order(3, status_id=ABANDONED),
            ],
            "billing_lines": [line(n, n) for n in (1, 2, 3)],
            "instalments": assign_instalment_ids(
                [
                    instalment(*row)
                    for row in (
                        (1, 70, 5),
                        (1, 70, None),
                        (2, 70, 4),
                        (1, 71, 3),
                        (3, 71, 3),
                        (1, None, 9),
                        (2, 72, 9),
                    )
                ]
            ),
        },
        [(70, 2, 5, 1, 4, False), (71, 1, 3, 0, 0, True)],
    ),
    "amount_mismatches": Case(
        {
            "billing_docs": [
                order(1, total_amount=10),
                order(2, total_amount=5, status_id=ABANDONED),
                invoice(3),
                invoice(4, total_amount=0),
            ],
            "billing_lines": [line(11, 1, 10), line(12, 1), line(21, 2, 5.01)],
            "instalments": assign_instalment_ids(
                [instalment(11, None, 4), instalment(11, None, None, due=None)]
            ),
        },
        [("document", 2, 5, 1, 5.01, -0.01), ("document", 3, None, 0, 0, None)]
        + [("order_line", 11, 10, 2, 4, 6), ("order_line", 12, None, 0, 0, None)],
    ),
    # Code list entry 1 exists as a site but not as a constant.
    "broken_references": Case(
        {
            "action_links": [{"action_id": action} for action in (1, 2, 2, 3, None)],
            "training_actions": [{"action_id": 1, "status_id": 1, "site_id": 1}],
            "code_lists": [entry("site", 1)],
        },
        [("action_links.action_id", 5, 1, 3, 2), ("action_links.doc_id", 5, 5, 0, 0)]
        + [
            ("training_actions.status_id", 1, 0, 1, 1),
            ("training_actions.site_id", 1, 0, 0, 0),
        ]
        + [(name, 0, 0, 0, 0) for name in VALID_FOREIGN_KEYS],
    ),
    "custom_field_conflicts": Case(
        {
            "billing_docs": [order(1), order(2), order(3, disabled=1)],
            "custom_fields": [
                field(1, START, "1/2/2024"),
                field(1, START, "2024-02-01"),
            ]
            + [
                field(n, CONTRACT, text)
                for n, text in (
                    (1, "5"),
                    (1, "6"),
                    (1, "six"),
                    (2, "5"),
                    (2, "5"),
                    (3, "5"),
                    (3, "6"),
                )
            ],
        },
        [(1, START, 2, 1), (1, CONTRACT, 3, 2)],
    ),
    "cofunded_enrolments": Case(
        {
            "billing_docs": [
                order(1, status_id=SUPERSEDED),
                order(2, payer_id=7),
                order(3, payer_id=7),
                order(4),
            ],
            "enrolment_links": [
                {"doc_id": n, "enrolment_id": enrolment_id}
                for enrolment_id, order_ids in {
                    1: (1, 2, 3, 4),
                    2: (1, 2, 2),
                    None: (2, 3),
                }.items()
                for n in order_ids
            ],
        },
        [(1, 3, 1, 2)],
    ),
    # Orders 1 and 2 overlap by one day, 3 starts the day after 2 ends, 4 has inverted dates, and 5 has another product.
    "overlapping_orders": Case(
        {
            "billing_docs": [
                order(n, customer_id=1, product_id=1 + (n == 5)) for n in range(1, 6)
            ],
            "custom_fields": [
                row
                for n, (start_day, end_day) in enumerate(
                    [(1, 10), (10, 20), (21, 30), (9, 8), (1, 30)], 1
                )
                for row in period(
                    n, f"{start_day}/5/2024 18:00:00", f"{end_day}/5/2024"
                )
            ],
        },
        [(1, 1, 1, 1, 2), (2, 1, 1, 1, 1)],
    ),
    "duplicate_companies": Case(
        {
            "parties": [
                {
                    "party_id": n,
                    "company_name": name,
                    "registration_no": registration_no,
                }
                for n, (name, registration_no) in enumerate(COMPANIES, 1)
            ]
        },
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    ),
    # Sampling points 25,000 and 125,000 equal the running totals at invoices 1 and 4. The next is a cent past invoice 5.
    "invoice_audit_sample": Case(
        {
            "billing_docs": [
                invoice(n, total_amount=total)
                for n, total in enumerate(
                    [25_000, 10_000, -500, 90_000, 49_999.99, 0.01], 1
                )
            ]
            + [invoice(7, total_amount=24_999.99, structure_id=None)]
        },
        [(1, 10, 25_000, 1), (4, 10, 90_000, 2), (6, 10, 0.01, 1)],
    ),
}


@pytest.fixture(scope="module")
def audit_results(request, spark, extracts):
    return run_cases(request, spark, extracts, CASES)


@pytest.mark.parametrize("name", CASES)
def test_result_matches_expected_rows(audit_results, name):
    assert_as_expected(audit_results[name].result(), CASES[name])


def test_every_audit_has_a_case():
    assert CASES.keys() == {
        name for name, job in all_jobs().items() if ".audits." in job.__module__
    }
