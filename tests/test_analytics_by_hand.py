"""Test each analytics job on small edge-case inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from orderbook.jobs import all_jobs
from orderbook.trials import SAMPLE_DATE
from tests.builders import (
    ABANDONED,
    CONTRACT,
    CREDIT_NOTE,
    DOMAIN,
    QUOTE,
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


def days_ago(n_days, time="00:00:00"):
    return f"{SAMPLE_DATE - timedelta(n_days)} {time}"


# In 2024, orders 1 to 3 have (scheduled, invoiced, paid) amounts of (100, 100, 50), (40, 30, 30) and (7, 0, 0).
# Order 4 is active without amounts, and order 5 is disabled with (20, 20, 0).
YEAR_TABLES = {
    "billing_docs": [
        order(1, product_id=1, customer_id=1, payer_id=1),
        order(2, product_id=2, customer_id=1, payer_id=2),
        order(3, product_id=2, customer_id=1, payer_id=3, structure_id=20),
        order(4, structure_id=None),
        order(5, product_id=1, payer_id=9, disabled=1),
        *(invoice(10 + n, paid_amount=paid) for n, paid in ((1, 50), (2, 30), (5, 0))),
    ],
    "billing_lines": [
        *(line(n, n) for n in range(1, 6)),
        line(11, 11, 100),
        line(12, 12, 30),
        line(15, 15, 20),
    ],
    "instalments": assign_instalment_ids(
        [
            instalment(1, 11, 100),
            instalment(2, 12, 40),
            instalment(3, None, 7),
            instalment(5, 15, 20),
        ]
    ),
    "custom_fields": [
        row for n in range(1, 6) for row in period(n, "1/1/2024", "2/1/2024")
    ],
    "parties": [
        {"party_id": 1},
        *({"party_id": n, "registration_no": "0", "category_id": 1} for n in (2, 3)),
    ],
    "product_families": [
        {"product_id": p, "family_id": f, "is_main": m}
        for p, f, m in ((1, 2, 1), (1, 3, 0), (2, 3, 1))
    ],
    "code_lists": [
        *(
            entry("family", n, parent_id=parent)
            for n, parent in ((1, None), (2, 1), (3, 1), (8, 9), (9, 8))
        ),
        entry("constant", 1, "F", "Fund"),
        entry("constant", 2, label="Remote"),
        entry("site", 1, "EAST"),
    ],
    "training_actions": [
        {"action_id": n, "site_id": 1, "status_id": 2} for n in (1, 2)
    ],
    "action_links": [
        {"doc_id": n, "action_id": action}
        for n, action in ((1, 1), (1, 2), (2, 1), (3, 2), (3, None))
    ],
    "enrolment_links": [{"doc_id": 1, "enrolment_id": 1}] * 4,
    "user_structures": [
        {"user_id": u, "structure_id": s}
        for u, s in ((1, 10), (1, 10), (1, 20), (2, None), (None, 10))
    ],
}
AMOUNTS_BY_AGE_DAYS = {0: 1, 1: 2, 30: 4, 31: 8, 60: 16, 61: 32, 90: 64, 91: 128}
INACTIVE_MONTH_ROWS = [
    (10, date(2024, month, 1), 0, 0, 0, 15) for month in range(3, 12)
]

CASES = {
    "family_amounts_rollup": Case(
        YEAR_TABLES,
        [
            (0, None, None, None, 4, 147, 130, 80),
            *((level, None, None, None, 1, None, None, None) for level in (1, 2, 3)),
        ]
        + [(1, 10, None, None, 2, 140, 130, 80), (2, 10, 1, None, 2, 140, 130, 80)]
        + [(3, 10, 1, 2, 1, 100, 100, 50), (3, 10, 1, 3, 1, 40, 30, 30)]
        + [
            (1, 20, None, None, 1, 7, 0, 0),
            (2, 20, 1, None, 1, 7, 0, 0),
            (3, 20, 1, 3, 1, 7, 0, 0),
        ],
    ),
    "family_subtree_amounts": Case(
        YEAR_TABLES,
        [(1, 3, 4, 167, 150, 80), (2, 1, 2, 120, 120, 50), (3, 1, 4, 167, 150, 80)]
        + [(8, 2, 0, None, None, None), (9, 2, 0, None, None, None)],
    ),
    "funding_mix": Case(
        YEAR_TABLES,
        [
            ("5", "5", "Non", 1, 1, 100, 100, 50, 10 / 13),
            ("5", "F - Fund", "Oui", 2, 2, 47, 30, 30, 3 / 13),
        ],
    ),
    "site_activity": Case(
        YEAR_TABLES,
        [("EAST", "Remote", 2, 1, 4, 130, 32.5), (None, None, 2, 0, 0, 0, None)],
    ),
    "user_scope_totals": Case(
        YEAR_TABLES, [(1, 2, 3, 147, 130, 80), (2, 0, 0, None, None, None)]
    ),
    "payer_concentration": Case(
        YEAR_TABLES,
        [(1, 100, 1, 2 / 3, 2 / 3), (2, 30, 2, 0.2, 13 / 15), (9, 20, 3, 2 / 15, 1)],
    ),
    # Eleven products tie for second place. Ties are broken by ascending product ID.
    "top_products": Case(
        {
            "billing_docs": [order(1), invoice(2)],
            "billing_lines": [
                line(99, 1),
                *({**line(n, 2, 5 + (n == 12)), "product_id": n} for n in range(1, 13)),
            ],
            "instalments": assign_instalment_ids(
                [instalment(99, n, 1) for n in range(1, 13)]
            ),
            "products": [{"product_id": n, "code": "SAME"} for n in (1, 2)],
        },
        [
            (10, 12, None, 1, 1, 6),
            *((10, n, "SAME" if n < 3 else None, n + 1, 1, 5) for n in range(1, 10)),
        ],
    ),
    # There is no row for 2023, so the year-over-year change for 2024 is null.
    "structure_year_trend": Case(
        {
            "billing_docs": [order(1), invoice(2, paid_amount=30)],
            "billing_lines": [
                line(1, 1),
                line(2021, 2, 20),
                line(2022, 2, 50),
                line(2024, 2, 0),
            ],
            "instalments": assign_instalment_ids(
                [instalment(1, year, 1, f"{year}-05-01") for year in (2021, 2022, 2024)]
            ),
        },
        [
            (10, 2021, 1, 1, 20, 10, 0.5, None),
            (10, 2022, 1, 1, 50, 10, 0.2, 30),
            (10, 2024, 1, 1, 0, 10, None, None),
        ],
    ),
    "customer_retention": Case(
        {
            "billing_docs": [
                order(1, customer_id=1),
                order(2, customer_id=2),
                order(3, customer_id=1),
                order(4),
            ],
            "billing_lines": [line(n, n) for n in range(1, 5)],
            "instalments": assign_instalment_ids(
                [
                    instalment(1, None, 1, "2022-12-31", start="2020-01-01"),
                    instalment(2, None, None, "2022-01-01"),
                ]
                + [
                    instalment(1, None, 2),
                    instalment(3, None, 4),
                    instalment(4, None, 8),
                ]
            ),
        },
        [(2022, 2022, 2, 1, 1), (2022, 2024, 1, 6, 0.5)],
    ),
    "line_origins": Case(
        {
            "billing_lines": [
                line(n, 10 * n, source=source)
                for n, source in enumerate([99, 1, 2, 4, 4], 1)
            ]
        },
        [
            (1, 1, 10, 0, False),
            (2, 1, 10, 1, False),
            (3, 1, 10, 2, False),
            *((n, None, None, None, True) for n in (4, 5)),
        ],
    ),
    "amendment_chains": Case(
        {
            "billing_docs": [
                order(1, version=2, total_amount=70),
                order(2, version=1, status_id=SUPERSEDED),
                order(3, total_amount=100, status_id=None),
                order(4),
                order(5, doc_type=QUOTE),
            ],
            "billing_lines": [
                line(n, n, source=source)
                for n, source in enumerate([2, 3, 5, 5, None], 1)
            ],
        },
        [(3, 1, 3, 1, -30)],
    ),
    "billing_clusters": Case(
        {
            "billing_docs": [
                *(order(n, total_amount=n) for n in (5, 6, 7)),
                order(8, status_id=ABANDONED),
                invoice(1, total_amount=10, paid_amount=4),
                invoice(2, total_amount=-3, doc_type=CREDIT_NOTE),
                invoice(3, doc_type=None),
            ],
            "billing_lines": [line(n, n) for n in range(1, 9)],
            "instalments": assign_instalment_ids(
                [
                    instalment(*link, 1)
                    for link in ((5, 1), (6, 1), (6, 2), (8, 2), (8, 3), (7, 3))
                ]
            ),
        },
        [(5, 2, 2, 11, 7, 4), (7, 1, 1, 7, 0, 0)],
    ),
    # Invoice n is n days old. Invoice 200 has no due date, 201 is paid, and 202 is overpaid.
    "receivables_ageing": Case(
        {
            "billing_docs": [
                invoice(n, total_amount=balance + 1, paid_amount=1)
                for n, balance in (
                    AMOUNTS_BY_AGE_DAYS | {200: 256, 201: 0, 202: -1}
                ).items()
            ],
            "billing_lines": [line(n, n) for n in AMOUNTS_BY_AGE_DAYS],
            "instalments": assign_instalment_ids(
                [
                    instalment(None, n, 1, days_ago(n + offset, "23:59:59"))
                    for n in AMOUNTS_BY_AGE_DAYS
                    for offset in (0, 500)
                ]
            ),
        },
        [(None, 9, 511, 1, 6, 24, 96, 128, 256)],
    ),
    "unbilled_backlog": Case(
        {
            "billing_docs": [
                order(1),
                order(2, disabled=1),
                order(3),
                order(4, status_id=SUPERSEDED),
            ],
            "billing_lines": [line(n, n) for n in range(1, 5)],
            "instalments": assign_instalment_ids(
                [
                    instalment(1, None, 5, days_ago(0, "23:59:59")),
                    instalment(1, None, 9, days_ago(-1)),
                    instalment(1, 77, 9),
                ]
                + [
                    instalment(2, None, 5, days_ago(3)),
                    instalment(2, None, None, days_ago(10)),
                ]
                + [instalment(3, None, 6, days_ago(1)), instalment(4, None, 9)]
            ),
        },
        [(1, 10, 1, 5, 0, 2), (2, 10, 2, 5, 10, 3), (3, 10, 1, 6, 1, 1)],
    ),
    "monthly_schedule": Case(
        {
            "billing_docs": [order(1)],
            "billing_lines": [line(1, 1)],
            "instalments": assign_instalment_ids(
                [
                    instalment(1, None, 5, "2024-02-29", start="2023-01-01"),
                    instalment(1, 77, 10, "2024-02-01"),
                ]
                + [
                    instalment(1, None, -1, "2024-12-31 23:59:59"),
                    instalment(1, None, 9, "2025-01-01"),
                ]
            ),
        },
        [
            (10, date(2024, 1, 1), 0, 0, 0, 0),
            (10, date(2024, 2, 1), 2, 15, 5, 15),
            (10, date(2024, 12, 1), 1, -1, -1, 14),
        ]
        + INACTIVE_MONTH_ROWS,
    ),
    "domain_quarter_schedule": Case(
        {
            "billing_docs": [order(1), order(2)],
            "billing_lines": [line(1, 1), line(2, 2)],
            "instalments": assign_instalment_ids(
                [
                    instalment(1, None, 1, "2024-03-31"),
                    instalment(1, None, 2, "2024-04-01"),
                    instalment(2, None, None),
                ]
            ),
            "custom_fields": [
                field(1, DOMAIN, value) for value in ("1", "2", "2", "none")
            ],
            "code_lists": [
                entry("constant", 1, text1="art"),
                entry("constant", 2, text1="Zinc"),
            ],
        },
        [(10, "Zinc", 1, 2, 0, 0, 3), (10, None, 0, 0, 0, 0, 0)],
    ),
    # Order 1 reaches its contract amount, exceeds it only intraday, exceeds it for a month, then drops below it.
    "contract_consumption": Case(
        {
            "billing_docs": [order(1), order(2), order(3)],
            "billing_lines": [line(1, 1)],
            "instalments": assign_instalment_ids(
                [
                    instalment(1, None, amount, f"2024-0{month}-01")
                    for month, amount in (
                        (1, 100),
                        (2, 5),
                        (2, -5),
                        (3, 0.01),
                        (4, -50),
                    )
                ]
            ),
            "custom_fields": [
                field(n, CONTRACT, text)
                for n, text in ((1, "100"), (1, "99,5"), (2, "7"), (3, "tbd"))
            ],
        },
        [(1, 100, 50.01, 49.99, date(2024, 3, 1)), (2, 7, 0, 7, None)],
    ),
    # Covers a leap day, positive and negative half-cent rounding, a prior-year start, and an inverted date range.
    "revenue_accrual": Case(
        {
            "billing_docs": [
                order(n, structure_id=n, total_amount=total)
                for n, total in enumerate([30, 0.01, -0.01, 40, 9], 1)
            ],
            "custom_fields": period(1, "28/2/2024", "1/3/2024")
            + period(2, "30/6/2024", "1/7/2024")
            + period(3, "31/12/2024", "1/1/2025")
            + period(4, "29/12/2023", "1/1/2024") * 2
            + period(5, "2/5/2024", "1/5/2024"),
        },
        [
            (1, date(2024, 2, 1), 1, 20),
            (1, date(2024, 3, 1), 1, 10),
            (3, date(2024, 12, 1), 1, -0.01),
        ]
        + [
            (2, date(2024, 6, 1), 1, 0.01),
            (2, date(2024, 7, 1), 1, 0.01),
            (4, date(2024, 1, 1), 1, 10),
        ],
    ),
    # The sketches give exact results on inputs this small.
    "approx_distinct_reach": Case(
        YEAR_TABLES,
        [
            (True, None, 5, 1, 1),
            (False, None, 1, 0, 0),
            (False, 10, 3, 1, 1),
            (False, 20, 1, 1, 0),
        ],
    ),
    "approx_invoice_quantiles": Case(
        {
            "billing_docs": [
                invoice(n, total_amount=total)
                for n, total in enumerate([None] + [-1] * 60 + [5] * 35 + [9] * 5)
            ]
        },
        [(10, 100, -1, 5, 9)],
    ),
    "approx_frequent_payers": Case(
        {
            "billing_docs": [
                invoice(n, payer_id=payer)
                for n, payer in enumerate([None, 1] + [2] * 4 + [3] * 195)
            ]
        },
        [(10, 2, 200, 4), (10, 3, 200, 195)],
    ),
}


@pytest.fixture(scope="module")
def analytics_results(request, spark, extracts):
    return run_cases(request, spark, extracts, CASES)


@pytest.mark.parametrize("name", CASES)
def test_result_matches_expected_rows(analytics_results, name):
    assert_as_expected(analytics_results[name].result(), CASES[name])


def test_every_analytics_job_has_a_case():
    assert CASES.keys() == {
        name for name, job in all_jobs().items() if ".analytics." in job.__module__
    }
