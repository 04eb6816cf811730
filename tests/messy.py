"""Random billing tables with valid primary keys but otherwise dirty data. All data is synthetic.

Any other column may be null, foreign keys are orphaned or cyclic, amounts net to zero, and IDs are
negative or very large. Each foreign key column is skewed, with one hot key in about a third of the rows.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from orderbook.trials import SAMPLE_STRUCTURE, SAMPLE_USER
from tests import builders as b

TEXTS = [
    "",
    " ",
    "NULL",
    "N/A",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "é",
    "e\u0301",
    "😀",
]
DATES = [
    "2024-02-29",
    "1/3/2024",
    "01/03/2024",
    "31/12/2024 23:59:59",
    "20250630",
    "2023-06-15T08:00:00",
    " 2022-01-01 ",
    "2024-03-31 02:30:00",
    "9999-12-31",
    "1753-01-01",
    "",
    " ",
    "30/02/2024",
    "1752-12-31",
    "2024-3-1",
    "soon",
]
AMOUNTS = [
    "1234,5",
    "1234,50",
    "+20.005",
    "-0,005",
    "0",
    " 300 ",
    "9999999999,99",
    "9999999999,995",
    "1e4",
    "",
    "1 000",
]
DOMAIN_IDS = ["1", "01", " 2 ", "+3", "4", "", "-1", "77", "1.0", "9223372036854775808"]
COMPANIES = ["Étoile SA", "ETOILE s.a.", "E\u0301toile-SA", "Cœur", "Coeur", "", "--"]
COMPANIES += [f"Atelier {n}" for n in range(150)]
NUMBERS = [
    "",
    "0" * 14,
    "123 456 789 00012",
    "12345678900012",
    "1234",
    *(f"{n:014d}" for n in range(1, 150)),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        return [
            0,
            -7,
            2**63 - 1,
            -(2**63),
            *rng.sample(range(1, 10 * count), count - 4),
        ]

    def pick_or_null(values: Sequence) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def pick_fk(parent_ids: Sequence[int], hot_key: int | None = None) -> object:
        draw = rng.random()
        if draw < 0.33:
            return parent_ids[0] if hot_key is None else hot_key
        return -999 if draw < 0.36 else pick_or_null(parent_ids)

    def pick_amount() -> object:
        return pick_or_null(
            [
                0,
                100,
                -100,
                "0.01",
                *(Decimal(rng.randint(-(10**5), 10**7)) / 100 for _ in range(4)),
            ]
        )

    def pick_timestamp() -> object:
        typical_values = (
            datetime(2022, 6, 1) + timedelta(hours=rng.randint(0, 28_000))
            for _ in range(12)
        )
        boundary_values = (
            "1900-01-01",
            "2099-12-31",
            "2024-01-01",
            "2024-12-31 23:59:59.999999",
            "2025-06-30 18:00:00",
        )
        return pick_or_null([*typical_values, *boundary_values])

    order_ids = generate_ids(150)
    invoice_ids = list(range(5000, 5300))
    order_line_ids = generate_ids(400)
    invoice_line_ids = list(range(9000, 9800))
    party_ids = generate_ids(120)
    action_ids = generate_ids(20)
    product_ids = generate_ids(12)
    family_ids = generate_ids(14)
    structure_ids = [SAMPLE_STRUCTURE, 1, 2, 3, 4]
    constant_ids = [1, 0, 2, 3, 4, b.SIGNED]

    def make_header(doc_id: int, doc_type: object) -> dict:
        return {
            "doc_id": doc_id,
            "doc_type": doc_type,
            "status_id": pick_or_null([*[b.SIGNED] * 6, 5, b.SUPERSEDED, b.ABANDONED]),
            "structure_id": pick_fk(structure_ids),
            "disabled": pick_or_null([*[0] * 8, 1, 2]),
            "product_id": pick_fk(product_ids),
            "version": pick_or_null([1, 2, 3]),
            **{name: pick_amount() for name in ("paid_amount", "total_amount")},
            **{
                name: pick_fk(party_ids)
                for name in ("author_id", "customer_id", "payer_id")
            },
            **{
                name: pick_or_null(TEXTS)
                for name in ("ref", "subject", "internal_ref", "external_ref")
            },
        }

    def make_lines(line_ids: list[int], doc_ids: list[int]) -> list[dict]:
        rows = [
            b.line(
                n,
                pick_fk(doc_ids),
                pick_amount(),
                pick_fk(line_ids) if rng.random() < 0.3 else None,
            )
            for n in line_ids
        ]
        rows[0]["doc_id"] = doc_ids[0]
        return [
            {**row, "product_id": pick_or_null([*product_ids, -999])} for row in rows
        ]

    def make_code_entries(kind: str, entry_ids: list[int]) -> list[dict]:
        texts = ["A", "a", "A/é", "B", ""]
        return [
            b.entry(
                kind,
                n,
                pick_or_null(texts),
                pick_or_null(texts),
                text1=pick_or_null(texts),
                parent_id=pick_or_null([*entry_ids, -999]),
            )
            for n in entry_ids
        ]

    docs = [make_header(n, b.ORDER) for n in order_ids]
    docs += [
        make_header(n, pick_or_null([*[b.INVOICE] * 6, b.CREDIT_NOTE, b.QUOTE]))
        for n in invoice_ids
    ]
    docs[0] |= b.order(order_ids[0], structure_id=SAMPLE_STRUCTURE)
    docs[len(order_ids)] |= b.invoice(invoice_ids[0], structure_id=SAMPLE_STRUCTURE)
    invoice_line_fks = [
        pick_fk(invoice_line_ids) if rng.random() < 0.75 else None for _ in range(3000)
    ]
    values_by_field = {
        b.DOMAIN: DOMAIN_IDS,
        b.START: DATES,
        b.END: DATES,
        b.CONTRACT: AMOUNTS,
        12: TEXTS,
        None: TEXTS,
    }
    return {
        "billing_docs": docs,
        "billing_lines": make_lines(order_line_ids, order_ids)
        + make_lines(invoice_line_ids, invoice_ids),
        "instalments": b.assign_instalment_ids(
            [
                b.instalment(
                    pick_fk(order_line_ids),
                    fk,
                    pick_amount(),
                    pick_timestamp(),
                    pick_timestamp(),
                )
                for fk in invoice_line_fks
            ]
        ),
        "custom_fields": [
            b.field(entity_id, field_id, pick_or_null(texts))
            for entity_id in [*order_ids, None, -999, invoice_ids[0]]
            for field_id, texts in values_by_field.items()
            for _ in range(rng.choice([0, 1, 1, 2, 4]))
        ],
        "action_links": [
            {"doc_id": pick_fk(order_ids), "action_id": pick_fk(action_ids)}
            for _ in range(600)
        ],
        "enrolment_links": [
            {"doc_id": pick_fk(order_ids), "enrolment_id": pick_fk(range(300))}
            for _ in range(900)
        ],
        "parties": [
            {
                "party_id": n,
                "company_name": pick_or_null(COMPANIES),
                "registration_no": pick_or_null(NUMBERS),
                "category_id": pick_fk(constant_ids),
                "person_name": pick_or_null(TEXTS),
            }
            for n in party_ids
        ],
        "training_actions": [
            {
                "action_id": n,
                "ref": pick_or_null(TEXTS),
                "label": pick_or_null(TEXTS),
                "status_id": pick_fk(constant_ids),
                "site_id": pick_fk([1, 2, 3]),
            }
            for n in action_ids
        ],
        "products": [
            {
                "product_id": n,
                "code": pick_or_null(TEXTS),
                "theme_id": pick_fk(constant_ids),
            }
            for n in product_ids
        ],
        "product_families": [
            {
                "product_id": pick_fk(product_ids),
                "family_id": pick_fk(family_ids),
                "is_main": pick_or_null([0, 1]),
            }
            for _ in range(25)
        ],
        "code_lists": [
            *make_code_entries("constant", constant_ids),
            *make_code_entries("family", family_ids),
            *make_code_entries("site", [1, 2, 3]),
            *make_code_entries("structure", structure_ids),
        ],
        "user_structures": [
            {
                "user_id": pick_fk([SAMPLE_USER, 1, 2]),
                "structure_id": pick_fk(structure_ids),
            }
            for _ in range(20)
        ],
    }
