"""Sixteen synthetic orders, one per billing scenario, whose expected results were computed by hand."""

from tests.builders import (
    CREDIT_NOTE,
    END,
    START,
    SUPERSEDED,
    entry,
    field,
    instalment,
    invoice,
    line,
    assign_instalment_ids,
    order,
)

OTHER_TYPE = 999
ORDER_IDS = range(1, 17)
PRODUCT = 50
COMPANY = 60
FAMILY = 71
PARENT_FAMILY = 70


def build_example_tables() -> dict[str, list[dict]]:
    """Return a fresh copy of the example tables. Order ``n`` has reference ``Cnn`` and one line with ID ``n``."""
    order_defaults = {
        "product_id": PRODUCT,
        "customer_id": COMPANY,
        "payer_id": COMPANY,
    }
    order_overrides = {
        8: {"status_id": SUPERSEDED},
        10: {"disabled": 1},
        15: {"status_id": None},
    }
    payments = {
        101: 100,
        102: 150,
        103: 500,
        104: 300,
        105: 100,
        107: 200,
        109: 100,
        111: None,
    }
    return {
        "billing_docs": [
            *(
                order(
                    n, ref=f"C{n:02d}", **order_defaults, **order_overrides.get(n, {})
                )
                for n in ORDER_IDS
            ),
            *(invoice(doc_id, paid_amount=paid) for doc_id, paid in payments.items()),
            invoice(112, paid_amount=70, structure_id=20),
            invoice(116, paid_amount=25, doc_type=OTHER_TYPE),
            invoice(204, doc_type=CREDIT_NOTE),
            invoice(205, doc_type=CREDIT_NOTE),
            invoice(211, doc_type=OTHER_TYPE),
        ],
        "billing_lines": [
            *(line(n, n) for n in ORDER_IDS),
            line(1011, 101, 100),
            line(1021, 102, 300),
            line(1031, 103, 900),
            line(1032, 103, 100),
            line(1041, 104, 200),
            line(1042, 104, 100),
            line(1051, 105, 100),
            line(1071, 107, 200),
            line(1091, 109, 100),
            line(1111, 111, 80),
            line(1121, 112, 70),
            line(1161, 116, 25),
            line(2041, 204, -50, source=1041),
            line(2051, 205, -10, source=1051),
            line(2052, 205, -20, source=1051),
            line(2111, 211, -30, source=1111),
        ],
        "instalments": assign_instalment_ids(
            [
                instalment(1, 1011, 100),
                instalment(2, 1021, 100),
                instalment(2, 1021, 200, "2024-04-01"),
                instalment(3, 1031, 900),
                instalment(3, 1032, 100),
                instalment(4, 1041, 200),
                instalment(4, 1042, 100),
                instalment(5, 1051, 100),
                instalment(6, None, 40),
                instalment(6, None, 60, "2024-04-01"),
                instalment(7, 1071, 100, "2024-12-01"),
                instalment(7, 1071, 100, "2025-01-01"),
                instalment(8, 1011, 100),
                instalment(9, 1091, 30),
                instalment(9, 1091, 30, "2024-04-01"),
                instalment(10, 1091, 40),
                instalment(11, 1111, 80),
                instalment(12, 1121, 70),
                instalment(13, None, 1, "2024-01-15", start="2023-12-01"),
                instalment(13, None, 2, "2024-12-20", start="2025-01-10"),
                instalment(13, None, 4, None, start="2024-05-01"),
                instalment(14, 9999, 10),
                instalment(15, None, 10),
                instalment(16, 1161, 25),
            ]
        ),
        "custom_fields": [
            *(field(n, START, "2024-01-01") for n in ORDER_IDS),
            *(field(n, END, "2024-12-31") for n in ORDER_IDS),
        ],
        "parties": [
            {
                "party_id": COMPANY,
                "company_name": "Atelier",
                "registration_no": "1" * 14,
                "category_id": 401,
            }
        ],
        "products": [{"product_id": PRODUCT, "code": "P"}],
        "product_families": [
            {"product_id": PRODUCT, "family_id": FAMILY, "is_main": 1}
        ],
        "code_lists": [
            entry("structure", 10, "NORTH"),
            entry("structure", 20, "SOUTH"),
            entry("family", PARENT_FAMILY, "TRADES", "Trades"),
            entry("family", FAMILY, "WOOD", "Woodwork", parent_id=PARENT_FAMILY),
            entry("constant", 401, "1", "Private"),
        ],
        "user_structures": [{"user_id": 1, "structure_id": 10}],
    }
