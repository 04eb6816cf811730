"""Tests for parsing free-text custom fields. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderbook import Codes, Tables
from orderbook.config import MONTH_FIRST
from orderbook.plans.report.parts import custom_fields_typed, custom_fields_wide
from tests.builders import CONTRACT, DOMAIN, END, START, field
from tests.compare import rows
from tests.running import configured

VALID_DATES = {
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
    "2024-03-01T23:59:59": datetime(2024, 3, 1, 23, 59, 59),
    "1/3/2024": datetime(2024, 3, 1),
    "01/03/2024 08:05:00": datetime(2024, 3, 1, 8, 5),
    "  20240301 ": datetime(2024, 3, 1),
    "1753-01-01": datetime(1753, 1, 1),
    "31/12/9999": datetime(9999, 12, 31),
    "": datetime(1900, 1, 1),
    "   ": datetime(1900, 1, 1),
}
INVALID_DATES = [
    "2023-02-29",
    "31/04/2024",
    "00/00/0000",
    "0/1/2024",
    "1/13/2024",
    "20241301",
    "1752-12-31",
    "1/1/24",
    "2024",
    "2024-3-1",
    "2024-03",
    "2024-03-01 24:00:00",
    "2024-03-01 10:60:00",
    "2024-03-01 23:59:60",
    "2024-03-01 8:00:00",
    "2024-03-01 08:00",
    "2024-03-01 08:00:00.5",
    "2024-03-01T08:00:00Z",
    "01/03/2024T08:00:00",
    "20240301 08:00:00",
    "2024-03-01  08:00:00",
    "2024-03-01\n",
    "\t2024-03-01",
    "\u00a0",
    "+2024-03-01",
    "２０２４-03-01",
    "today",
    "epoch",
]
VALID_AMOUNTS = {
    "1234,5": Decimal("1234.50"),
    " +7 ": Decimal(7),
    "0,005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "5.": Decimal(5),
    ",5": Decimal("0.50"),
    "9999999999,994": Decimal("9999999999.99"),
    "0" * 60 + "12": Decimal(12),
    "1.004" + "9" * 60: Decimal("1.00"),
    "0." + "0" * 60 + "1": Decimal(0),
}
INVALID_AMOUNTS = [
    "",
    " ",
    ".",
    "-",
    "1e4",
    "1 000",
    "12.500,00",
    "5 €",
    "5\n",
    "--5",
    "NaN",
    "٥",
    "9999999999,995",
    "9" * 60,
]
VALID_IDS = {
    "301": 301,
    " 0301 ": 301,
    "+3": 3,
    "": 0,
    "  ": 0,
    str(-(2**63)): -(2**63),
    "0" * 40 + "7": 7,
}
INVALID_IDS = [str(2**63), "302.0", "301;304", "+", "3 0", "7\t", "٣", "0x10"]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("field_id", "column", "accepted", "refused"),
    [
        (START, "ts_value", VALID_DATES, INVALID_DATES),
        (CONTRACT, "amount_value", VALID_AMOUNTS, INVALID_AMOUNTS),
        (DOMAIN, "id_value", VALID_IDS, INVALID_IDS),
    ],
)
def test_parses_valid_values_and_flags_malformed_values(
    spark, extracts, ansi, field_id, column, accepted, refused
):
    source = extracts(
        custom_fields=[field(1, field_id, text) for text in [*accepted, *refused, None]]
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = {
            row.value: (row[column], row.malformed)
            for row in custom_fields_typed(spark, source).collect()
        }
    expected = {
        text: (value, False) for text, value in accepted.items()
    } | dict.fromkeys(refused, (None, True))
    assert actual == expected | {None: (None, False)}


def test_parses_month_first_dates_when_configured(spark, extracts):
    source = extracts(
        custom_fields=[field(1, START, "12/25/2024"), field(2, START, "25/12/2024")]
    )
    typed_df = custom_fields_typed(
        spark, Tables.from_folder(spark, source, Codes(date_spellings=(MONTH_FIRST,)))
    )
    assert rows(typed_df, "entity_id", "ts_value") == [
        (1, datetime(2024, 12, 25)),
        (2, None),
    ]
