"""Tests for the billing run: a hand-computed example, two invariants, reruns and restarts."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from orderbook import Tables
from orderbook.operators.drafting import ID_COLUMNS, find_first_free_id
from orderbook.operators.ledger import build_all_years_ledger
from orderbook.plans.upkeep import billing
from orderbook.plans.upkeep.billing import billing_run, open_billed_tables, read_draft
from tests.builders import (
    CREDIT_NOTE,
    INVOICE,
    SUPERSEDED,
    instalment,
    line,
    assign_instalment_ids,
    order,
)
from tests.compare import rows

AS_OF = date(2025, 6, 30)
INPUT_TABLES = {
    "billing_docs": [
        order(1, payer_id=8),
        order(2, payer_id=8),
        order(3, payer_id=7),
        order(4, payer_id=8, structure_id=20),
        order(5, payer_id=8, disabled=None),
        order(6, payer_id=8, structure_id=None),
        order(7),
        order(8, payer_id=8, status_id=SUPERSEDED),
    ],
    "billing_lines": [line(10 + n, n) for n in range(1, 9)],
    "instalments": assign_instalment_ids(
        [
            instalment(11, None, 10),
            instalment(11, None, 10),
            instalment(11, None, 5, due="2025-06-30 23:59:59"),
            instalment(12, None, -3, due="2025-01-15", start="2024-12-01"),
            instalment(13, None, -4),
            instalment(14, None, 0),
            # Held back.
            instalment(11, None, None),
            *(instalment(n, None, 1) for n in (15, 16, 17)),
            # Out of scope: superseded, not yet due, undated, and linked to a missing invoice line.
            instalment(18, None, 1),
            instalment(11, None, 1, due="2025-07-01"),
            instalment(11, None, 1, due=None),
            instalment(11, 100, 1),
        ]
    ),
}
EXPECTED_DRAFT_ROWS = [
    (10, 1, 1, CREDIT_NOTE, 7, -4, 3, 13, 2024, 1, -4),
    (10, 2, 1, INVOICE, 8, 22, 1, 11, 2024, 2, 20),
    (10, 2, 2, INVOICE, 8, 22, 1, 11, 2025, 1, 5),
    (10, 2, 3, INVOICE, 8, 22, 2, 12, 2024, 1, -3),
    (20, 1, 1, INVOICE, 8, 0, 4, 14, 2024, 1, 0),
]


def test_interrupted_run_publishes_nothing_and_restart_is_idempotent(
    spark, extracts, tmp_path, monkeypatch
):
    source = extracts(**INPUT_TABLES)
    output_dir = str(tmp_path)
    original_write_parquet = billing.write_parquet

    def fail_on_links_write(df, path):
        if path.endswith("links"):
            assert not (tmp_path / "billing_run").exists()
            raise InterruptedError
        original_write_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(billing, "write_parquet", fail_on_links_write)
        billing_run(spark, source, output_dir=output_dir, as_of=AS_OF)
    for _ in range(2):
        assert (
            rows(billing_run(spark, source, output_dir=output_dir, as_of=AS_OF))
            == EXPECTED_DRAFT_ROWS
        )
        assert rows(read_draft(spark, output_dir, "links")) == [
            (1, 102),
            (2, 102),
            (3, 103),
            (4, 104),
            (5, 101),
            (6, 105),
        ]
    reasons = ["no_amount", "order_disabled", "no_structure", "no_payer"]
    assert rows(
        read_draft(spark, output_dir, "held_back"), "instalment_id", "reason"
    ) == list(enumerate(reasons, 7))
    headers = rows(
        read_draft(spark, output_dir, "documents"),
        "doc_id",
        "total_amount",
        "paid_amount",
    )
    assert headers == [(101, -4, 0), (102, 22, 0), (105, 0, 0)]


@pytest.fixture(scope="module")
def billed(spark, messy, tmp_path_factory):
    """Run billing on the messy dataset and return the draft lines, output directory, and tables before and after."""
    output_dir = str(tmp_path_factory.mktemp("billed"))
    input_snapshot = {file: file.read_bytes() for file in Path(messy).glob("*/*")}
    lines_df = billing_run(spark, messy, output_dir=output_dir, as_of=AS_OF)
    assert {
        file: file.read_bytes() for file in Path(messy).glob("*/*")
    } == input_snapshot
    return (
        lines_df,
        output_dir,
        Tables.from_folder(spark, messy),
        open_billed_tables(spark, output_dir, messy),
    )


def test_invoiced_amount_per_order_increases_by_new_line_amounts(billed):
    lines_df, _, before, after = billed
    balance = Counter()
    added_df = lines_df.withColumnRenamed("amount", "invoiced")
    for sign, df in (
        (1, build_all_years_ledger(after)),
        (-1, build_all_years_ledger(before)),
        (-1, added_df),
    ):
        for order_id, year, amount in rows(df, "order_id", "fiscal_year", "invoiced"):
            balance[order_id, year] += sign * (amount or 0)
    assert lines_df.count() > 50 and not any(balance.values())


def test_preserves_unaffected_rows_and_assigns_unused_ids(spark, billed):
    lines_df, output_dir, before, after = billed
    used_ids = {
        value
        for name, columns in ID_COLUMNS.items()
        for row in rows(before[name], *columns)
        for value in row
    }
    for name, n_new in (
        ("billing_docs", lines_df.filter("line_no = 1").count()),
        ("billing_lines", lines_df.count()),
    ):
        updated_rows = rows(after[name])
        assert after[name].dtypes == before[name].dtypes
        assert [row for row in updated_rows if row[0] in used_ids] == rows(before[name])
        assert len({row[0] for row in updated_rows} - used_ids) == n_new
    links = dict(rows(read_draft(spark, output_dir, "links")))
    expected = [
        (*row[:2], links.get(row[0], row[2]), *row[3:])
        for row in rows(before.instalments)
    ]
    assert rows(after.instalments) == expected


def test_next_run_bills_nothing_and_cannot_overwrite_its_input(spark, billed, tmp_path):
    _, output_dir, _, after = billed
    assert billing_run(spark, after, output_dir=str(tmp_path), as_of=AS_OF).isEmpty()
    with pytest.raises(ValueError, match="holds this run's input"):
        billing_run(spark, after, output_dir=output_dir, as_of=AS_OF)


@pytest.mark.parametrize(
    ("used", "first"),
    [
        ([], 1),
        ([5, 2**63 - 4], 2**63 - 3),
        ([5, 2**63 - 3], 6),
        ([2**63 - 1], 2**63 - 4),
    ],
)
def test_id_allocation_does_not_overflow(spark, extracts, used, first):
    assert (
        find_first_free_id(
            Tables.from_folder(spark, extracts(billing_docs=list(map(order, used)))), 3
        )
        == first
    )
