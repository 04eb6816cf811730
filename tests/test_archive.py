"""Tests that archiving moves the eligible document groups, loses no rows, and leaves open years unaffected."""

from collections import Counter

import pytest

from orderbook import Tables
from orderbook.crosscheck import build_sql
from orderbook.operators.retention import HISTORY_TABLES
from orderbook.plans.upkeep import archiving
from orderbook.plans.upkeep.archiving import STORES, history_archive, open_store
from orderbook.trials import order_report_user
from tests.builders import (
    CREDIT_NOTE,
    END,
    QUOTE,
    SUPERSEDED,
    field,
    instalment,
    invoice,
    line,
    assign_instalment_ids,
    order,
)
from tests.compare import assert_matches_sql, rows

OLD_TIMESTAMP = "2023-12-31 23:59:59"
INPUT_TABLES = {
    "billing_docs": [
        # A completed order, with its superseded version and an unpaid credit note.
        order(1),
        order(2, status_id=SUPERSEDED),
        invoice(3, total_amount=5, paid_amount=5),
        invoice(4, doc_type=CREDIT_NOTE, total_amount=1),
        # Two orders share an invoice, and one of them extends into the open year.
        order(5),
        order(6),
        invoice(7),
        # An unpaid invoice prevents its order from being archived.
        order(8),
        invoice(9, total_amount=5),
        # In order: unbilled, missing a due date, no dates at all, and dated only by a custom field.
        order(10),
        order(11),
        order(12),
        invoice(13, doc_type=QUOTE),
    ],
    "billing_lines": [
        line(1, 1, source=2),
        line(4, 4, source=3),
        *(line(n, n) for n in (2, 3, *range(5, 12))),
        # Lines 20 and 21 share a missing header, so they are not grouped. Line 22 references a settled invoice's line.
        line(20, 99),
        line(21, 99),
        line(22, None, source=3),
    ],
    "instalments": assign_instalment_ids(
        [
            instalment(1, 3, 5, OLD_TIMESTAMP),
            instalment(2, None, 5, OLD_TIMESTAMP),
            instalment(5, 7, 1, OLD_TIMESTAMP),
            instalment(6, 7, 1, OLD_TIMESTAMP),
            instalment(8, 9, 5, OLD_TIMESTAMP),
            instalment(10, None, 1, OLD_TIMESTAMP),
            instalment(11, 404, 1, OLD_TIMESTAMP),
            instalment(11, 404, 1, None),
            instalment(None, 20, 1, OLD_TIMESTAMP),
            instalment(21, None, 1),
            instalment(404, 404, 1, OLD_TIMESTAMP),
        ]
    ),
    "custom_fields": [
        field(6, END, "1/1/2024"),
        *(field(n, END, "1/1/2020") for n in (13, 13, 99, None)),
    ],
    "action_links": [{"doc_id": n, "action_id": 1} for n in (1, 1, 5, 99, None)],
}
ARCHIVED_IDS = {
    "billing_docs": [1, 2, 3, 4, 13],
    "billing_lines": [1, 2, 3, 4, 20, 22],
    "instalments": [1, 2, 9, 11],
    "custom_fields": [13, 13],
    "action_links": [1, 1],
    "enrolment_links": [],
}


def test_archives_whole_groups_and_overwrites_stores_only_on_success(
    spark, extracts, tmp_path, monkeypatch
):
    input_dir = extracts(**INPUT_TABLES)
    output_dir = str(tmp_path)
    history_archive(spark, input_dir, output_dir=output_dir, first_open_year=2024)
    write_to_both_stores = archiving._write_to_both_stores

    def fail_after_first_table(*args):
        write_to_both_stores(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archiving, "_write_to_both_stores", fail_after_first_table)
        history_archive(spark, extracts(), output_dir=output_dir, first_open_year=2024)
    for name in HISTORY_TABLES:
        archived_rows, working_rows = (
            rows(open_store(spark, output_dir, store)[name]) for store in STORES
        )
        assert [row[0] for row in archived_rows] == ARCHIVED_IDS[name]
        assert Counter(archived_rows + working_rows) == Counter(
            rows(Tables.from_folder(spark, input_dir)[name])
        )

    with pytest.raises(ValueError, match="holds this run's input"):
        history_archive(
            spark,
            f"{output_dir}/history/store=working",
            output_dir=output_dir,
            first_open_year=2025,
        )
    counts_df = history_archive(
        spark,
        extracts(billing_docs=[order(7)]),
        output_dir=output_dir,
        first_open_year=2024,
    )
    assert [row for row in rows(counts_df) if row[2]] == [
        ("working", "billing_docs", 1, 7)
    ]


def test_shuffles_full_rows_only_for_archived_records(
    spark, extracts, tmp_path, shuffled_values
):
    input_dir = extracts(
        billing_docs=[*map(order, range(100)), *map(invoice, range(100, 200))],
        billing_lines=[line(n, n, 1) for n in range(200)],
        instalments=assign_instalment_ids(
            [
                instalment(0, 100, 1, OLD_TIMESTAMP),
                *(instalment(n, 100 + n, 1) for n in range(1, 100)),
            ]
        ),
    )
    counts_df = history_archive(
        spark, input_dir, output_dir=str(tmp_path), first_open_year=2024
    )
    assert_matches_sql(counts_df, build_sql("history_archive"), input_dir)
    assert (shuffled_values["subject"], shuffled_values["amount"]) == (2, 3)
