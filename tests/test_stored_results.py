"""Tests for stored ledgers and delivered reports: partition layout, ordering, reruns and failure recovery."""

import csv
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from orderbook.crosscheck import build_sql
from orderbook.plans.intake.splitting import centre_extracts
from orderbook.plans.ledger.amounts import order_year_ledger
from orderbook.plans.ledger.closing import year_end_cutoff
from orderbook.plans.ledger.storage import (
    ledger_backfill,
    merge_ledger,
    merged_ledger_table,
)
from orderbook.plans.report.delivery import (
    order_report_every_structure,
    order_report_export,
)
from orderbook.sources.sinks import write_parquet
from tests.builders import (
    END,
    START,
    field,
    instalment,
    invoice,
    line,
    assign_instalment_ids,
    order,
)
from tests.compare import assert_matches_sql, rows
from tests.worked_example import build_example_tables


def simulate_partial_write(folder: Path) -> None:
    """Simulate an interrupted write by removing the _SUCCESS marker and duplicating a part file."""
    (folder / "_SUCCESS").unlink()
    part_file = max(folder.rglob("part-*"), key=lambda path: path.stat().st_size)
    part_file.with_name(f"part-99999{part_file.suffix}").write_bytes(
        part_file.read_bytes()
    )


def test_single_year_backfill_preserves_other_partitions(spark, extracts, tmp_path):
    tables = build_example_tables()
    initial_rows = rows(
        ledger_backfill(spark, extracts(**tables), output_dir=str(tmp_path))
    )
    assert sorted(path.name for path in tmp_path.glob("ledger/fiscal_year=*")) == [
        f"fiscal_year={year}" for year in (2023, 2024, 2025)
    ]

    updated_source = extracts(
        **tables | {"instalments": [{"instalment_id": 1, **instalment(1, None, 5)}]}
    )
    ledger_backfill(spark, updated_source, output_dir=str(tmp_path), only_year=2024)
    rows_after_emptying_2025 = rows(
        ledger_backfill(spark, updated_source, output_dir=str(tmp_path), only_year=2025)
    )
    assert rows_after_emptying_2025 == [initial_rows[0], (2024, 1, None, 5, 0, 0)]


def test_backfill_recovers_from_partial_write(spark, extracts, tmp_path):
    source = extracts(**build_example_tables())
    expected = rows(ledger_backfill(spark, source, output_dir=str(tmp_path)))
    simulate_partial_write(tmp_path / "ledger")
    assert rows(ledger_backfill(spark, source, output_dir=str(tmp_path))) == expected


@pytest.mark.parametrize("only_year", [None, 2024])
def test_failed_write_preserves_existing_ledger(
    spark, extracts, tmp_path, monkeypatch, only_year
):
    source = extracts(**build_example_tables())
    ledger_df = ledger_backfill(spark, source, output_dir=str(tmp_path))
    expected = rows(ledger_df)

    def fail_in_last_stage(df, *args):
        write_parquet(
            df.repartition(2).filter("assert_true(rand() > 1, 'disk is full') is null"),
            *args,
        )

    monkeypatch.setattr(
        "orderbook.plans.ledger.storage.write_parquet", fail_in_last_stage
    )
    with pytest.raises(PySparkException, match="disk is full"):
        ledger_backfill(spark, source, output_dir=str(tmp_path), only_year=only_year)
    assert (
        rows(spark.read.parquet(f"{tmp_path}/ledger"), *ledger_df.columns) == expected
    )
    assert list(tmp_path.rglob("_pending*")) == []


def test_overwrite_archives_previous_output(spark, extracts, tmp_path):
    n_rows = ledger_backfill(
        spark, extracts(**build_example_tables()), output_dir=str(tmp_path)
    ).count()
    assert ledger_backfill(spark, extracts(), output_dir=str(tmp_path)).count() == 0
    (archive_path,) = tmp_path.glob("_replaced/*/ledger")
    assert spark.read.parquet(str(archive_path)).count() == n_rows


def test_overwrite_rejects_folder_with_unrelated_files(spark, extracts, tmp_path):
    notes_path = tmp_path / "ledger" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("kept")
    with pytest.raises(ValueError, match="holds notes.txt"):
        ledger_backfill(spark, extracts(), output_dir=str(tmp_path))
    assert notes_path.read_text() == "kept"


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, extracts, tmp_path):
    tables = build_example_tables()
    output_dir = str(tmp_path)
    merge_ledger(spark, extracts(**tables), output_dir=output_dir)
    tables["billing_docs"].append(invoice(106, paid_amount=0))
    tables["billing_lines"] += [line(1061, 106, 100), line(2011, 204, -40, source=1011)]
    for row in tables["instalments"]:
        if row["order_line_id"] == 6:
            row["invoice_line_id"] = 1061
    updated_source = extracts(**tables)

    def merge_and_collect_changes():
        return rows(
            merge_ledger(spark, updated_source, output_dir=output_dir).filter(
                "change_type != 'keep'"
            )
        )

    expected = [
        (1, 1011, "update", 100, 60, 60),
        (6, None, "delete", None, None, None),
        (6, 1061, "insert", 100, 100, 0),
    ]
    assert merge_and_collect_changes() == expected
    version_dir = tmp_path / "merged_ledger/2024/changes/version=1"
    assert pq.read_table(version_dir).num_rows == len(expected)

    simulate_partial_write(version_dir)
    assert merge_and_collect_changes() == expected
    assert merge_and_collect_changes() == []
    assert rows(merged_ledger_table(spark, output_dir).read()) == rows(
        order_year_ledger(spark, updated_source)
    )


def test_report_delivery_overwrites_only_its_year_partition(spark, extracts, tmp_path):
    tables = build_example_tables()
    output_dir = str(tmp_path)
    tables["custom_fields"][0]["value"] = "2023-06-01"
    for year in (2023, 2024):
        order_report_every_structure(
            spark, extracts(**tables), output_dir=output_dir, year=year
        )
    simulate_partial_write(tmp_path / "reports/report_year=2024")

    for header in tables["billing_docs"]:
        header["structure_id"] = 20
    order_report_every_structure(
        spark, extracts(**tables), output_dir=output_dir, year=2024
    )
    counts_df = (
        spark.read.parquet(f"{output_dir}/reports")
        .groupBy("report_year", "structure_id")
        .count()
    )
    assert rows(counts_df) == [(2023, 10, 1), (2024, 20, 13)]


def test_extracts_shuffle_full_rows_only_to_resolve_references(
    spark, extracts, tmp_path, shuffled_values
):
    # Centre 11 invoices one of centre 10's orders, so each extract needs a line and a header from the other centre.
    source = extracts(
        billing_docs=[
            *map(order, range(100)),
            invoice(100, structure_id=11),
            *map(invoice, range(101, 150)),
        ],
        billing_lines=[line(n, n, 1) for n in range(150)],
        instalments=assign_instalment_ids(
            [instalment(n, 100 + n if n < 50 else None, 1) for n in range(100)]
        ),
    )
    assert_matches_sql(
        centre_extracts(spark, source, output_dir=str(tmp_path)),
        build_sql("centre_extracts"),
        source,
    )
    n_headers = shuffled_values["subject"]
    n_instalments = shuffled_values["due_ts"]
    assert (n_headers, n_instalments, shuffled_values["amount"] - n_instalments) == (
        2,
        100 + 50,
        150 + 2,
    )


def test_cutoff_compares_prorated_revenue_to_invoices_and_overwrites_only_its_year(
    spark, extracts, tmp_path
):
    periods = {
        1: ("30/12/2024", "6/1/2025"),
        2: ("1/1/2025", "2/1/2025"),
        3: ("2/6/2024", "1/6/2024"),
    }
    source = extracts(
        billing_docs=[
            *(order(n, total_amount="100.02") for n in periods),
            order(4, disabled=1),
            invoice(9),
        ],
        billing_lines=[
            *(line(n, n) for n in periods),
            *(line(90 + n, 9, 10) for n in periods),
        ],
        instalments=assign_instalment_ids(
            [
                *(instalment(n, 90 + n, 1) for n in periods),
                instalment(1, 91, 2, "2025-01-01"),
            ]
        ),
        custom_fields=[
            field(n, *field_args)
            for n, dates in periods.items()
            for field_args in zip((START, END), dates, strict=True)
        ],
    )
    run_cutoff = partial(year_end_cutoff, spark, source, output_dir=str(tmp_path))
    assert rows(run_cutoff(year=2025), "earned", "invoiced") == [
        (None, 10),
        (Decimal("100.02"), 10),
        (Decimal("100.02"), 10),
    ]
    for _ in range(2):
        assert rows(run_cutoff(year=2024)) == [
            (1, 10, Decimal("25.01"), Decimal("3.33"), Decimal("21.68"), 0),
            (2, 10, 0, 10, 0, 10),
            (3, 10, None, 10, None, None),
        ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/closing").groupBy("fiscal_year").count()
    ) == [(2024, 3), (2025, 3)]
