"""Tests for loading and validating the extracts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderbook import Tables
from orderbook.plans.intake.loading import source_load
from orderbook.plans.intake.quarantine import custom_field_quarantine
from orderbook.plans.ledger.amounts import order_year_ledger
from orderbook.plans.report.parts import custom_fields_typed
from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.validation import ExtractValidationError
from tests.builders import add_parquet_file, entry, line
from tests.compare import rows


def test_loaded_tables_match_extracts_after_rerun(spark, messy, tmp_path):
    for _ in range(2):
        source_load(spark, messy, output_dir=str(tmp_path), database="loaded")
    loaded_tables = Tables.from_catalog(spark, "loaded")
    source_tables = Tables.from_folder(spark, messy)
    for name in EXTRACTS:
        assert rows(loaded_tables[name]) == rows(source_tables[name])
    assert rows(order_year_ledger(spark, loaded_tables)) == rows(
        order_year_ledger(spark, source_tables)
    )


@pytest.mark.parametrize(
    ("file", "columns", "message"),
    [
        ("part-0", {"doc_id": [1]}, "action_links: column action_id is missing"),
        (
            "part-0",
            {"doc_id": ["1"], "action_id": [2]},
            "action_links: column doc_id is string, not bigint",
        ),
        (
            "part-1",
            {"doc_id": ["1"], "action_id": [2]},
            "action_links: its files .* conflicting types",
        ),
    ],
)
def test_reports_schema_mismatch(spark, extracts, tmp_path, file, columns, message):
    source = extracts()
    pq.write_table(
        pa.table(columns), Path(source, "action_links.parquet", f"{file}.parquet")
    )
    with pytest.raises(ExtractValidationError, match=message):
        source_load(spark, source, output_dir=str(tmp_path))


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("instalments", "invoice_line_id"),
        ("instalments", "amount"),
        ("instalments", "due_ts"),
        ("billing_docs", "disabled"),
        ("custom_fields", "value"),
    ],
)
def test_reports_column_missing_from_one_file_before_writing(
    spark, extracts, tmp_path, table, column
):
    key = EXTRACTS[table].schema.names[0]
    source = extracts(**{table: [{key: 1}]})
    add_parquet_file(source, table, [{key: 2}])
    second_file = Path(source, f"{table}.parquet", "part-1.parquet")
    pq.write_table(pq.read_table(second_file).drop_columns(column), second_file)
    with pytest.raises(
        ExtractValidationError,
        match=f"{table}: column {column} is missing from .*/part-1.parquet",
    ):
        source_load(spark, source, output_dir=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        (
            {"billing_lines": [line(4, 1), line(4, 2)]},
            "billing_lines: key .*4.* is repeated",
        ),
        ({"parties": [{"company_name": "No id"}]}, "parties: key party_id is null"),
        (
            {"code_lists": [entry("site", 1, "A"), entry("site", 1, "B")]},
            "code_lists: key .*site.* is repeated",
        ),
    ],
)
def test_reports_duplicate_or_null_key_before_writing(
    spark, extracts, tmp_path, tables, message
):
    with pytest.raises(ExtractValidationError, match=message):
        source_load(spark, extracts(**tables), output_dir=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_each_custom_field_row_is_either_typed_or_quarantined(spark, messy, tmp_path):
    custom_field_quarantine(spark, messy, output_dir=str(tmp_path))
    typed_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/checked_fields/{name}")
        for name in ("typed", "quarantine")
    )
    parsed_df = custom_fields_typed(spark, messy)
    assert rows(typed_df) == rows(parsed_df.filter("not malformed").drop("malformed"))
    assert rows(quarantine_df.drop("reason")) == rows(
        parsed_df.filter("malformed"), "entity_id", "field_id", "value"
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "not a date",
        "not an amount",
        "not an id",
    }
