"""Builders for small billing test tables. Columns omitted from a row default to null."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderbook.sources.schemas import EXTRACTS

ORDER = 1400002
INVOICE = 1400004
CREDIT_NOTE = 1400049
QUOTE = 1400001
SIGNED = 1400022
SUPERSEDED = 1400029
ABANDONED = 1405149
DOMAIN, START, END, CONTRACT = 33, 34, 35, 43


def order(doc_id: int, **columns: object) -> dict:
    return {
        "doc_id": doc_id,
        "doc_type": ORDER,
        "status_id": SIGNED,
        "structure_id": 10,
        "disabled": 0,
        **columns,
    }


def invoice(doc_id: int, **columns: object) -> dict:
    return {"doc_id": doc_id, "doc_type": INVOICE, "structure_id": 10, **columns}


def line(
    line_id: int, doc_id: int | None, amount: object = None, source: int | None = None
) -> dict:
    return {
        "line_id": line_id,
        "doc_id": doc_id,
        "amount": amount,
        "source_line_id": source,
    }


def instalment(
    order_line_id: int | None,
    invoice_line_id: int | None,
    amount: object,
    due: str | None = "2024-03-01",
    start: str | None = None,
) -> dict:
    foreign_keys = {"order_line_id": order_line_id, "invoice_line_id": invoice_line_id}
    return {**foreign_keys, "amount": amount, "start_ts": start, "due_ts": due}


def assign_instalment_ids(instalments: list[dict], first_id: int = 1) -> list[dict]:
    return [
        {"instalment_id": instalment_id, **row}
        for instalment_id, row in enumerate(instalments, first_id)
    ]


def field(entity_id: int | None, field_id: int | None, value: str | None) -> dict:
    return {"entity_id": entity_id, "field_id": field_id, "value": value}


def period(order_id: int, start: str, end: str) -> list[dict]:
    return [field(order_id, START, start), field(order_id, END, end)]


def entry(
    kind: str,
    entry_id: int,
    code: str | None = None,
    label: str | None = None,
    **columns: object,
) -> dict:
    return {"kind": kind, "entry_id": entry_id, "code": code, "label": label, **columns}


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve tables under ``folder``; omitted tables are written empty."""
    for table_name in EXTRACTS:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_parquet_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Add one Parquet file to a table's directory."""
    schema = to_arrow_schema(EXTRACTS[table_name].schema)
    columns = {
        column.name: [_coerce_value(row.get(column.name), column.type) for row in rows]
        for column in schema
    }
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value
