"""The billing run, which turns due instalments into draft invoices.

A run writes only its delta, under ``billing_run/table=<name>``, so storage scales with the
backlog rather than the full history. ``open_billed_tables`` merges that delta with the run's input.

``documents``
    The new headers, with each centre's ``invoice_no``.
``lines``
    The new lines, with their ``line_no`` and the order line that they bill.
``links``
    The new ``invoice_line_id`` of each billed ``instalment_id``.
``held_back``
    The due instalments that cannot be billed, with the first applicable ``reason``: ``no_amount``,
    ``order_disabled``, ``no_structure`` or ``no_payer``.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderbook.operators.drafting import (
    DOCUMENT_KEY,
    ID_COLUMNS,
    LINE_KEY,
    build_draft_lines,
    get_due_instalments,
)
from orderbook.operators.joins import lookup
from orderbook.operators.schedule import is_unbilled
from orderbook.sources.files import escape_glob
from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.scratch import resolve_output_folder, scratch_scope, materialise
from orderbook.sources.sinks import (
    read_parquet,
    replacing,
    require_no_input_overlap,
    write_parquet,
)
from orderbook.sources.tables import Source, Tables, open_tables

DRAFT_COLUMNS = (
    *("structure_id", "invoice_no", "line_no", "doc_type", "payer_id", "total_amount"),
    *("order_id", *LINE_KEY, "n_instalments", "amount"),
)


def billing_run(
    spark: SparkSession, source: Source, *, output_dir: str, as_of: date
) -> DataFrame:
    """Draft one invoice per centre and payer for unbilled instalments due by ``as_of`` and return the written lines.

    Each centre's documents are numbered from 1 by payer, and each document's lines by order line
    and fiscal year. The four tables are published together on completion, replacing any previous
    draft in ``output_dir``. The job is idempotent: a rerun or restart assigns the same numbers and never
    double-bills. The next run should use ``open_billed_tables`` as its source and a new ``output_dir``.
    """
    tables = open_tables(spark, source)
    path = _folder(spark, output_dir)
    require_no_input_overlap(path, (tables[name] for name in ID_COLUMNS))
    with replacing(spark, path, hide_first=True) as folder, scratch_scope(spark):

        def write_table(name: str, df: DataFrame) -> DataFrame:
            write_parquet(df, f"{folder}/table={name}")
            return read_parquet(f"{folder}/table={name}", like=df)

        due_instalments = materialise(get_due_instalments(tables, as_of))
        billable = due_instalments.filter(col("reason").isNull())
        write_table("held_back", due_instalments.filter(col("reason").isNotNull()))
        lines = write_table("lines", build_draft_lines(tables, billable))

        headers = lines.filter(col("line_no") == 1)
        headers = headers.select(
            "doc_id", "doc_type", *DOCUMENT_KEY, "invoice_no", "total_amount"
        )
        write_table(
            "documents",
            headers.withColumns(
                {"paid_amount": lit(Decimal("0.00")), "disabled": lit(0)}
            ),
        )
        invoice_line_ids = lines.select(
            *LINE_KEY, col("line_id").alias("invoice_line_id")
        )
        links = lookup(
            billable, invoice_line_ids, LINE_KEY, "inner", spread_by="instalment_id"
        )
        write_table("links", links.select("instalment_id", "invoice_line_id"))
    return read_draft(spark, output_dir, "lines").select(*DRAFT_COLUMNS)


def read_draft(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the four tables written by the billing run in ``output_dir``."""
    return spark.read.parquet(escape_glob(f"{_folder(spark, output_dir)}/table={name}"))


def open_billed_tables(spark: SparkSession, output_dir: str, source: Source) -> Tables:
    """Apply the billing run in ``output_dir`` to its original input, ``source``, and return tables any job can read.

    Only previously unbilled instalments are shuffled for the join with their links. A draft total that
    overflows the tables' money type raises an error on read.
    """
    tables = open_tables(spark, source)

    def append_draft(name: str, draft_name: str) -> DataFrame:
        return tables[name].unionByName(
            read_draft(spark, output_dir, draft_name).to(EXTRACTS[name].schema)
        )

    unbilled = tables.instalments.filter(is_unbilled()).drop("invoice_line_id")
    linked = unbilled.join(
        read_draft(spark, output_dir, "links"), "instalment_id", "left"
    )
    return tables.replace(
        billing_docs=append_draft("billing_docs", "documents"),
        billing_lines=append_draft("billing_lines", "lines"),
        instalments=tables.instalments.filter(~is_unbilled()).unionByName(linked),
    )


def _folder(spark: SparkSession, output_dir: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/billing_run"
