"""Select orders, invoices and their lines from the shared header and line tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderbook.functions.documents import is_billing_document, is_enabled, is_live
from orderbook.operators.joins import SkewedKey
from orderbook.sources.tables import Tables


def get_orders(tables: Tables) -> DataFrame:
    """Return all order headers, keyed by ``order_id``."""
    headers = tables.billing_docs.filter(col("doc_type") == tables.codes.order_type)
    return headers.withColumnRenamed("doc_id", "order_id")


def get_live_orders(tables: Tables) -> DataFrame:
    """Return orders that are neither superseded nor abandoned, including disabled ones."""
    return get_orders(tables).filter(is_live(tables.codes))


def get_enabled_orders(tables: Tables) -> DataFrame:
    """Return live orders that are not disabled."""
    return get_live_orders(tables).filter(is_enabled())


def get_invoices(tables: Tables) -> DataFrame:
    """Return headers with the invoice document type, keyed by ``invoice_id``."""
    headers = tables.billing_docs.filter(col("doc_type") == tables.codes.invoice_type)
    return headers.withColumnRenamed("doc_id", "invoice_id")


def get_billing_headers(tables: Tables) -> DataFrame:
    """Return headers that can bill an instalment (invoices, credit notes, untyped), keyed by ``invoice_id``."""
    return tables.billing_docs.filter(
        is_billing_document(tables.codes)
    ).withColumnRenamed("doc_id", "invoice_id")


def filter_by_structure(df: DataFrame, structure_id: int | None) -> DataFrame:
    """Filter by ``structure_id``, or return all rows if it is None."""
    return (
        df if structure_id is None else df.filter(col("structure_id") == structure_id)
    )


def get_order_lines(
    tables: Tables, headers: DataFrame, *line_columns: Column | str
) -> DataFrame:
    """Join orders to their lines, returning ``order_line_id``, ``line_columns`` and the columns of ``headers``."""
    lines = _select_lines(tables, "order_id", "order_line_id", line_columns)
    return get_header_join_key(tables, "order_id", "order_line_id").lookup(
        lines, headers, "inner"
    )


def get_invoice_lines(
    tables: Tables, headers: DataFrame, *line_columns: Column | str, **totals: Column
) -> DataFrame:
    """Join invoices to their lines, returning ``invoice_line_id``, ``line_columns`` and the columns of ``headers``.

    ``totals`` are summed over all lines of each invoice, reusing the join's shuffle.
    """
    join_key = get_header_join_key(tables, "invoice_id", "invoice_line_id")
    lines = join_key.lookup(
        _select_lines(tables, "invoice_id", "invoice_line_id", line_columns),
        headers,
        "inner",
    )
    return join_key.with_totals(lines, totals) if totals else lines


def get_header_join_key(
    tables: Tables, header_key: str = "doc_id", line_key: str = "line_id"
) -> SkewedKey:
    """Return the skew-aware key for joining lines to headers, using the given id column names."""
    return SkewedKey(
        header_key, spread_by=line_key, hot=tables.hot_keys("billing_lines", "doc_id")
    )


def _select_lines(
    tables: Tables, header_key: str, line_key: str, columns: tuple[Column | str, ...]
) -> DataFrame:
    return tables.billing_lines.select(
        col("line_id").alias(line_key), col("doc_id").alias(header_key), *columns
    )
