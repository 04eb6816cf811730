"""Billing schedules: map each instalment to its fiscal year, order and invoice line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderbook.functions.dates import (
    fiscal_year,
    in_fiscal_year,
    in_fiscal_years,
    month_start,
)
from orderbook.functions.documents import is_billing_document
from orderbook.functions.money import total
from orderbook.operators.documents import (
    get_header_join_key,
    get_live_orders,
    filter_by_structure,
    get_order_lines,
)
from orderbook.operators.joins import SkewedKey
from orderbook.sources.tables import Tables


def is_unbilled() -> Column:
    """Check whether ``invoice_line_id`` is null. A dangling reference does not count as unbilled."""
    return col("invoice_line_id").isNull()


def with_fiscal_year(instalments: DataFrame) -> DataFrame:
    """Add ``fiscal_year`` to each instalment; null if it has no due date."""
    return instalments.withColumn(
        "fiscal_year", fiscal_year(col("start_ts"), col("due_ts"))
    )


def filter_with_fiscal_year(instalments: DataFrame) -> DataFrame:
    """Filter to instalments that have a due date and add ``fiscal_year``."""
    return with_fiscal_year(instalments.filter(col("due_ts").isNotNull()))


def filter_by_year(instalments: DataFrame, year: int | None) -> DataFrame:
    """Filter instalments to one year and add ``fiscal_year``. The result is empty if ``year`` is ``None``."""
    filtered = instalments.filter(in_fiscal_year(col("start_ts"), col("due_ts"), year))
    return filtered.withColumn("fiscal_year", lit(year).cast("int"))


def filter_by_year_range(
    instalments: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Filter instalments to an inclusive range of years and add ``fiscal_year``."""
    is_in_range = in_fiscal_years(col("start_ts"), col("due_ts"), first_year, last_year)
    return with_fiscal_year(instalments.filter(is_in_range))


def get_instalment_join_key(
    tables: Tables, foreign_key: str, spread_by: str = "instalment_id"
) -> SkewedKey:
    """Return the key for joining instalments, or their aggregates, on ``order_line_id`` or ``invoice_line_id``."""
    return SkewedKey(
        foreign_key,
        spread_by=spread_by,
        hot=tables.hot_keys("instalments", foreign_key),
    )


def with_order(
    tables: Tables, instalments: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming instalments to their order's columns in ``headers``."""
    return get_instalment_join_key(tables, "order_line_id").lookup(
        instalments, get_order_lines(tables, headers), how
    )


def with_link_target(tables: Tables, instalments: DataFrame) -> DataFrame:
    """Left join instalments to ``get_link_targets``, leaving nulls where the line or header is missing."""
    return get_instalment_join_key(tables, "invoice_line_id").lookup(
        instalments, get_link_targets(tables)
    )


def join_live_orders(
    tables: Tables, instalments: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the instalments of live orders, with ``order_id`` and the order's ``order_columns``.

    Every amendment copies the schedule together with its invoice links. Excluding superseded
    orders avoids double-counting those links.
    """
    return with_order(
        tables, instalments, get_live_orders(tables).select("order_id", *order_columns)
    )


def build_lineage(
    tables: Tables, year: int | None, structure_id: int | None = None
) -> DataFrame:
    """Return a year's instalments of live orders, each with its matched invoice line and invoice, if any."""
    joined = with_link_target(
        tables, join_live_orders(tables, filter_by_year(tables.instalments, year))
    )
    return _filter_billable_links(tables, joined, structure_id).select(
        "instalment_id", "order_id", "invoice_id", "invoice_line_id", "amount"
    )


def count_instalments_per_line(
    tables: Tables, year: int | None, structure_id: int | None = None
) -> DataFrame:
    """Count ``build_lineage`` rows per invoice and invoice line, grouping nulls together."""
    line_counts = (
        join_live_orders(tables, filter_by_year(tables.instalments, year))
        .groupBy("invoice_line_id")
        .count()
    )
    billable = _filter_billable_links(
        tables,
        line_counts.join(get_link_targets(tables), "invoice_line_id", "left"),
        structure_id,
    )
    return billable.groupBy("invoice_id", "invoice_line_id").agg(
        F.sum("count").alias("n_instalments")
    )


def aggregate_monthly_totals(instalments: DataFrame) -> DataFrame:
    """Count and sum batch or streaming instalments per ``structure_id`` and due month."""
    return instalments.groupBy(
        "structure_id", month_start(col("due_ts")).alias("month_start")
    ).agg(
        count("*").alias("n_instalments"),
        total("amount").alias("scheduled"),
        total("amount", where=is_unbilled()).alias("unbilled"),
    )


def get_link_targets(tables: Tables) -> DataFrame:
    """Return every line that an instalment could reference, left joined to its header."""
    lines = tables.billing_lines.select(
        col("line_id").alias("invoice_line_id"), "line_id", "doc_id"
    )
    headers = tables.billing_docs.select(
        "doc_id", col("doc_id").alias("invoice_id"), "doc_type", "structure_id"
    )
    return get_header_join_key(tables).lookup(lines, headers)


def _filter_billable_links(
    tables: Tables, df: DataFrame, structure_id: int | None
) -> DataFrame:
    """Drop rows linked to non-billing documents, and set ``invoice_line_id`` to null where no line matched."""
    billable = filter_by_structure(
        df.filter(is_billing_document(tables.codes)), structure_id
    )
    return billable.withColumn("invoice_line_id", col("line_id"))
