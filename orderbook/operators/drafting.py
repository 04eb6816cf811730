"""Draft invoices for due instalments, deriving numbers and ids deterministically from the input tables.

Numbers are ranks in a total order, computed over range partitions, so neither a large centre nor a
funder that pays for a third of all orders has to fit in one task.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    shiftright,
    to_date,
    when,
)

from orderbook.functions.documents import is_enabled
from orderbook.functions.money import total
from orderbook.operators.documents import get_live_orders, get_order_lines
from orderbook.operators.joins import lookup
from orderbook.operators.running import with_running_totals
from orderbook.operators.schedule import (
    get_instalment_join_key,
    is_unbilled,
    with_fiscal_year,
)
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Tables

DOCUMENT_KEY = ("structure_id", "payer_id")
LINE_KEY = ("order_line_id", "fiscal_year")
# New ids must not appear in these columns, or a dangling foreign key would match a new document or line.
ID_COLUMNS = {
    "billing_docs": ("doc_id",),
    "billing_lines": ("line_id", "doc_id", "source_line_id"),
    "instalments": ("instalment_id", "order_line_id", "invoice_line_id"),
}
# Used ids are bucketed by dropping this many low bits, giving at most 4,096 buckets.
ID_BUCKET_BITS = 52


def get_due_instalments(tables: Tables, as_of: date) -> DataFrame:
    """Return live orders' unbilled instalments due by ``as_of``, with a ``reason`` for any that cannot be billed."""
    due = tables.instalments.filter(
        is_unbilled() & (to_date("due_ts") <= lit(as_of))
    ).drop("invoice_line_id")
    lines = get_order_lines(
        tables,
        get_live_orders(tables).select("order_id", *DOCUMENT_KEY, "disabled"),
        "product_id",
    )
    reason = (
        when(col("amount").isNull(), "no_amount")
        .when(~is_enabled(), "order_disabled")
        .when(col("structure_id").isNull(), "no_structure")
        .when(col("payer_id").isNull(), "no_payer")
    )
    order_instalments = get_instalment_join_key(tables, "order_line_id").lookup(
        with_fiscal_year(due), lines, "inner"
    )
    return order_instalments.withColumn("reason", reason).drop("disabled")


def build_draft_lines(tables: Tables, billable: DataFrame) -> DataFrame:
    """Build one draft line per order line and fiscal year in ``billable``, with its document's number, type and total.

    Each line covers a single year, so the yearly ledgers count it once. There is one document per
    centre and payer. It takes the id of its first line and is a credit note if its total is negative.
    """
    codes, one = tables.codes, lit(1)
    lines = billable.groupBy(*DOCUMENT_KEY, *LINE_KEY, "order_id", "product_id").agg(
        count("*").alias("n_instalments"), total("amount").alias("amount")
    )
    lines = materialise(
        with_running_totals(
            lines, {"rank": one}, order_by=list(map(col, (*DOCUMENT_KEY, *LINE_KEY)))
        )
    )
    documents = lines.groupBy(*DOCUMENT_KEY).agg(
        F.min("rank").alias("first"), total("amount").alias("total_amount")
    )
    documents = with_running_totals(
        documents,
        {"invoice_no": one},
        group_by=["structure_id"],
        order_by=[col("payer_id")],
    )
    first_id = find_first_free_id(tables, lines.count())
    doc_type = when(col("total_amount") < 0, codes.credit_note_type).otherwise(
        codes.invoice_type
    )
    derived_columns = {
        "line_id": col("rank") - 1 + first_id,
        "doc_id": col("first") - 1 + first_id,
        "line_no": col("rank") - col("first") + 1,
        "doc_type": doc_type.cast("long"),
    }
    return (
        lookup(lines, documents, DOCUMENT_KEY, "inner", spread_by="rank")
        .withColumns(derived_columns)
        .drop("rank", "first")
    )


def find_first_free_id(tables: Tables, n_ids: int) -> int:
    """Find the first of ``n_ids`` consecutive unused ids: after the maximum id, or in the highest gap that fits."""
    used_ids = (
        tables[name].select(explode(array(*columns)).alias("id"))
        for name, columns in ID_COLUMNS.items()
    )
    buckets = (
        reduce(DataFrame.union, used_ids)
        .dropna()
        .groupBy(shiftright("id", ID_BUCKET_BITS))
    )
    upper_bound = 2**63
    for _, min_id, max_id in sorted(
        buckets.agg(F.min("id"), F.max("id")).collect(), reverse=True
    ) or [(0, 0, 0)]:
        if max_id + max(n_ids, 1) < upper_bound:
            return max_id + 1
        upper_bound = min_id
    if upper_bound - n_ids < -(2**63):
        raise ValueError(f"found no gap for {n_ids} new ids")
    return upper_bound - n_ids
