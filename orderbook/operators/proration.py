"""Pro rata allocation by amount, counting each invoice line and credit exactly once.

Null amounts are treated as zero, and each share is rounded to six decimals independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderbook.functions.money import ALLOCATED_TYPE, zero_if_null, prorate
from orderbook.operators.documents import get_billing_headers, get_invoice_lines
from orderbook.operators.invoicing import aggregate_credits_per_line
from orderbook.operators.schedule import (
    get_instalment_join_key,
    is_unbilled,
    filter_with_fiscal_year,
    join_live_orders,
)
from orderbook.sources.tables import Tables


def prorate_instalments(tables: Tables) -> DataFrame:
    """Return each billed instalment of a live order with its share of its line's net amount and payment.

    A header's payment is prorated across its lines by amount. Credits reduce both the line's amount and
    its payment, which are then prorated by amount across the line's instalments in all years.
    """
    billed_instalments = (
        filter_with_fiscal_year(tables.instalments)
        .filter(~is_unbilled())
        .withColumn("amount", zero_if_null("amount"))
    )
    line_key = get_instalment_join_key(tables, "invoice_line_id")
    enriched = join_live_orders(tables, billed_instalments, "structure_id")
    enriched = line_key.with_totals(
        enriched, {"line_scheduled": col("amount"), "n_sharing": lit(1)}
    )
    enriched = line_key.lookup(enriched, _prorate_line_payments(tables), "inner")
    enriched = line_key.lookup(
        enriched, aggregate_credits_per_line(tables.billing_lines, "invoice_line_id")
    )

    credit_amount = zero_if_null("credit_amount")
    weights = col("amount"), col("line_scheduled"), col("n_sharing")
    return enriched.select(
        "instalment_id",
        "order_id",
        "structure_id",
        "invoice_line_id",
        "fiscal_year",
        col("amount").cast(ALLOCATED_TYPE).alias("scheduled"),
        prorate(col("line_amount") + credit_amount, *weights).alias("invoiced"),
        prorate(col("line_payment") + credit_amount, *weights).alias("paid"),
    )


def _prorate_line_payments(tables: Tables) -> DataFrame:
    headers = get_billing_headers(tables).select("invoice_id", "paid_amount")
    lines = get_invoice_lines(
        tables,
        headers,
        zero_if_null("amount").alias("line_amount"),
        n_lines=lit(1),
        lines_amount=col("line_amount"),
    )
    line_payment = prorate(
        zero_if_null("paid_amount"),
        col("line_amount"),
        col("lines_amount"),
        col("n_lines"),
    )
    return lines.select(
        "invoice_line_id", "line_amount", line_payment.alias("line_payment")
    )
