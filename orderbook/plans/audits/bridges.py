"""Reconciliations that break down the differences between totals expected to match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import ALLOCATED_TYPE, zero_if_null
from orderbook.operators.documents import get_billing_headers
from orderbook.operators.invoicing import with_payment_share
from orderbook.operators.ledger import (
    build_all_years_ledger,
    belongs_to_order_structure,
    build_year_ledger,
)
from orderbook.operators.proration import prorate_instalments
from orderbook.operators.report import times_counted
from orderbook.operators.schedule import is_unbilled
from orderbook.operators.scope import filter_complete_orders
from orderbook.sources.tables import Source, open_tables


def report_bridge(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile the ledger's invoiced amount for each centre's orders with that centre's report total.

    ``reported`` equals ``in_ledger`` minus ``by_other_centres`` and ``on_unreported_orders``, plus
    ``repeated`` (amounts the report counts more than once).
    """
    tables = open_tables(spark, source)
    order_totals = (
        build_year_ledger(tables, year)
        .groupBy("order_id", "structure_id")
        .agg(
            F.sum("invoiced").alias("all"),
            zero_if_null(
                F.sum(when(belongs_to_order_structure(), col("invoiced")))
            ).alias("own"),
        )
    )
    reported_orders = filter_complete_orders(
        tables, times_counted(tables, year)
    ).select("order_id", "times_counted")
    own_invoiced = col("own")
    n_occurrences = col("times_counted")
    components = {
        "in_ledger": col("all"),
        "by_other_centres": col("all") - own_invoiced,
        "on_unreported_orders": when(n_occurrences.isNull(), own_invoiced),
        "repeated": own_invoiced * (n_occurrences - 1),
        "reported": own_invoiced * n_occurrences,
    }
    return (
        order_totals.join(reported_orders, "order_id", "left")
        .groupBy("structure_id")
        .agg(
            *(
                zero_if_null(F.sum(amount)).alias(name)
                for name, amount in components.items()
            )
        )
    )


def allocation_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare count-based and amount-based allocation of invoiced totals per centre and fiscal year."""
    tables = open_tables(spark, source)
    by_count = build_all_years_ledger(tables).select(
        "structure_id", "fiscal_year", col("invoiced").alias("by_count")
    )
    by_amount = prorate_instalments(tables).select(
        "structure_id", "fiscal_year", col("invoiced").alias("by_amount")
    )
    return (
        by_count.unionByName(by_amount, allowMissingColumns=True)
        .groupBy("structure_id", "fiscal_year")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("by_count", "by_amount")
            )
        )
        .withColumn("gap", col("by_count") - col("by_amount"))
    )


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile invoiced and paid amounts on each centre's invoices and credit notes with the all-years ledger.

    ``booked`` is the header total. ``header_gap`` is the line total minus the header total, ``unlinked``
    subtracts lines missing from the ledger, ``credit_effect`` is a line's first-year ledger amount minus its
    own amount, and ``later_years`` is the amount counted again in later years. The five sum to ``ledger_total``.
    """
    tables = open_tables(spark, source)
    measures = {
        "invoiced": ("total_amount", "amount"),
        "paid": ("paid_amount", "paid_share"),
    }
    headers = get_billing_headers(tables).withColumnRenamed("invoice_id", "doc_id")
    headers = headers.select("doc_id", "structure_id", "total_amount", "paid_amount")
    ledger_totals = (
        build_all_years_ledger(tables)
        .filter(~is_unbilled())
        .groupBy(col("invoice_line_id").alias("line_id"), "fiscal_year")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
        .groupBy("line_id")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            min_by(struct(*measures), "fiscal_year").alias("first"),
        )
    )
    lines = (
        with_payment_share(tables, headers)
        .drop("total_amount", "paid_amount")
        .join(ledger_totals, "line_id", "left")
    )

    def build_bridge(measure: str, header_col: str, line_col: str) -> Column:
        line_amount = zero_if_null(line_col)
        first_year_amount = col("first")[measure]
        components = {
            "booked": col(header_col),
            "header_gap": line_amount - zero_if_null(header_col),
            "unlinked": when(first_year_amount.isNull(), -line_amount),
            "credit_effect": first_year_amount - line_amount,
            "later_years": col(measure) - first_year_amount,
            "ledger_total": col(measure),
        }
        sums = (
            zero_if_null(F.sum(amount)).cast(ALLOCATED_TYPE).alias(name)
            for name, amount in components.items()
        )
        return struct(lit(measure).alias("measure"), *sums)

    bridges = array(
        *(build_bridge(measure, *columns) for measure, columns in measures.items())
    )
    totals = (
        headers.unionByName(lines, allowMissingColumns=True)
        .groupBy("structure_id")
        .agg(bridges.alias("steps"))
    )
    return totals.select("structure_id", inline("steps"))
