"""Audit records excluded from the ledger or the report, with their exclusion reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.documents import is_billing_document, is_enabled, is_live
from orderbook.functions.money import amount_sums, total
from orderbook.operators.custom_fields import period_overlaps_year, get_order_periods
from orderbook.operators.dimensions import with_party
from orderbook.operators.documents import get_invoices, get_orders
from orderbook.operators.invoicing import with_payment_share
from orderbook.operators.joins import catalogue
from orderbook.operators.ledger import belongs_to_order_structure, build_year_ledger
from orderbook.operators.schedule import (
    is_unbilled,
    with_fiscal_year,
    with_link_target,
    with_order,
)
from orderbook.sources.tables import Source, open_tables


def instalment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum all instalments by fiscal year and outcome: billed, unbilled or an exclusion reason."""
    tables = open_tables(spark, source)
    headers = get_orders(tables).select("order_id", "status_id")
    instalments = with_link_target(
        tables,
        with_order(tables, with_fiscal_year(tables.instalments), headers, "left"),
    )
    outcome = (
        when(col("fiscal_year").isNull(), "no_due_date")
        .when(col("order_id").isNull(), "no_order")
        .when(~is_live(tables.codes), "order_not_live")
        .when(is_unbilled(), "unbilled")
        .when(col("invoice_id").isNull(), "no_invoice")
        .when(~is_billing_document(tables.codes), "other_type")
        .otherwise("billed")
    )
    return instalments.groupBy("fiscal_year", outcome.alias("outcome")).agg(
        count("*").alias("n_instalments"), total("amount").alias("amount")
    )


def order_exclusion_reasons(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Label each order as ``reported`` or with the first reason it is excluded from the year's report."""
    tables = open_tables(spark, source)
    products = tables.products.select("product_id", lit(True).alias("product_exists"))
    parties = tables.parties.select("party_id", lit(True).alias("exists"))
    orders = (
        get_orders(tables)
        .join(catalogue(products), "product_id", "left")
        .join(get_order_periods(tables), "order_id", "left")
    )
    for role in ("customer", "payer"):
        orders = with_party(tables, orders, role, parties, "left", key="order_id")
    outcome = (
        when(~is_live(tables.codes), "not_live")
        .when(~is_enabled(), "disabled")
        .when(col("product_exists").isNull(), "no_product")
        .when(
            col("customer_exists").isNull() | col("payer_exists").isNull(), "no_party"
        )
        .when(col("start_ts").isNull() | col("end_ts").isNull(), "no_dates")
        .when(~period_overlaps_year(year), "other_year")
        .otherwise("reported")
    )
    return orders.select("order_id", outcome.alias("outcome"))


def unscheduled_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoice lines with no matching instalment, whose amounts and payment shares are not allocated to orders."""
    tables = open_tables(spark, source)
    headers = get_invoices(tables).select(
        col("invoice_id").alias("doc_id"), "structure_id", "paid_amount"
    )
    scheduled_ids = (
        tables.instalments.filter(~is_unbilled())
        .select(col("invoice_line_id").alias("line_id"))
        .distinct()
    )
    return (
        with_payment_share(tables, headers)
        .join(scheduled_ids, "line_id", "left_anti")
        .select(
            "line_id",
            col("doc_id").alias("invoice_id"),
            "structure_id",
            "amount",
            "paid_share",
        )
    )


def cross_structure_billing(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum amounts invoiced by one centre on another's orders, which single-centre reports exclude."""
    return (
        build_year_ledger(open_tables(spark, source), year)
        .filter(~belongs_to_order_structure())
        .groupBy(
            col("structure_id").alias("order_structure_id"), "invoice_structure_id"
        )
        .agg(
            count_distinct("order_id").alias("n_orders"),
            count_distinct("invoice_id").alias("n_invoices"),
            *amount_sums(),
        )
    )


def amendment_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoice lines billed on superseded orders, flagged as ``stranded`` if no live order references them."""
    tables = open_tables(spark, source)
    is_superseded = col("status_id") == tables.codes.superseded_status
    is_live_order = is_live(tables.codes)
    headers = (
        get_orders(tables)
        .filter(is_superseded | is_live_order)
        .select("order_id", "status_id")
    )
    return (
        with_order(tables, tables.instalments.filter(~is_unbilled()), headers)
        .groupBy("invoice_line_id")
        .agg(
            count_if(is_superseded).alias("n_superseded"),
            total("amount", where=is_superseded).alias("superseded_amount"),
            count_if(is_live_order).alias("n_live"),
            total("amount", where=is_live_order).alias("live_amount"),
        )
        .filter(col("n_superseded") > 0)
        .withColumn("stranded", col("n_live") == 0)
    )
