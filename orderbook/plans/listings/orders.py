"""Listings of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderbook.functions.documents import third_party_flag
from orderbook.functions.money import TOTAL_TYPE, zero_if_null
from orderbook.operators.codes import decode
from orderbook.operators.dimensions import with_parties, with_party
from orderbook.operators.documents import (
    get_header_join_key,
    get_live_orders,
    get_order_lines,
    get_orders,
)
from orderbook.operators.joins import catalogue
from orderbook.operators.report import report_order
from orderbook.sources.tables import Source, open_tables


def live_order_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose status is not superseded, abandoned or null."""
    return get_live_orders(open_tables(spark, source)).select(
        "order_id", "ref", "version", "status_id"
    )


def complete_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose product, customer and payer all exist, as the report requires."""
    tables = open_tables(spark, source)
    orders = with_parties(
        tables, get_orders(tables).join(catalogue(tables.products), "product_id")
    )
    return orders.select(
        "order_id", col("code").alias("product_code"), "customer_id", "payer_id"
    )


def order_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact names of each order's author, customer and payer."""
    tables = open_tables(spark, source)
    roles = ("author", "customer", "payer")
    orders = get_orders(tables)
    contacts = tables.parties.select("party_id", col("person_name").alias("person"))
    for role in roles:
        orders = with_party(tables, orders, role, contacts, "left", key="order_id")
    return orders.select("order_id", *(f"{role}_person" for role in roles))


def order_funding(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order is billed to a third party rather than its customer."""
    tables = open_tables(spark, source)
    flag = third_party_flag(tables.codes).alias("third_party_payer")
    return get_orders(tables).select("order_id", "customer_id", "payer_id", flag)


def order_families(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to their product's family links, reproducing the report's fan-out."""
    tables = open_tables(spark, source)
    family_links = decode(
        tables, tables.product_families, "family", "family_id", family_label="label"
    )
    joined = get_orders(tables).join(catalogue(family_links), "product_id", "left")
    return joined.select("order_id", "family_id", "family_label", "is_main")


def orders_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders sorted as in the report: by product code, then reference, nulls first."""
    tables = open_tables(spark, source)
    orders = (
        get_orders(tables)
        .join(catalogue(tables.products), "product_id", "left")
        .select("code", "ref", "order_id")
    )
    return orders.toDF("product_code", "order_ref", "order_id").orderBy(*report_order())


def shared_order_refs(spark: SparkSession, source: Source) -> DataFrame:
    """Return references shared by multiple live orders, which make those orders ambiguous in the report."""
    orders_with_ref = get_live_orders(open_tables(spark, source)).filter(
        col("ref").isNotNull()
    )
    return (
        orders_with_ref.groupBy("ref")
        .agg(count("*").alias("n_orders"))
        .filter(col("n_orders") > 1)
    )


def line_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with its order reference, or null if its header is not an order."""
    tables = open_tables(spark, source)
    headers = get_orders(tables).select(
        col("order_id").alias("doc_id"), col("ref").alias("order_ref")
    )
    return (
        get_header_join_key(tables)
        .lookup(tables.billing_lines, headers)
        .select("line_id", "doc_id", "order_ref")
    )


def order_line_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line with its total scheduled amount, or 0 if it has no instalments."""
    tables = open_tables(spark, source)
    line_totals = tables.instalments.groupBy("order_line_id").agg(
        F.sum("amount").alias("scheduled")
    )
    lines = get_order_lines(
        tables, get_orders(tables).select("order_id"), "amount"
    ).join(line_totals, "order_line_id", "left")
    return lines.select(
        "order_line_id",
        "order_id",
        "amount",
        zero_if_null("scheduled").cast(TOTAL_TYPE).alias("scheduled"),
    )
