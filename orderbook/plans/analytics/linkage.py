"""Graph analysis of documents transitively linked by amendments, credits, corrections and shared invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from orderbook.functions.documents import is_live
from orderbook.functions.money import TOTAL_TYPE, total
from orderbook.operators.documents import (
    get_billing_headers,
    get_invoice_lines,
    get_order_lines,
    get_orders,
)
from orderbook.operators.graph import connected_components, find_roots
from orderbook.operators.joins import lookup
from orderbook.operators.schedule import (
    get_instalment_join_key,
    is_unbilled,
    join_live_orders,
)
from orderbook.sources.tables import Source, open_tables


def line_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's root line and depth, or flag it as ``cyclic`` if its lineage contains a cycle.

    Only lines whose source line exists are included in the iterative traversal.
    """
    lines = open_tables(spark, source).billing_lines
    children = lines.select(
        col("line_id").alias("node"), col("source_line_id").alias("parent")
    ).dropna()
    edges = lookup(
        children,
        lines.select(col("line_id").alias("parent")),
        "parent",
        "left_semi",
        spread_by="node",
    )
    root_docs = lines.select(
        col("line_id").alias("root"), col("doc_id").alias("root_doc_id")
    )
    lineage = lookup(find_roots(edges), root_docs, "root", spread_by="node")

    is_origin = col("node").isNull()
    return lines.join(lineage, col("line_id") == col("node"), "left").select(
        "line_id",
        when(is_origin, col("line_id")).otherwise(col("root")).alias("origin_line_id"),
        when(is_origin, col("doc_id"))
        .otherwise(col("root_doc_id"))
        .alias("origin_doc_id"),
        when(is_origin, 0).otherwise(col("depth")).cast("int").alias("depth"),
        (~is_origin & col("root").isNull()).alias("cyclic"),
    )


def amendment_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per amendment chain, with the change in order total from the first version to the last."""
    tables = open_tables(spark, source)
    headers = get_orders(tables)
    lines = get_order_lines(tables, headers.select("order_id"), "source_line_id")
    amending_lines = lines.select(
        "order_line_id", "source_line_id", col("order_id").alias("a")
    ).dropna()
    source_lines = lines.select(
        col("order_line_id").alias("source_line_id"), col("order_id").alias("b")
    )
    hot_keys = tables.hot_keys("billing_lines", "source_line_id")
    edges = lookup(
        amending_lines,
        source_lines,
        "source_line_id",
        "inner",
        spread_by="order_line_id",
        hot=hot_keys,
    )

    version_struct = struct("version", "order_id", "total_amount")
    first_version = F.min(version_struct)
    last_version = F.max(version_struct)
    return (
        connected_components(edges)
        .join(headers, col("node") == col("order_id"))
        .groupBy("component")
        .agg(
            first_version["order_id"].alias("first_order_id"),
            last_version["order_id"].alias("last_order_id"),
            count("*").alias("n_orders"),
            count_if(is_live(tables.codes)).alias("n_live"),
            (last_version["total_amount"] - first_version["total_amount"])
            .cast(TOTAL_TYPE)
            .alias("total_change"),
        )
        .drop("component")
    )


def billing_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster live orders and invoices that must be reconciled together, keyed by the lowest order id."""
    tables = open_tables(spark, source)
    billed_instalments = join_live_orders(
        tables, tables.instalments.filter(~is_unbilled())
    )
    lines = get_invoice_lines(tables, get_billing_headers(tables).select("invoice_id"))
    edges = get_instalment_join_key(tables, "invoice_line_id").lookup(
        billed_instalments, lines, "inner"
    )

    is_order = col("doc_type").eqNullSafe(tables.codes.order_type)
    return (
        connected_components(
            edges.select(col("order_id").alias("a"), col("invoice_id").alias("b"))
        )
        .join(tables.billing_docs, col("node") == col("doc_id"))
        .groupBy("component")
        .agg(
            F.min(when(is_order, col("doc_id"))).alias("cluster_id"),
            count_if(is_order).alias("n_orders"),
            count_if(~is_order).alias("n_invoices"),
            total("total_amount", where=is_order).alias("ordered"),
            total("total_amount", where=~is_order).alias("invoiced"),
            total("paid_amount", where=~is_order).alias("paid"),
        )
        .drop("component")
    )
