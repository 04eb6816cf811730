"""Approximate aggregates per centre, using mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from orderbook.functions.money import to_cents, zero_if_null
from orderbook.operators.documents import get_invoices, get_live_orders
from orderbook.operators.joins import lookup
from orderbook.sources.tables import Source, open_tables

# HyperLogLog with 2**15 registers has a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# A KLL sketch of this size has a rank error below 0.04% at 99% confidence.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many payers bounds the count error at 0.2% of the centre's invoices. A 1.5% threshold
# then includes every payer with at least 2%, excludes all below 1%, and returns fewer than 100 payers.
TRACKED_PAYERS = 2000
FREQUENT_SHARE = 0.015
MAX_FREQUENT_PAYERS = 100


def approx_distinct_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customer and enrolment counts per centre and for the whole network."""
    tables = open_tables(spark, source)
    orders = get_live_orders(tables).select("order_id", "structure_id", "customer_id")
    links = tables.enrolment_links.dropna().withColumnRenamed("doc_id", "order_id")
    hot_keys = tables.hot_keys("enrolment_links", "doc_id")
    enrolments = lookup(
        links, orders, "order_id", "inner", spread_by="enrolment_id", hot=hot_keys
    )
    sketches = (
        orders.unionByName(
            enrolments.select("structure_id", "enrolment_id"), allowMissingColumns=True
        )
        .groupBy("structure_id")
        .agg(
            count("order_id").alias("n_orders"),
            hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("customers"),
            hll_sketch_agg("enrolment_id", HLL_LOG_REGISTERS).alias("enrolments"),
        )
    )
    metrics = (
        zero_if_null(F.sum("n_orders")).alias("n_orders"),
        _estimate_distinct_count("customers"),
        _estimate_distinct_count("enrolments"),
    )
    structure_totals = sketches.groupBy(
        lit(False).alias("is_total"), "structure_id"
    ).agg(*metrics)
    network_total = sketches.agg(lit(True).alias("is_total"), *metrics)
    return structure_totals.unionByName(network_total, allowMissingColumns=True)


def approx_invoice_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of invoice totals per centre.

    The sketch stores integer cents, so each estimate exactly matches an actual invoice total.
    """
    sketches = (
        get_invoices(open_tables(spark, source))
        .filter(col("total_amount").isNotNull())
        .groupBy("structure_id")
        .agg(
            count("*").alias("n_invoices"),
            kll_sketch_agg_bigint(
                to_cents(col("total_amount")).cast("long"), KLL_SIZE
            ).alias("sketch"),
        )
    )
    quantiles = (
        _estimate_quantile("sketch", rank).alias(name)
        for name, rank in QUANTILES.items()
    )
    return sketches.select("structure_id", "n_invoices", *quantiles)


def approx_frequent_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Find payers that receive about 2% or more of a centre's invoices, with estimated invoice counts."""
    top_payers = call_function(
        "approx_top_k", col("payer_id"), lit(MAX_FREQUENT_PAYERS), lit(TRACKED_PAYERS)
    )
    return (
        get_invoices(open_tables(spark, source))
        .filter(col("payer_id").isNotNull())
        .groupBy("structure_id")
        .agg(count("*").alias("structure_invoices"), top_payers.alias("frequent"))
        .select(
            "structure_id",
            "structure_invoices",
            inline("frequent").alias("payer_id", "n_invoices"),
        )
        .filter(col("n_invoices") >= FREQUENT_SHARE * col("structure_invoices"))
        .select("structure_id", "payer_id", "structure_invoices", "n_invoices")
    )


def _estimate_quantile(sketch_col: str, rank: float) -> Column:
    return (
        kll_sketch_get_quantile_bigint(sketch_col, lit(rank)).cast("decimal(20,0)")
        / 100
    ).cast("decimal(18,2)")


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(
        hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
    ).alias(sketch_col)
