"""Audits that find and quantify double counting in the ledger and the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import ALLOCATED_TYPE, TOTAL_TYPE
from orderbook.operators.documents import (
    get_billing_headers,
    get_invoice_lines,
    get_live_orders,
)
from orderbook.operators.joins import lookup
from orderbook.operators.ledger import (
    LEDGER_KEY,
    build_allocation_formulas,
    with_year_amounts,
    build_year_ledger,
)
from orderbook.operators.report import times_counted
from orderbook.operators.schedule import (
    is_unbilled,
    filter_with_fiscal_year,
    join_live_orders,
)
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Source, open_tables


def report_fanout_audit(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return active orders that fan out in the report due to extra family links or duplicate custom fields."""
    tables = open_tables(spark, source)
    order_counts = times_counted(tables, year).select(
        "order_id", "n_family_rows", "n_field_rows", "times_counted"
    )
    fanout_orders = order_counts.filter(col("times_counted") > 1)
    excess = (
        (col("invoiced") * (col("times_counted") - 1))
        .cast(ALLOCATED_TYPE)
        .alias("invoiced_excess")
    )
    return with_year_amounts(tables, fanout_orders, year).select(
        *fanout_orders.columns, "invoiced", excess
    )


def repeated_credit_overcount(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the overstatement of each ledger row whose invoice line has multiple credit lines."""
    excess = build_allocation_formulas(
        repeats=col("n_credits") - 1, credit_amount=lit(0)
    )
    return (
        build_year_ledger(open_tables(spark, source), year)
        .filter(col("n_credits") > 1)
        .select(
            *LEDGER_KEY,
            "n_credits",
            *(amount.alias(f"{name}_excess") for name, amount in excess.items()),
        )
    )


def cross_year_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice lines whose full amount is counted in more than one yearly report."""
    tables = open_tables(spark, source)
    line_years = (
        join_live_orders(
            tables, filter_with_fiscal_year(tables.instalments).filter(~is_unbilled())
        )
        .groupBy("invoice_line_id")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            count_distinct("fiscal_year").alias("n_years"),
        )
        .filter(col("n_years") > 1)
    )
    lines = get_invoice_lines(
        tables, get_billing_headers(tables).select("invoice_id"), "amount"
    )
    excess = (col("amount") * (col("n_years") - 1)).cast(TOTAL_TYPE)
    return line_years.join(lines, "invoice_line_id").select(
        "invoice_line_id",
        "invoice_id",
        "first_year",
        "last_year",
        "n_years",
        "amount",
        excess.alias("recounted"),
    )


def double_counted_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return credit lines that the ledger deducts twice: from the credited line and via their own instalment."""
    tables = open_tables(spark, source)
    line_years = (
        join_live_orders(
            tables, filter_with_fiscal_year(tables.instalments).filter(~is_unbilled())
        )
        .groupBy("invoice_line_id")
        .agg(F.min("fiscal_year").alias("first_year"))
    )
    lines = get_invoice_lines(
        tables,
        get_billing_headers(tables).select("invoice_id"),
        "amount",
        "source_line_id",
    )
    ledger_lines = materialise(
        line_years.join(lines, "invoice_line_id").withColumnRenamed(
            "invoice_line_id", "line_id"
        )
    )
    source_lines = ledger_lines.select("line_id", "first_year").toDF(
        "source_line_id", "source_first_year"
    )
    credit_lines = ledger_lines.filter(col("source_line_id").isNotNull())
    return lookup(
        credit_lines, source_lines, "source_line_id", "inner", spread_by="line_id"
    ).select("line_id", "amount", "first_year", "source_line_id", "source_first_year")


def cofunded_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments linked to multiple live orders, which head counts include more than once."""
    tables = open_tables(spark, source)
    links = tables.enrolment_links.dropna().withColumnRenamed("doc_id", "order_id")
    payers = get_live_orders(tables).select("order_id", "payer_id")
    hot_keys = tables.hot_keys("enrolment_links", "doc_id")
    return (
        lookup(
            links.distinct(),
            payers,
            "order_id",
            "inner",
            spread_by="enrolment_id",
            hot=hot_keys,
        )
        .groupBy("enrolment_id")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("payer_id").alias("n_payers"),
            F.min("order_id").alias("first_order_id"),
        )
        .filter(col("n_orders") > 1)
    )
