"""Listings of invoices and their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.documents import is_billing_document
from orderbook.functions.money import TOTAL_TYPE, divide, zero_if_null
from orderbook.operators.documents import get_invoice_lines, get_invoices
from orderbook.operators.invoicing import (
    aggregate_credits_per_line,
    count_lines_per_document,
)
from orderbook.operators.schedule import count_instalments_per_line, get_link_targets
from orderbook.operators.scope import filter_by_scope
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.tables import Source, open_tables


def invoice_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's outstanding balance, or null if its total or paid amount is null."""
    balance = (col("total_amount") - col("paid_amount")).cast(TOTAL_TYPE)
    return get_invoices(open_tables(spark, source)).select(
        "invoice_id", col("ref").alias("invoice_ref"), balance.alias("balance")
    )


def payment_states(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each invoice as settled, overpaid, unpaid or part paid, or as unknown if an amount is null."""
    paid = col("paid_amount")
    due = col("total_amount")
    state = (
        when(paid == due, "settled")
        .when(paid > due, "overpaid")
        .when((paid < due) & (paid == 0), "unpaid")
        .when(paid < due, "part paid")
        .otherwise("unknown")
    )
    return get_invoices(open_tables(spark, source)).select(
        "invoice_id", state.alias("state")
    )


def mispaid_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return overpaid and partially paid invoices."""
    paid = col("paid_amount")
    due = col("total_amount")
    mispaid = get_invoices(open_tables(spark, source)).filter(
        (paid > due) | ((paid != 0) & (paid < due))
    )
    return mispaid.select("invoice_id", "payer_id", "total_amount", "paid_amount")


def payments_per_centre(spark: SparkSession, source: Source) -> DataFrame:
    """Sum invoice totals and payments per centre across all years; a sum is null if all its inputs are null."""
    sums = (
        F.sum(name).cast(TOTAL_TYPE).alias(name)
        for name in ("total_amount", "paid_amount")
    )
    return get_invoices(open_tables(spark, source)).groupBy("structure_id").agg(*sums)


def visible_invoices(spark: SparkSession, source: Source, *, user: int) -> DataFrame:
    """Return invoices for the centres that a user has access to."""
    tables = open_tables(spark, source)
    return filter_by_scope(tables, get_invoices(tables), None, user).select(
        "invoice_id", "structure_id", "total_amount"
    )


def invoice_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's amounts and line count; the count is null for invoices with no lines."""
    tables = open_tables(spark, source)
    joined = get_invoices(tables).join(
        count_lines_per_document(tables.billing_lines, "invoice_id"),
        "invoice_id",
        "left",
    )
    return joined.select("invoice_id", "total_amount", "paid_amount", "n_lines")


def unpaid_per_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's unpaid amount per line, allocated equally across its lines."""
    n_lines = col("n_lines")
    unpaid = divide(col("total_amount"), n_lines) - divide(col("paid_amount"), n_lines)
    return invoice_sizes(spark, source).select(
        "invoice_id", unpaid.alias("unpaid_share")
    )


def mean_net_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's mean line amount, net of the credits on its lines."""
    tables = open_tables(spark, source)
    mean = divide(F.sum("amount") + zero_if_null(F.sum("credit_amount")), count("*"))
    return (
        get_invoice_lines(tables, get_invoices(tables).select("invoice_id"), "amount")
        .join(
            aggregate_credits_per_line(tables.billing_lines, "invoice_line_id"),
            "invoice_line_id",
            "left",
        )
        .groupBy("invoice_id")
        .agg(mean.alias("mean_net_amount"))
    )


def billable_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines an instalment may reference: those whose header is an invoice, a credit note, untyped or missing."""
    tables = open_tables(spark, source)
    return (
        get_link_targets(tables)
        .filter(is_billing_document(tables.codes))
        .select("line_id", "invoice_id", "doc_type")
    )


def mixed_coverage_invoices(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return invoices that have both single-instalment and multi-instalment lines in the year."""
    with Staging(spark) as staging:
        lines = staging.keep(
            count_instalments_per_line(open_tables(spark, source), year)
        )
        single_counts = (
            lines.filter(col("n_instalments") == 1)
            .groupBy("invoice_id")
            .agg(count("*").alias("n_single"))
        )
        multi_counts = (
            lines.filter(col("n_instalments") > 1)
            .groupBy("invoice_id")
            .agg(count("*").alias("n_multi"))
        )
        return materialise(single_counts.join(multi_counts, "invoice_id"))
