"""The ledger, its three row types and its per-order totals. See ``operators.ledger`` for the formulas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import amount_sums
from orderbook.operators.ledger import (
    LEDGER_COLUMNS,
    build_unbilled_ledger,
    build_year_ledger,
)
from orderbook.operators.proration import prorate_instalments
from orderbook.operators.schedule import is_unbilled
from orderbook.sources.tables import Source, open_tables


def order_year_ledger(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return a fiscal year's scheduled, invoiced and paid amounts per order and invoice line, net of credits."""
    return build_year_ledger(open_tables(spark, source), year, structure).select(
        *LEDGER_COLUMNS
    )


def order_year_ledger_structure(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR, structure: int
) -> DataFrame:
    """Return one centre's ledger: the amounts it invoiced and the unbilled amounts on its own orders."""
    return order_year_ledger(spark, source, year=year, structure=structure)


def amounts_single(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return ledger rows for invoice lines that cover a single instalment in the year."""
    billed = build_year_ledger(open_tables(spark, source), year, structure).filter(
        ~is_unbilled()
    )
    return billed.filter(col("n_sharing") == 1).select(*LEDGER_COLUMNS)


def amounts_multi(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return ledger rows for invoice lines that cover multiple instalments, allocated by instalment count."""
    billed = build_year_ledger(open_tables(spark, source), year, structure).filter(
        ~is_unbilled()
    )
    return billed.filter(col("n_sharing") > 1).select(*LEDGER_COLUMNS)


def amounts_unbilled(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return ledger rows for unbilled instalments; ``structure`` filters on the order's centre."""
    return build_unbilled_ledger(open_tables(spark, source), year, structure)


def order_year_amounts(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Sum the scheduled, invoiced and paid amounts per order for a fiscal year."""
    ledger = build_year_ledger(open_tables(spark, source), year, structure)
    return ledger.groupBy("order_id").agg(
        count("invoice_line_id").alias("n_invoice_lines"), *amount_sums()
    )


def ledger_by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate invoices and payments to orders and years by amount, so that totals are additive across years."""
    return (
        prorate_instalments(open_tables(spark, source))
        .groupBy("order_id", "fiscal_year")
        .agg(*amount_sums())
    )
