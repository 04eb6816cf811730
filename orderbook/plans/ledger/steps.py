"""Intermediate ledger steps as standalone jobs, for tracing how an amount was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderbook.config import DEFAULT_YEAR
from orderbook.operators import invoicing, schedule
from orderbook.sources.tables import Source, open_tables


def instalment_fiscal_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each instalment's fiscal year, derived from the earlier of its start and due dates."""
    return schedule.with_fiscal_year(open_tables(spark, source).instalments).select(
        "instalment_id", "fiscal_year"
    )


def instalment_lineage(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Join a year's instalments to their live order and any invoice; ``structure`` filters on the invoice's centre."""
    return schedule.build_lineage(open_tables(spark, source), year, structure)


def multi_instalment_lines(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return invoice lines that cover multiple instalments in the year.

    Instalments with no matching invoice line form a single group with null ids.
    """
    return schedule.count_instalments_per_line(
        open_tables(spark, source), year, structure
    ).filter(col("n_instalments") > 1)


def single_instalment_lines(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return invoice lines that cover exactly one instalment in the year."""
    return schedule.count_instalments_per_line(
        open_tables(spark, source), year, structure
    ).filter(col("n_instalments") == 1)


def lines_per_document(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's line count, the divisor used to allocate its header-level payment."""
    return invoicing.count_lines_per_document(open_tables(spark, source).billing_lines)


def net_credit_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with the credits that reference it and its amount net of those credits."""
    return invoicing.with_net_amount(open_tables(spark, source).billing_lines)


def allocate_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each header's paid amount equally across its lines, regardless of line amount."""
    tables = open_tables(spark, source)
    shares = invoicing.with_payment_share(
        tables, tables.billing_docs.select("doc_id", "paid_amount")
    )
    return shares.select("line_id", "doc_id", "paid_share")
