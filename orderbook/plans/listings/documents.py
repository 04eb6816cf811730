"""Listings of documents of any type, and of their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderbook.operators.codes import code_list, decode
from orderbook.operators.documents import filter_by_structure
from orderbook.operators.joins import catalogue, lookup
from orderbook.sources.tables import Source, open_tables


def document_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all document headers, read with the declared schema."""
    return open_tables(spark, source).billing_docs


def document_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's status label, or null if the status is unknown."""
    tables = open_tables(spark, source)
    labelled = decode(
        tables, tables.billing_docs, "constant", "status_id", status_label="label"
    )
    return labelled.select("doc_id", "status_id", "status_label")


def document_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's centre code. A duplicate centre entry fails the query instead of duplicating rows."""
    tables = open_tables(spark, source)
    centre_subquery = catalogue(code_list(tables, "structure")).filter(
        col("entry_id") == col("structure_id").outer()
    )
    return tables.billing_docs.select(
        "doc_id", centre_subquery.select("code").scalar().alias("structure_code")
    )


def credit_notes(
    spark: SparkSession, source: Source, *, structure: int | None = None
) -> DataFrame:
    """Return credit notes, optionally filtered to one centre."""
    tables = open_tables(spark, source)
    notes = tables.billing_docs.filter(col("doc_type") == tables.codes.credit_note_type)
    return filter_by_structure(notes, structure).select(
        "doc_id", "structure_id", "ref", "total_amount"
    )


def derived_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each credit, correction or amendment line to its source line."""
    lines = open_tables(spark, source).billing_lines.drop("product_id")
    source_lines = lines.select("line_id", "doc_id", "amount").toDF(
        "source_line_id", "source_doc_id", "source_amount"
    )
    joined = lookup(
        lines.filter(col("source_line_id").isNotNull()),
        source_lines,
        "source_line_id",
        spread_by="line_id",
    )
    return joined.select(*lines.columns, "source_doc_id", "source_amount")
