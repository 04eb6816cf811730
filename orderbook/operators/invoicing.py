"""Invoice and invoice line metrics: line counts, credits, payment shares and due dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderbook.functions.money import TOTAL_TYPE, divide, zero_if_null
from orderbook.operators.documents import get_header_join_key
from orderbook.sources.tables import Tables


def count_lines_per_document(lines: DataFrame, key_alias: str = "doc_id") -> DataFrame:
    """Return ``n_lines`` per document, with the document id aliased to ``key_alias``."""
    return lines.groupBy(col("doc_id").alias(key_alias)).agg(
        count("*").alias("n_lines")
    )


def aggregate_credits_per_line(
    lines: DataFrame, key_alias: str = "line_id"
) -> DataFrame:
    """Return ``n_credits`` and ``credit_amount`` per credited line, with the line id aliased to ``key_alias``.

    Any line with a ``source_line_id`` counts as a credit on that line, regardless of its document or sign.
    """
    credit_lines = lines.filter(col("source_line_id").isNotNull())
    return credit_lines.groupBy(col("source_line_id").alias(key_alias)).agg(
        count("*").alias("n_credits"), F.sum("amount").alias("credit_amount")
    )


def with_net_amount(lines: DataFrame) -> DataFrame:
    """Return every line with its credit totals and net amount. Credits are stored as negative amounts."""
    credit_amount = zero_if_null("credit_amount").cast(TOTAL_TYPE)
    return lines.join(aggregate_credits_per_line(lines), "line_id", "left").select(
        "line_id",
        "amount",
        zero_if_null("n_credits").alias("n_credits"),
        credit_amount.alias("credit_amount"),
        (col("amount") + credit_amount).cast(TOTAL_TYPE).alias("net_amount"),
    )


def with_payment_share(tables: Tables, headers: DataFrame) -> DataFrame:
    """Return the lines of ``headers``, each with an equal ``paid_share`` of its header's ``paid_amount``."""
    header_key = get_header_join_key(tables)
    lines = header_key.with_totals(
        header_key.lookup(tables.billing_lines, headers, "inner"), {"n_lines": lit(1)}
    )
    return lines.withColumn("paid_share", divide(col("paid_amount"), col("n_lines")))


def get_invoice_due_dates(tables: Tables) -> DataFrame:
    """Return the latest ``due_ts`` per ``invoice_id`` across the instalments billed by its lines."""
    billed_instalments = tables.instalments.filter(
        col("invoice_line_id").isNotNull() & col("due_ts").isNotNull()
    )
    line_due_dates = billed_instalments.groupBy(
        col("invoice_line_id").alias("line_id")
    ).agg(F.max("due_ts").alias("due_ts"))
    return (
        line_due_dates.join(tables.billing_lines, "line_id")
        .groupBy(col("doc_id").alias("invoice_id"))
        .agg(F.max("due_ts").alias("due_ts"))
    )
