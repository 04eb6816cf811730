"""Outstanding receivables and unbilled backlog as of a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, datediff, desc, lit, to_date

from orderbook.functions.money import zero_if_null, total
from orderbook.operators.documents import get_invoices
from orderbook.operators.invoicing import get_invoice_due_dates
from orderbook.operators.running import with_running_totals
from orderbook.operators.schedule import is_unbilled, join_live_orders
from orderbook.sources.tables import Source, open_tables


def receivables_ageing(
    spark: SparkSession, source: Source, *, as_of: date
) -> DataFrame:
    """Sum outstanding balances per payer, bucketed by days since each invoice's last instalment was due."""
    tables = open_tables(spark, source)
    days_overdue = datediff(lit(as_of), to_date("due_ts"))
    buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "undated": days_overdue.isNull(),
    }
    return (
        get_invoices(tables)
        .withColumn(
            "balance", zero_if_null("total_amount") - zero_if_null("paid_amount")
        )
        .filter(col("balance") > 0)
        .join(get_invoice_due_dates(tables), "invoice_id", "left")
        .groupBy("payer_id")
        .agg(
            count("*").alias("n_invoices"),
            total("balance").alias("outstanding"),
            *(
                total("balance", where=in_bucket).alias(name)
                for name, in_bucket in buckets.items()
            ),
        )
    )


def unbilled_backlog(spark: SparkSession, source: Source, *, as_of: date) -> DataFrame:
    """Rank each centre's orders with due but unbilled instalments by descending backlog amount."""
    tables = open_tables(spark, source)
    overdue = tables.instalments.filter(
        is_unbilled() & (to_date("due_ts") <= lit(as_of))
    )
    backlog = (
        join_live_orders(tables, overdue, "structure_id")
        .groupBy("order_id", "structure_id")
        .agg(
            count("*").alias("n_instalments"),
            total("amount").alias("backlog"),
            datediff(lit(as_of), to_date(F.min("due_ts"))).alias("days_overdue"),
        )
    )
    sort_order = [desc("backlog"), asc("order_id")]
    return with_running_totals(
        backlog,
        {"backlog_rank": lit(1)},
        group_by=["structure_id"],
        order_by=sort_order,
    )
