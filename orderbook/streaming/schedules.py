"""Billing schedule totals and alerts, updated incrementally from a stream of instalments.

Documents and lines are assumed to be static.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from orderbook.functions.money import total
from orderbook.operators.documents import get_live_orders, get_order_lines
from orderbook.operators.schedule import aggregate_monthly_totals, join_live_orders
from orderbook.sources.schemas import ID, MONEY, build_schema
from orderbook.sources.scratch import Staging, resolve_output_folder
from orderbook.sources.tables import Source, open_tables
from orderbook.sources.versioned import DELETED_COLUMN, KeyedTable
from orderbook.streaming.runner import run_available_now, build_upsert_writer

ALERT_SCHEMA = build_schema(
    order_line_id=ID,
    order_id=ID,
    line_amount=MONEY,
    scheduled=DecimalType(38, 2),
    excess=DecimalType(38, 2),
)


def stream_monthly_schedule(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Update the scheduled and unbilled amounts per centre and due month, and return the stored totals."""
    tables = open_tables(spark, source)
    dated_instalments = tables.stream("instalments").filter(col("due_ts").isNotNull())
    totals = aggregate_monthly_totals(
        join_live_orders(tables, dated_instalments, "structure_id")
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/monthly_schedule"
    table = KeyedTable(
        spark, folder, totals.schema, key=["structure_id", "month_start"]
    )
    run_available_now(spark, build_upsert_writer(totals, table))
    return table.read()


def stream_overscheduled_lines(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Upsert an alert for each live order line whose instalment total exceeds its amount, and return the open alerts.

    An alert is deleted if a negative instalment brings the total back within the line amount.
    """
    tables = open_tables(spark, source)
    lines = get_order_lines(
        tables,
        get_live_orders(tables).select("order_id"),
        col("amount").alias("line_amount"),
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/overscheduled_lines"
    alerts_table = KeyedTable(spark, folder, ALERT_SCHEMA, key=["order_line_id"])

    def compute_alert_changes(updated_totals: DataFrame, staging: Staging) -> DataFrame:
        open_alerts = alerts_table.read().select(
            "order_line_id", lit(True).alias("was_open")
        )
        return (
            staging.keep(updated_totals)
            .join(lines, "order_line_id")
            .join(open_alerts, "order_line_id", "left")
            .withColumn("excess", col("scheduled") - col("line_amount"))
            .withColumn(DELETED_COLUMN, col("excess") <= 0)
            .filter(~col(DELETED_COLUMN) | col("was_open"))
        )

    totals = (
        tables.stream("instalments")
        .groupBy("order_line_id")
        .agg(total("amount").alias("scheduled"))
    )
    run_available_now(
        spark, build_upsert_writer(totals, alerts_table, compute_alert_changes)
    )
    return alerts_table.read()
