"""Billing schedules, contract consumption and revenue accruals over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    last_day,
    least,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
    when,
)

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.dates import day_count, in_year, month_starts
from orderbook.functions.money import TOTAL_TYPE, zero_if_null, total
from orderbook.operators.custom_fields import get_contract_amounts, get_domain_entries
from orderbook.operators.documents import get_live_orders
from orderbook.operators.schedule import aggregate_monthly_totals, join_live_orders
from orderbook.operators.scope import get_active_orders
from orderbook.sources.tables import Source, open_tables


def monthly_schedule(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate instalments due per centre for all twelve months, with a year-to-date total."""
    tables = open_tables(spark, source)
    instalments = join_live_orders(
        tables, tables.instalments.filter(in_year(col("due_ts"), year)), "structure_id"
    )
    metrics = ("n_instalments", "scheduled", "unbilled")
    metrics_by_month = map_from_entries(
        collect_list(struct("month_start", struct(*metrics)))
    )
    ytd_window = Window.partitionBy("structure_id").orderBy("month_start")
    return (
        aggregate_monthly_totals(instalments)
        .groupBy("structure_id")
        .agg(metrics_by_month.alias("twelve_months"))
        .withColumn("month_start", explode(month_starts(year)))
        .withColumn("month", try_element_at("twelve_months", "month_start"))
        .select(
            "structure_id",
            "month_start",
            *(zero_if_null(f"month.{name}").alias(name) for name in metrics),
        )
        .withColumn("scheduled_to_date", F.sum("scheduled").over(ytd_window))
    )


def domain_quarter_schedule(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum quarterly amounts due by centre and activity domain, using each order's minimum domain value."""
    tables = open_tables(spark, source)
    instalments = join_live_orders(
        tables, tables.instalments.filter(in_year(col("due_ts"), year)), "structure_id"
    )
    quarterly_totals = instalments.groupBy(
        "order_id", "structure_id", F.quarter("due_ts").alias("quarter")
    ).agg(F.sum("amount").alias("amount"))
    domains = (
        get_domain_entries(tables)
        .groupBy("order_id")
        .agg(F.min("activity_domain").alias("activity_domain"))
    )
    quarter_aggs = (
        total("amount", where=col("quarter") == quarter).alias(f"q{quarter}")
        for quarter in (1, 2, 3, 4)
    )
    return (
        quarterly_totals.join(domains, "order_id", "left")
        .groupBy("structure_id", "activity_domain")
        .agg(*quarter_aggs, total("amount").alias("scheduled"))
    )


def contract_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each live order's scheduled total with its contract amount and find the date it is first exceeded.

    Instalments are pre-aggregated by day, so window partitions have at most one row per day, even for framework orders.
    """
    tables = open_tables(spark, source)
    instalments = join_live_orders(
        tables, tables.instalments.filter(col("due_ts").isNotNull())
    )
    daily_totals = instalments.groupBy("order_id", to_date("due_ts").alias("day")).agg(
        zero_if_null(F.sum("amount")).alias("amount")
    )
    exceeds_contract = col("due_so_far") > col("contract_amount")
    return (
        get_contract_amounts(tables)
        .join(get_live_orders(tables), "order_id", "left_semi")
        .join(daily_totals, "order_id", "left")
        .withColumn(
            "due_so_far",
            F.sum("amount").over(Window.partitionBy("order_id").orderBy("day")),
        )
        .groupBy("order_id", "contract_amount")
        .agg(
            total("amount").alias("scheduled"),
            (col("contract_amount") - total("amount"))
            .cast(TOTAL_TYPE)
            .alias("remaining"),
            F.min(when(exceeds_contract, col("day"))).alias("exceeded_on"),
        )
    )


def revenue_accrual(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute monthly accrued revenue per centre by prorating order totals over their training days."""
    start_date = to_date("start_ts")
    end_date = to_date("end_ts")
    month_start = col("month_start")
    overlap_days = day_count(
        greatest(start_date, month_start), least(end_date, last_day(month_start))
    )
    prorated_amount = F.round(
        zero_if_null("total_amount") * overlap_days / day_count(start_date, end_date), 2
    )
    return (
        get_active_orders(open_tables(spark, source), year)
        .withColumn("month_start", explode(month_starts(year)))
        .filter(overlap_days > 0)
        .groupBy("structure_id", "month_start")
        .agg(count("*").alias("n_orders"), total(prorated_amount).alias("accrued"))
    )
