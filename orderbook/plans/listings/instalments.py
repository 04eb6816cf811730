"""Listings of instalments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first_value, lit, to_date, when

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.dates import month_start
from orderbook.functions.money import ALLOCATED_TYPE, total
from orderbook.operators.joins import lookup
from orderbook.operators.schedule import (
    get_instalment_join_key,
    count_instalments_per_line,
    is_unbilled,
    build_lineage,
    filter_by_year,
    join_live_orders,
    with_fiscal_year,
    with_link_target,
)
from orderbook.sources.tables import Source, open_tables

CENTRE_SCHEDULE_SQL = """
    SELECT instalment_id, order_id, due_ts, amount
    FROM {schedule}
    WHERE fiscal_year = :year AND (:structure IS NULL OR structure_id = :structure)
"""


def year_instalments(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return all instalments in a fiscal year, even if their order is missing or not live."""
    return filter_by_year(open_tables(spark, source).instalments, year).drop(
        "fiscal_year"
    )


def centre_schedule(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    structure: int | None = None
) -> DataFrame:
    """Return a fiscal year's instalments on live orders, optionally filtered to one centre."""
    tables = open_tables(spark, source)
    schedule = join_live_orders(
        tables, filter_by_year(tables.instalments, year), "structure_id"
    )
    return spark.sql(
        CENTRE_SCHEDULE_SQL, {"year": year, "structure": structure}, schedule=schedule
    )


def fiscal_year_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate instalments by due year and fiscal year, showing the amounts that start dates shift to earlier years."""
    return (
        with_fiscal_year(open_tables(spark, source).instalments)
        .groupBy(F.year("due_ts").alias("due_year"), "fiscal_year")
        .agg(count("*").alias("n_instalments"), total("amount").alias("amount"))
    )


def reportable_years(spark: SparkSession, source: Source) -> DataFrame:
    """Count instalments per non-null fiscal year, with the year cast to a string as in the report."""
    years = (
        with_fiscal_year(open_tables(spark, source).instalments)
        .groupBy("fiscal_year")
        .count()
        .dropna()
    )
    return years.select(
        col("fiscal_year").cast("string").alias("report_year"),
        col("count").alias("n_instalments"),
    )


def billed_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and billed instalments per order line."""
    counts = count("*").alias("n_instalments"), count("invoice_line_id").alias(
        "n_billed"
    )
    return open_tables(spark, source).instalments.groupBy("order_line_id").agg(*counts)


def unbilled_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Return unbilled instalments with the ledger's invoice line and amount columns."""
    return (
        open_tables(spark, source)
        .instalments.filter(is_unbilled())
        .select(
            "instalment_id",
            lit(None).cast("long").alias("invoice_line_id"),
            col("amount").cast(ALLOCATED_TYPE).alias("scheduled"),
            lit(0).cast(ALLOCATED_TYPE).alias("invoiced"),
            lit(0).cast(ALLOCATED_TYPE).alias("paid"),
        )
    )


def undated_billed_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed instalments that have no due date and therefore no fiscal year."""
    undated = open_tables(spark, source).instalments.filter(
        col("due_ts").isNull() & ~is_unbilled()
    )
    return undated.select("instalment_id", "order_line_id", "invoice_line_id", "amount")


def orphan_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Return instalments whose ``order_line_id`` is null or has no matching line."""
    tables = open_tables(spark, source)
    lines = tables.billing_lines.select(col("line_id").alias("order_line_id"))
    orphans = lookup(
        tables.instalments,
        lines,
        "order_line_id",
        "left_anti",
        spread_by="instalment_id",
    )
    return orphans.select("instalment_id", "order_line_id", "amount")


def double_entered_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Return groups of duplicate instalments that differ only by id. The ledger does not deduplicate them."""
    instalments = open_tables(spark, source).instalments
    return (
        instalments.groupBy(*instalments.drop("instalment_id").columns)
        .agg(count("*").alias("n_entries"))
        .filter(col("n_entries") > 1)
        .select(
            "order_line_id", to_date("due_ts").alias("due_date"), "amount", "n_entries"
        )
    )


def billing_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each instalment as in arrears if due after its period starts, otherwise as in advance or undated."""
    terms = when(col("start_ts") < col("due_ts"), "in arrears").otherwise(
        "in advance or undated"
    )
    return open_tables(spark, source).instalments.select(
        "instalment_id", terms.alias("terms")
    )


def instalment_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each instalment with the line and header that its invoice link references, if they exist."""
    tables = open_tables(spark, source)
    joined = with_link_target(tables, tables.instalments)
    return joined.select(
        "instalment_id", "line_id", col("invoice_id").alias("doc_id"), "doc_type"
    )


def pooled_instalments(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the year's billed instalments that share an invoice line, with that line's instalment count."""
    tables = open_tables(spark, source)
    lines = count_instalments_per_line(tables, year).withColumnRenamed(
        "invoice_id", "line_invoice_id"
    )
    return (
        get_instalment_join_key(tables, "invoice_line_id")
        .lookup(
            build_lineage(tables, year), lines.filter(col("n_instalments") > 1), "inner"
        )
        .filter(col("invoice_id") == col("line_invoice_id"))
        .select(
            "instalment_id",
            "order_id",
            "invoice_id",
            "invoice_line_id",
            "n_instalments",
        )
    )


def schedule_months(spark: SparkSession, source: Source) -> DataFrame:
    """Sum amounts by order line and due month, and add each line's first month.

    ``first_month`` is null if any of the line's instalments has no due date. Aggregating first
    limits the window to one row per month, regardless of the number of instalments.
    """
    window = (
        Window.partitionBy("order_line_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        open_tables(spark, source)
        .instalments.groupBy(
            "order_line_id", month_start(col("due_ts")).alias("month_start")
        )
        .agg(total("amount").alias("amount"))
        .withColumn("first_month", first_value("month_start").over(window))
    )
