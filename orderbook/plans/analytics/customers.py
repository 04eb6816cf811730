"""Customer retention and payer concentration metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, first, lit

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import ratio, total
from orderbook.operators.documents import get_live_orders
from orderbook.operators.ledger import sum_by_order, build_year_ledger
from orderbook.operators.running import with_running_totals
from orderbook.operators.schedule import join_live_orders
from orderbook.sources.tables import Source, open_tables


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly retention and scheduled amounts for customer cohorts defined by first due year."""
    tables = open_tables(spark, source)
    instalments = join_live_orders(
        tables, tables.instalments.filter(col("due_ts").isNotNull()), "customer_id"
    )
    # Both windows have at most one row per calendar year in each partition.
    cohort_year = F.min("due_year").over(Window.partitionBy("customer_id"))
    cohort_size = first("n_customers").over(
        Window.partitionBy("cohort_year").orderBy("due_year")
    )
    return (
        instalments.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", F.year("due_ts").alias("due_year"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_year", cohort_year)
        .groupBy("cohort_year", "due_year")
        .agg(count("*").alias("n_customers"), total("amount").alias("scheduled"))
        .withColumn("retention", ratio(col("n_customers"), cohort_size))
    )


def payer_concentration(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank all payers with a positive invoiced total for the year, with individual and cumulative shares."""
    tables = open_tables(spark, source)
    payers = (
        sum_by_order(build_year_ledger(tables, year))
        .join(get_live_orders(tables).filter(col("payer_id").isNotNull()), "order_id")
        .groupBy("payer_id")
        .agg(F.sum("invoiced").alias("invoiced"))
        .filter(col("invoiced") > 0)
    )
    running_exprs = {"payer_rank": lit(1), "invoiced_so_far": col("invoiced")}
    ranked = with_running_totals(
        payers, running_exprs, order_by=[desc("invoiced"), asc("payer_id")]
    )
    grand_total = ranked.agg(F.sum("invoiced")).scalar()
    return ranked.select(
        "payer_id",
        "invoiced",
        "payer_rank",
        ratio(col("invoiced"), grand_total).alias("share"),
        ratio(col("invoiced_so_far"), grand_total).alias("cumulative_share"),
    )
