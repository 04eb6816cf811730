"""Fiscal year-end closing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, to_date, when

from orderbook.functions.dates import day_count, year_start
from orderbook.functions.money import TOTAL_TYPE, zero_if_null
from orderbook.operators.custom_fields import get_order_periods
from orderbook.operators.documents import get_enabled_orders
from orderbook.operators.proration import prorate_instalments
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import read_parquet, write_parquet
from orderbook.sources.tables import Source, open_tables


def year_end_cutoff(
    spark: SparkSession, source: Source, *, output_dir: str, year: int
) -> DataFrame:
    """Store each live, enabled order's accrued or deferred income under ``closing/fiscal_year=<year>``, and return it.

    An order has ``earned`` its total in proportion to the training days that have passed by the end
    of the year. What was ``invoiced`` by then is allocated by amount. Income is ``accrued`` where
    more was earned, and ``deferred`` where more was invoiced. Without a proper period, only what was
    invoiced is known. Closing a year again replaces that year alone.
    """
    tables = open_tables(spark, source)
    billed = prorate_instalments(tables).filter(col("fiscal_year") <= year)
    billed = billed.groupBy("order_id").agg(F.sum("invoiced").alias("billed"))

    n_days = day_count(to_date("start_ts"), to_date("end_ts"))
    elapsed_days = least(
        greatest(datediff(year_start(year, later=1), "start_ts"), lit(0)), n_days
    )
    earned = when(
        n_days > 0, zero_if_null("total_amount") * elapsed_days / n_days
    ).cast(TOTAL_TYPE)
    invoiced = zero_if_null("billed").cast(TOTAL_TYPE)
    closing_balances = (
        get_enabled_orders(tables)
        .join(get_order_periods(tables), "order_id", "left")
        .join(billed, "order_id", "left")
        .select(
            "order_id",
            "structure_id",
            earned.alias("earned"),
            invoiced.alias("invoiced"),
        )
        .withColumn("accrued", col("earned") - least("earned", "invoiced"))
        .withColumn("deferred", greatest("earned", "invoiced") - col("earned"))
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/closing/fiscal_year={year}"
    write_parquet(closing_balances, folder)
    return read_parquet(folder, like=closing_balances)
