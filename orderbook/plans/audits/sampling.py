"""Invoice sampling for audits."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, call_function, col, lit

from orderbook.operators.documents import get_invoices
from orderbook.operators.running import with_running_totals
from orderbook.sources.tables import Source, open_tables


def invoice_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    interval: Decimal = Decimal("50000.00"),
    first_point: Decimal | None = None,
) -> DataFrame:
    """Return a deterministic monetary-unit sample of each centre's invoices.

    Positive invoice totals are accumulated in id order. Sampling points start at ``first_point``
    (half an interval by default) and repeat every ``interval``. An invoice is selected if its range
    of the running total contains a sampling point, and ``hits`` is the number of points it contains.
    """
    first_point = interval / 2 if first_point is None else first_point
    if not 0 < first_point <= interval:
        raise ValueError("the first point must lie within the first interval")

    def count_points_up_to(amount: Column) -> Column:
        return call_function("div", amount + lit(interval - first_point), lit(interval))

    population = get_invoices(open_tables(spark, source)).filter(
        col("total_amount") > 0
    )
    running_totals = with_running_totals(
        population.select("invoice_id", "structure_id", "total_amount"),
        {"reach": col("total_amount")},
        group_by=["structure_id"],
        order_by=[asc("invoice_id")],
    )
    hits = count_points_up_to(col("reach")) - count_points_up_to(
        col("reach") - col("total_amount")
    )
    return running_totals.withColumn("hits", hits).filter(col("hits") > 0).drop("reach")
