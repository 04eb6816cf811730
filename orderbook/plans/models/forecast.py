"""Monthly billing forecast for a budget year, based on the previous two years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, greatest, inline, lit

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.dates import month_starts, year_start
from orderbook.functions.money import total
from orderbook.operators.schedule import join_live_orders
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Source, open_tables

# Months are offsets from January of the budget year, so the previous year is -12 to -1.
LAST_YEAR = range(-12, 0)
LAST_HALF_YEAR = range(-6, 0)
PRIOR_YEAR_SAME_HALF = range(-18, -12)

# Growth slows as a network matures, so the growth factor is damped and clamped.
GROWTH_DAMPING_FACTOR = 0.7
GROWTH_LIMITS = (0.5, 1.5)
# A single centre's monthly amounts are noisy, so network-wide seasonality gets most of the weight.
LOCAL_SEASONALITY_WEIGHT = 0.2


def schedule_forecast(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each centre's forecast and actual scheduled amount for every month of a year.

    The forecast distributes the centre's prior-year total by seasonal weights and applies the
    network's recent growth rate. Instalments due in or after the budget year do not affect it.
    """
    tables = open_tables(spark, source)
    due_instalments = tables.instalments.filter(
        col("due_ts") < year_start(year, later=1)
    )
    month_offset = (F.year("due_ts") - year) * 12 + F.month("due_ts") - 1
    monthly_totals = materialise(
        join_live_orders(tables, due_instalments, "structure_id")
        .filter(col("structure_id").isNotNull())
        .groupBy("structure_id", month_offset.alias("month"))
        .agg(total("amount").alias("amount"))
    )
    growth, network_seasonality = _estimate_growth_and_seasonality(monthly_totals)

    def forecast_month(month: int) -> Column:
        local = _sum_over_months(LAST_YEAR[month : month + 1]).cast("double")
        pooled = _sum_over_months(LAST_YEAR).cast("double") * network_seasonality[month]
        return greatest(
            growth
            * (
                LOCAL_SEASONALITY_WEIGHT * local
                + (1 - LOCAL_SEASONALITY_WEIGHT) * pooled
            ),
            lit(0.0),
        )

    calendar = arrays_zip(
        month_starts(year).alias("month_start"),
        array(
            *(_sum_over_months(range(month, month + 1)) for month in range(12))
        ).alias("actual"),
        array(*map(forecast_month, range(12))).alias("forecast"),
    )
    return (
        monthly_totals.groupBy("structure_id")
        .agg(F.min("month").alias("first_month"), calendar.alias("calendar"))
        .filter(col("first_month") < 0)
        .select("structure_id", inline("calendar"))
    )


def _sum_over_months(months: range) -> Column:
    return total("amount", where=col("month").between(months[0], months[-1]))


def _estimate_growth_and_seasonality(
    monthly_totals: DataFrame,
) -> tuple[float, list[float]]:
    """Return the growth factor and each calendar month's share of the network's prior-year total."""
    recent_totals = monthly_totals.filter(
        col("month").between(PRIOR_YEAR_SAME_HALF[0], LAST_YEAR[-1])
    )
    amounts = dict(
        recent_totals.groupBy("month").agg(F.sum("amount").cast("double")).collect()
    )
    last_year, last_half, prior_same_half = (
        sum(amounts.get(month, 0.0) for month in months)
        for months in (LAST_YEAR, LAST_HALF_YEAR, PRIOR_YEAR_SAME_HALF)
    )
    growth = (
        (last_half / prior_same_half) ** GROWTH_DAMPING_FACTOR
        if min(last_half, prior_same_half) > 0
        else 1.0
    )
    seasonality = [
        amounts.get(month, 0.0) / last_year if last_year > 0 else 1 / 12
        for month in LAST_YEAR
    ]
    return min(max(growth, GROWTH_LIMITS[0]), GROWTH_LIMITS[1]), seasonality
