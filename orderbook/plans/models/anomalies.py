"""Billing anomaly detection by comparing each order with its peer group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asinh,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
)

from orderbook.functions.money import amount_sums, zero_if_null, ratio, total
from orderbook.operators.custom_fields import get_contract_amounts
from orderbook.operators.dimensions import with_enrolment_count
from orderbook.operators.documents import get_live_orders
from orderbook.operators.joins import lookup
from orderbook.operators.proration import prorate_instalments
from orderbook.operators.running import with_running_totals
from orderbook.operators.schedule import join_live_orders
from orderbook.sources.scratch import Staging
from orderbook.sources.statistics import hot_keys
from orderbook.sources.tables import Source, Tables, open_tables

# Minimum spread for each measure. Most orders are scheduled and paid to the cent,
# so without a floor any small difference would get an infinite z-score.
MEASURES = {
    "price": 0.25,
    "schedule": 0.1,
    "credits": 0.2,
    "payments": 0.25,
    "contract": 0.25,
}
# Expected values for an order billed and paid as planned. Used as the prior when there is no peer data.
BASELINE_VALUES = {"schedule": 1.0, "credits": 1.0, "payments": 0.0, "contract": 1.0}
# Number of other orders with a non-null measure at which a group's statistic and its prior have equal weight.
HALF_WEIGHT_PEERS = 10
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def billing_anomalies(
    spark: SparkSession, source: Source, *, min_score: float = 3.5
) -> DataFrame:
    """Return live orders that are outliers among their peers, ranked by descending score, with the main reason.

    Five measures are compared: the price per enrolment, the scheduled share of the total,
    the share of the billed schedule remaining after credits, the overpaid or underpaid share,
    and the ratio of the total to the contract amount. Each deviation is a robust z-score around the
    peer median, and ``score`` is the largest absolute deviation. Peers have the same product and a
    similar enrolment count. The fewer peers have a measure, the more its statistics shrink towards
    those of all orders in the size band, which in turn shrink towards the baseline values.
    """
    with Staging(spark) as staging:
        measures_df = staging.keep(_compute_measures(open_tables(spark, source)))
        joined_df = measures_df
        for name, group_cols in {
            "close": ["product_id", "size_band"],
            "wide": ["size_band"],
        }.items():
            # Materialise the approximate statistics so that retried tasks see the same values.
            peer_stats = staging.keep(
                _compute_peer_stats(measures_df, group_cols, name)
            )
            joined_df = lookup(
                joined_df,
                peer_stats,
                group_cols,
                spread_by="order_id",
                hot=hot_keys(measures_df, group_cols),
            )
        deviations = staging.keep(_compute_deviations(joined_df))

        scores = (
            struct(F.abs(f"{name}_deviation").alias("score"), lit(name).alias("reason"))
            for name in MEASURES
        )
        anomalies = deviations.select("*", inline(array(greatest(*scores)))).filter(
            col("score") >= min_score
        )
        return with_running_totals(
            anomalies,
            {"anomaly_rank": lit(1)},
            order_by=[desc("score"), asc("order_id")],
        )


def _compute_measures(tables: Tables) -> DataFrame:
    """Return one row per live order with its size band and five measures (null where not applicable)."""
    schedules = (
        join_live_orders(tables, tables.instalments)
        .groupBy("order_id")
        .agg(total("amount").alias("planned"))
    )
    billed = prorate_instalments(tables).groupBy("order_id").agg(*amount_sums())
    n_enrolments = greatest("enrolment_count", lit(1))
    order_total = col("total_amount")
    return (
        with_enrolment_count(tables, get_live_orders(tables))
        .join(schedules, "order_id", "left")
        .join(billed, "order_id", "left")
        .join(get_contract_amounts(tables), "order_id", "left")
        .select(
            "order_id",
            "structure_id",
            "product_id",
            "total_amount",
            ceil(log(4.0, n_enrolments)).alias("size_band"),
            asinh(order_total / n_enrolments).alias("price"),
            ratio(zero_if_null("planned"), order_total).alias("schedule"),
            ratio(col("invoiced"), col("scheduled")).alias("credits"),
            ratio(col("paid") - col("invoiced"), col("scheduled")).alias("payments"),
            ratio(order_total, col("contract_amount")).alias("contract"),
        )
    )


def _compute_peer_stats(df: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    """Aggregate each peer group into a struct ``name`` with its size and each measure's count, median and spread."""

    def build_stats(measure: str) -> Column:
        q1, median, q3 = (
            percentile_approx(measure, [0.25, 0.5, 0.75])[index] for index in range(3)
        )
        spread = greatest((q3 - q1) / NORMAL_IQR, lit(MEASURES[measure]))
        return struct(
            count(measure).alias("count"),
            median.alias("median"),
            spread.alias("spread"),
        ).alias(measure)

    return df.groupBy(*group_cols).agg(
        struct(count("*").alias("n_peers"), *map(build_stats, MEASURES)).alias(name)
    )


def _compute_deviations(df: DataFrame) -> DataFrame:
    def shrink_statistic(measure: str, statistic: str, prior: Column) -> Column:
        estimate = prior
        for peer_stats in (col("wide")[measure], col("close")[measure]):
            n_others = peer_stats["count"] - 1
            estimate += zero_if_null(
                (peer_stats[statistic] - estimate)
                * n_others
                / (n_others + HALF_WEIGHT_PEERS)
            )
        return estimate

    def compute_z_score(measure: str) -> Column:
        baseline = (
            lit(BASELINE_VALUES[measure])
            if measure in BASELINE_VALUES
            else col(f"wide.{measure}.median")
        )
        residual = col(measure) - shrink_statistic(measure, "median", baseline)
        return (
            residual / shrink_statistic(measure, "spread", lit(MEASURES[measure]))
        ).alias(f"{measure}_deviation")

    n_peers = coalesce("close.n_peers", "wide.n_peers").alias("n_peers")
    return df.select(
        "order_id",
        "structure_id",
        "product_id",
        "total_amount",
        n_peers,
        *map(compute_z_score, MEASURES),
    )
