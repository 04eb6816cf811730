"""Yearly amounts aggregated by product family, funding, site, product, user and centre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    row_number,
)

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import amount_sums, zero_if_null, ratio
from orderbook.operators import dimensions
from orderbook.operators.codes import code_list
from orderbook.operators.documents import get_live_orders
from orderbook.operators.graph import find_ancestors
from orderbook.operators.joins import catalogue
from orderbook.operators.ledger import (
    build_all_years_ledger,
    sum_by_order,
    with_year_amounts,
    build_year_ledger,
)
from orderbook.operators.scope import get_active_orders
from orderbook.plans.report.yearly import order_summary
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Source, open_tables


def family_amounts_rollup(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Roll up the year's amounts by centre, product family and subfamily.

    ``detail_level`` ranges from 0 (grand total) to 3 and distinguishes subtotal rows from rows with null ids.
    """
    levels = ("structure_id", "family_id", "subfamily_id")
    detail_level = (len(levels) - bit_count(grouping_id())).alias("detail_level")
    subtotals = (
        order_summary(spark, source, year=year)
        .rollup(*levels)
        .agg(count("*").alias("n_orders"), *amount_sums(), detail_level)
    )
    return subtotals.select("detail_level", *subtotals.columns[:-1])


def family_subtree_amounts(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum the year's amounts for each product family, including all of its descendants.

    Orders are pre-aggregated by product, so the hierarchy join only fans out catalogue rows.
    """
    tables = open_tables(spark, source)
    families = code_list(tables, "family").select(
        col("entry_id").alias("node"), col("parent_id").alias("parent")
    )
    subtrees = find_ancestors(families).withColumnRenamed("ancestor", "family_id")
    links = tables.product_families.select("product_id", col("family_id").alias("node"))
    subtree_products = (
        links.join(subtrees, "node").select("family_id", "product_id").distinct()
    )

    product_totals = (
        sum_by_order(build_year_ledger(tables, year))
        .join(get_live_orders(tables), "order_id")
        .groupBy("product_id")
        .agg(count("*").alias("n_orders"), *amount_sums())
    )
    return (
        subtrees.join(
            families.select(col("node").alias("family_id")), "family_id", "left_semi"
        )
        .groupBy("family_id")
        .agg(count("*").alias("n_families"))
        .join(subtree_products.join(product_totals, "product_id"), "family_id", "left")
        .groupBy("family_id", "n_families")
        .agg(zero_if_null(F.sum("n_orders")).alias("n_orders"), *amount_sums())
    )


def funding_mix(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate active orders by customer and payer category, with each group's share of the invoiced total."""
    tables = open_tables(spark, source)
    orders = dimensions.with_parties(
        tables, with_year_amounts(tables, get_active_orders(tables, year), year)
    )
    totals = materialise(
        orders.groupBy("customer_category", "payer_category", "third_party_payer").agg(
            count("*").alias("n_orders"),
            count_distinct("payer_id").alias("n_payers"),
            *amount_sums()
        )
    )
    return totals.withColumn(
        "invoiced_share", ratio(col("invoiced"), totals.agg(F.sum("invoiced")).scalar())
    )


def site_activity(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate active orders, enrolments and invoicing by the first training action's site and delivery mode."""
    tables = open_tables(spark, source)
    orders = dimensions.with_enrolment_count(
        tables, with_year_amounts(tables, get_active_orders(tables, year), year)
    )
    return (
        dimensions.with_action(
            tables,
            orders.join(dimensions.get_first_actions(tables), "order_id", "left"),
        )
        .groupBy("site_code", "action_mode")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("action_id").alias("n_actions"),
            F.sum("enrolment_count").alias("enrolments"),
            F.sum("invoiced").alias("invoiced"),
        )
        .withColumn("invoiced_per_enrolment", ratio(col("invoiced"), col("enrolments")))
    )


def top_products(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR, top: int = 10
) -> DataFrame:
    """Return each centre's top products by invoiced amount, using the product on the invoice line."""
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("structure_id").orderBy(
        desc("invoiced"), "product_id"
    )
    product_codes = tables.products.select(
        "product_id", col("code").alias("product_code")
    )
    return (
        build_year_ledger(tables, year)
        .filter(col("product_id").isNotNull())
        .groupBy("structure_id", "product_id")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            zero_if_null(F.sum("invoiced")).alias("invoiced"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top)
        .join(catalogue(product_codes), "product_id", "left")
        .select(
            "structure_id",
            "product_id",
            "product_code",
            "product_rank",
            "n_orders",
            "invoiced",
        )
    )


def user_scope_totals(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum the year's active orders and amounts over the centres each user can access (their default view).

    Orders are pre-aggregated by centre before the join to grants, which avoids duplicating them per user.
    """
    tables = open_tables(spark, source)
    structure_totals = (
        with_year_amounts(tables, get_active_orders(tables, year), year)
        .groupBy("structure_id")
        .agg(count("*").alias("n_orders"), *amount_sums())
    )
    grants = tables.user_structures.filter(col("user_id").isNotNull()).distinct()
    return (
        grants.join(structure_totals, "structure_id", "left")
        .groupBy("user_id")
        .agg(
            count("structure_id").alias("n_structures"),
            zero_if_null(F.sum("n_orders")).alias("n_orders"),
            *amount_sums()
        )
    )


def structure_year_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Sum amounts by centre and fiscal year, with the collection rate and year-over-year change in invoicing."""
    prior_year_window = (
        Window.partitionBy("structure_id").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return (
        build_all_years_ledger(open_tables(spark, source))
        .groupBy("structure_id", "fiscal_year")
        .agg(count_distinct("order_id").alias("n_orders"), *amount_sums())
        .withColumn("collection_rate", ratio(col("paid"), col("invoiced")))
        .withColumn(
            "invoiced_change",
            col("invoiced") - F.max("invoiced").over(prior_year_window),
        )
    )
