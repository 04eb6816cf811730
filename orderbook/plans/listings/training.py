"""Listings of training actions and enrolments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from orderbook.operators.documents import get_orders
from orderbook.sources.tables import Source, open_tables

ACTION_USAGE_SQL = """
    SELECT action_id, count(*) AS n_links, count(DISTINCT doc_id) AS n_orders
    FROM {action_links}
    GROUP BY action_id
"""


def action_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the links and distinct orders that reference each action."""
    return spark.sql(
        ACTION_USAGE_SQL, action_links=open_tables(spark, source).action_links
    )


def action_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each action's reference and label into a title, which is null if either is null."""
    title = concat("ref", lit(" - "), "label")
    return open_tables(spark, source).training_actions.select(
        "action_id", title.alias("title")
    )


def actions_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Count the action links of each order. The order report shows only the first action."""
    tables = open_tables(spark, source)
    links = tables.action_links.filter(col("doc_id") == col("order_id").outer())
    return get_orders(tables).select(
        "order_id", links.select(count("*")).scalar().alias("n_links")
    )


def distinct_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated enrolment links."""
    return open_tables(spark, source).enrolment_links.distinct()
