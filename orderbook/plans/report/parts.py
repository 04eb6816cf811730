"""Components of the order report, each usable as a standalone dimension or filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderbook.config import DEFAULT_YEAR
from orderbook.operators import custom_fields, dimensions, scope
from orderbook.operators.documents import get_orders
from orderbook.operators.field_combinations import wide_fields
from orderbook.operators.field_votes import resolve_fields_by_mode
from orderbook.sources.tables import Source, open_tables


def custom_fields_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse free-text custom fields into dates, amounts and ids, flagging malformed values."""
    tables = open_tables(spark, source)
    return custom_fields.parse_custom_fields(tables.custom_fields, tables.codes)


def custom_fields_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the four custom fields into typed columns, with one row per combination of an order's field rows."""
    return wide_fields(open_tables(spark, source))


def custom_fields_settled(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order with the most frequent value of each of the four custom fields, as typed columns."""
    return resolve_fields_by_mode(open_tables(spark, source))


def product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product with its theme, family and parent family, one row per family link."""
    return dimensions.join_product_families(open_tables(spark, source))


def first_action(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's first training action (lowest id) with its delivery mode and site."""
    tables = open_tables(spark, source)
    action_details = dimensions.with_action(
        tables, dimensions.get_first_actions(tables)
    )
    return action_details.select("order_id", "action_id", *dimensions.ACTION_COLUMNS)


def enrolment_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrolment links of each order."""
    tables = open_tables(spark, source)
    return dimensions.with_enrolment_count(
        tables, get_orders(tables).select("order_id")
    )


def resolve_party(spark: SparkSession, source: Source) -> DataFrame:
    """Return each party (company or person) with its category, registration number and name."""
    return dimensions.resolve_parties(open_tables(spark, source))


def order_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's customer, payer and third-party funding flag."""
    tables = open_tables(spark, source)
    return dimensions.with_parties(tables, get_orders(tables)).select(
        "order_id", *dimensions.PARTY_COLUMNS
    )


def order_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's header with its centre, status and author decoded."""
    tables = open_tables(spark, source)
    headers = dimensions.with_header_labels(tables, get_orders(tables))
    return headers.select(
        "order_id", "structure_code", *dimensions.HEADER_COLUMNS, "total_amount"
    )


def scope_structures(
    spark: SparkSession,
    source: Source,
    *,
    structure: int | None = None,
    user: int | None = None
) -> DataFrame:
    """Filter orders to the given centre or, if none is given, to the centres the user can access."""
    tables = open_tables(spark, source)
    return scope.filter_by_scope(tables, get_orders(tables), structure, user).select(
        "order_id", "structure_id"
    )


def active_orders(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the live, enabled orders whose training period overlaps the given year."""
    orders = scope.get_active_orders(open_tables(spark, source), year)
    return orders.select(
        "order_id", "structure_id", col("ref").alias("order_ref"), "total_amount"
    )
