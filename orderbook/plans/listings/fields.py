"""Listings of raw and parsed custom-field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.parsing import parse_amount, normalize_decimal_separator
from orderbook.operators.custom_fields import (
    parse_date_fields,
    get_domain_entries,
    get_field_values,
    period_overlaps_year,
    get_order_periods,
)
from orderbook.sources.tables import Source, open_tables


def date_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw start and end date with its parsed timestamp."""
    return parse_date_fields(open_tables(spark, source))


def amount_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw contract amount with its parsed value."""
    tables = open_tables(spark, source)
    entries = get_field_values(tables, tables.codes.contract_field)
    return entries.select(
        "order_id", "value", parse_amount(col("value")).alias("contract_amount")
    )


def comma_amount_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw contract amounts that use a decimal comma, with the value normalized to a decimal point."""
    tables = open_tables(spark, source)
    entries = get_field_values(tables, tables.codes.contract_field).filter(
        col("value").contains(",")
    )
    return entries.select(
        "order_id",
        "value",
        normalize_decimal_separator(col("value")).alias("with_point"),
    )


def domain_entry_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw activity domain value with the domain that its id resolves to."""
    return get_domain_entries(open_tables(spark, source)).select(
        "order_id", "value", "activity_domain"
    )


def periods_in_year(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the training periods that overlap a year, across all documents."""
    return get_order_periods(open_tables(spark, source)).filter(
        period_overlaps_year(year)
    )


def period_year_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Count periods by start year and end year, to help detect placeholder dates and inverted periods."""
    year_cols = F.year("start_ts").alias("start_year"), F.year("end_ts").alias(
        "end_year"
    )
    return (
        get_order_periods(open_tables(spark, source))
        .groupBy(*year_cols)
        .agg(count("*").alias("n_periods"))
    )
