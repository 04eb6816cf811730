"""Parse an order's manually entered custom fields: activity domain, training period and contract amount.

An order may have any number of duplicate or conflicting rows per field. Unparseable text becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderbook.config import Codes
from orderbook.functions.parsing import parse_amount, parse_id, parse_timestamp
from orderbook.operators.codes import decode
from orderbook.sources.tables import Tables


def parse_custom_fields(fields: DataFrame, codes: Codes) -> DataFrame:
    """Parse the four report fields into typed columns and flag ``malformed`` rows. Supports batch and streaming."""
    field_id = col("field_id")
    value = col("value")
    parsed = fields.filter(field_id.isin(*codes.report_fields)).select(
        "entity_id",
        "field_id",
        "value",
        when(
            field_id.isin(*codes.date_fields),
            parse_timestamp(value, codes.date_spellings),
        ).alias("ts_value"),
        when(field_id == codes.contract_field, parse_amount(value)).alias(
            "amount_value"
        ),
        when(field_id == codes.domain_field, parse_id(value)).alias("id_value"),
    )
    is_unparsed = (
        col("ts_value").isNull()
        & col("amount_value").isNull()
        & col("id_value").isNull()
    )
    return parsed.withColumn("malformed", value.isNotNull() & is_unparsed)


def split_malformed(fields: DataFrame, codes: Codes) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_custom_fields`` into valid rows and rejected rows with a ``reason``."""
    parsed = parse_custom_fields(fields, codes)
    field_id = col("field_id")
    reason = (
        when(field_id.isin(*codes.date_fields), "not a date")
        .when(field_id == codes.contract_field, "not an amount")
        .otherwise("not an id")
    )
    rejected = parsed.filter("malformed").select(
        "entity_id", "field_id", "value", reason.alias("reason")
    )
    return parsed.filter(~col("malformed")).drop("malformed"), rejected


def get_field_values(tables: Tables, *field_ids: int) -> DataFrame:
    """Return ``order_id``, ``field_id`` and ``value`` for the given fields, whether or not the order exists."""
    condition = col("field_id").isin(*field_ids) & col("entity_id").isNotNull()
    return tables.custom_fields.filter(condition).withColumnRenamed(
        "entity_id", "order_id"
    )


def parse_date_fields(tables: Tables) -> DataFrame:
    """Return all start and end field rows, with the parsed timestamp in ``moment``."""
    parsed_ts = parse_timestamp(col("value"), tables.codes.date_spellings)
    return get_field_values(tables, *tables.codes.date_fields).withColumn(
        "moment", parsed_ts
    )


def get_order_periods(tables: Tables) -> DataFrame:
    """Return the earliest ``start_ts`` and latest ``end_ts`` per ``order_id``."""
    start, end = (
        when(col("field_id") == field_id, col("moment"))
        for field_id in tables.codes.date_fields
    )
    return (
        parse_date_fields(tables)
        .groupBy("order_id")
        .agg(F.min(start).alias("start_ts"), F.max(end).alias("end_ts"))
    )


def period_overlaps_year(year: int | None) -> Column:
    """Check whether ``year`` is between the years of ``start_ts`` and ``end_ts``, inclusive."""
    return lit(year).between(F.year("start_ts"), F.year("end_ts"))


def get_contract_amounts(tables: Tables) -> DataFrame:
    """Return the maximum ``contract_amount`` for each ``order_id`` that has one."""
    amounts = get_field_values(tables, tables.codes.contract_field)
    max_amounts = amounts.groupBy("order_id").agg(
        F.max(parse_amount(col("value"))).alias("contract_amount")
    )
    return max_amounts.filter(col("contract_amount").isNotNull())


def get_domain_entries(tables: Tables) -> DataFrame:
    """Return all domain field rows, with the parsed ``domain_id`` and decoded ``activity_domain``."""
    entries = get_field_values(tables, tables.codes.domain_field).withColumn(
        "domain_id", parse_id(col("value"))
    )
    return decode(tables, entries, "constant", "domain_id", activity_domain="text1")
