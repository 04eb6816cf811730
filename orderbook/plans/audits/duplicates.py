"""Detect potential duplicate orders and companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    replace,
    to_date,
    when,
)

from orderbook.functions.text import name_key
from orderbook.operators.custom_fields import get_order_periods
from orderbook.operators.documents import get_live_orders
from orderbook.operators.graph import connected_components
from orderbook.operators.intervals import find_overlaps
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging
from orderbook.sources.tables import Source, open_tables


def overlapping_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find live orders for the same customer and product whose periods overlap by at least one day."""
    tables = open_tables(spark, source)
    group_cols = ["customer_id", "product_id"]
    start_date = to_date("start_ts")
    end_date = to_date("end_ts")
    intervals = (
        get_live_orders(tables)
        .dropna(subset=group_cols)
        .join(get_order_periods(tables).filter(start_date <= end_date), "order_id")
        .select(
            col("order_id").alias("id"),
            *group_cols,
            start_date.alias("first_day"),
            end_date.alias("last_day")
        )
    )
    return find_overlaps(intervals, group_cols).withColumnsRenamed(
        {"id": "order_id", "other_id": "other_order_id"}
    )


def duplicate_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Group parties that are transitively linked by matching registration numbers or names.

    Name matching ignores case, accents, whitespace and punctuation. Each party is linked only to the
    lowest party id with the same match key, which avoids generating all pairs for very common names.
    """
    with Staging(spark) as staging:
        match_keys = staging.keep(_build_match_keys(open_tables(spark, source).parties))
        shared_keys = (
            match_keys.groupBy("key")
            .agg(F.min("a").alias("b"), count("*").alias("n"))
            .filter(col("n") > 1)
        )
        members = connected_components(
            lookup(match_keys, shared_keys, "key", "inner", spread_by="a")
        )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    duplicates = lookup(members, groups, "component", "inner", spread_by="node")
    return duplicates.select(col("node").alias("party_id"), "group_id", "group_size")


def _build_match_keys(parties: DataFrame) -> DataFrame:
    """Return a row per party id (``a``) and match ``key``: a valid registration number or normalised company name."""
    registration_no = col("number")
    name = col("name")
    is_valid_number = registration_no.rlike(r"\A\d{14}\z") & (
        registration_no != "0" * 14
    )
    match_keys = array(
        when(is_valid_number, concat(lit("#"), registration_no)), when(name != "", name)
    )
    return (
        parties.withColumn("number", replace("registration_no", lit(" ")))
        .withColumn("name", name_key(col("company_name")))
        .select(col("party_id").alias("a"), explode(match_keys).alias("key"))
        .dropna()
    )
