"""Quarantine custom-field values that cannot be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderbook.operators.custom_fields import split_malformed
from orderbook.operators.documents import get_enabled_orders
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import read_parquet, write_parquet
from orderbook.sources.tables import Source, open_tables


def custom_field_quarantine(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Split the report's custom fields into typed and quarantine tables, and return the malformed values.

    The tables are written to ``checked_fields/typed`` and ``checked_fields/quarantine``.
    ``on_live_order`` flags values on live, enabled orders, which can fail a report in strict mode.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/checked_fields"
    valid_df, malformed_df = split_malformed(tables.custom_fields, tables.codes)
    write_parquet(valid_df, f"{folder}/typed")
    write_parquet(malformed_df, f"{folder}/quarantine")

    key_cols = ["entity_id", "field_id", "value"]
    value_counts = (
        read_parquet(f"{folder}/quarantine", like=malformed_df)
        .groupBy(*key_cols)
        .agg(count("*").alias("n_rows"))
    )
    live_orders = get_enabled_orders(tables).select(
        col("order_id").alias("entity_id"), lit(True).alias("is_live")
    )
    flagged = lookup(value_counts, live_orders, "entity_id", spread_by="value")
    return flagged.select(
        *key_cols, "n_rows", col("is_live").isNotNull().alias("on_live_order")
    )
