"""Incremental updates to the yearly ledger from a stream of instalments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderbook.config import DEFAULT_YEAR
from orderbook.operators.ledger import (
    LEDGER_COLUMNS,
    LEDGER_TYPES,
    ALLOCATION_KEY,
    allocate,
    aggregate_order_shares,
)
from orderbook.operators.schedule import is_unbilled, filter_by_year
from orderbook.sources.schemas import ID, INT, build_schema
from orderbook.sources.scratch import Staging, resolve_output_folder
from orderbook.sources.tables import Source, open_tables
from orderbook.sources.versioned import KeyedTable, build_id_filter
from orderbook.streaming.runner import run_available_now, build_upsert_writer

# Each row also stores the order's instalment count and amount for the line, so its allocation can be recomputed.
STORED_SCHEMA = build_schema(
    **LEDGER_TYPES,
    fiscal_year=INT,
    structure_id=ID,
    n_own=ID,
    own_amount=DecimalType(38, 2),
)


def stream_order_ledger(
    spark: SparkSession, source: Source, *, output_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Upsert the ledger rows affected by new instalments, and return the stored ledger.

    A new instalment on an invoice line changes the allocation of every order on that line, so only
    those rows are recomputed. Earlier instalments are included through the aggregates stored with
    each row. Documents and lines are assumed to be static.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/streamed_ledger/{year}"
    table = KeyedTable(spark, folder, STORED_SCHEMA, ["invoice_line_id", "order_id"])

    def recompute_allocations(instalments: DataFrame, staging: Staging) -> DataFrame:
        # Detect hot keys from the micro-batch rather than the full instalment history.
        batch_tables = tables.replace(
            instalments=staging.keep(filter_by_year(instalments, year))
        )
        shares = aggregate_order_shares(batch_tables, batch_tables.instalments)
        if table.latest_version() >= 0:
            shares = _merge_stored_shares(staging.keep(shares), table)
        return allocate(batch_tables, shares)

    run_available_now(
        spark,
        build_upsert_writer(tables.stream("instalments"), table, recompute_allocations),
    )
    return table.read().select(*LEDGER_COLUMNS)


def _merge_stored_shares(new_shares: DataFrame, table: KeyedTable) -> DataFrame:
    """Sum the new and stored order shares, reading only the affected invoice lines and unbilled rows."""
    line_filter = build_id_filter(
        new_shares.select("invoice_line_id"), spread_by="order_id"
    )
    order_filter = build_id_filter(
        new_shares.filter(is_unbilled()).select("order_id"), spread_by="version"
    )
    stored_billed = table.read(only=line_filter).select(*new_shares.columns)
    stored_unbilled = table.read(
        only=lambda df: order_filter(df.filter(is_unbilled()))
    ).select(*new_shares.columns)
    return (
        new_shares.unionByName(stored_billed)
        .unionByName(stored_unbilled)
        .groupBy(*ALLOCATION_KEY)
        .agg(F.sum("n_own").alias("n_own"), F.sum("own_amount").alias("own_amount"))
    )
