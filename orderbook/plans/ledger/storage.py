"""Persist the ledger as a table, by full backfill or incremental merge."""

from pyspark.sql import DataFrame, SparkSession

from orderbook.config import DEFAULT_YEAR
from orderbook.operators.ledger import (
    LEDGER_COLUMNS,
    LEDGER_KEY,
    LEDGER_TYPES,
    build_all_years_ledger,
    build_year_ledger,
)
from orderbook.sources.schemas import build_schema
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import read_parquet, write_parquet
from orderbook.sources.tables import Source, open_tables
from orderbook.sources.versioned import KeyedTable


def ledger_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str,
    only_year: int | None = None,
) -> DataFrame:
    """Store the ledger of every fiscal year under ``ledger/fiscal_year=<year>``, and return the table.

    With ``only_year``, that year's folder alone is rebuilt. A run replaces what it covers, so
    after a failure it is enough to run it again.
    """
    tables = open_tables(spark, source)
    table_path = f"{resolve_output_folder(spark, output_dir)}/ledger"
    ledger = (
        build_all_years_ledger(tables)
        if only_year is None
        else build_year_ledger(tables, only_year)
    )
    output_df = ledger.select("fiscal_year", *LEDGER_COLUMNS)
    if only_year is None:
        # Rebalance to split large years across tasks and avoid many small files for small years.
        write_parquet(
            output_df.hint("rebalance", "fiscal_year"), table_path, "fiscal_year"
        )
    else:
        write_parquet(
            output_df.drop("fiscal_year"), f"{table_path}/fiscal_year={only_year}"
        )
    return read_parquet(table_path, like=output_df)


def merge_ledger(
    spark: SparkSession, source: Source, *, output_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Merge a year's ledger into its stored table and return each row labelled insert, update, delete or keep.

    Only changes are written. An interrupted merge leaves the table unchanged.
    """
    ledger = build_year_ledger(open_tables(spark, source), year).select(*LEDGER_COLUMNS)
    return merged_ledger_table(
        spark, resolve_output_folder(spark, output_dir), year
    ).merge(ledger)


def merged_ledger_table(
    spark: SparkSession, output_dir: str, year: int = DEFAULT_YEAR
) -> KeyedTable:
    """Return the target table of ``merge_ledger``."""
    return KeyedTable(
        spark,
        f"{output_dir}/merged_ledger/{year}",
        build_schema(**LEDGER_TYPES),
        LEDGER_KEY,
    )
