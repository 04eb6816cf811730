"""Archival of finished records from the working tables. ``operators.retention`` defines what counts as finished."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderbook.functions.money import zero_if_null
from orderbook.operators.retention import HISTORY_TABLES, flag_finished_rows
from orderbook.sources.files import list_entry_names, escape_glob, move_folder
from orderbook.sources.scratch import resolve_output_folder, scratch_scope
from orderbook.sources.sinks import replacing, require_no_input_overlap, write_parquet
from orderbook.sources.tables import Source, Tables, extract_path, open_tables

STORES = ARCHIVE, WORKING = "archive", "working"


def history_archive(
    spark: SparkSession, source: Source, *, output_dir: str, first_open_year: int
) -> DataFrame:
    """Split the six history tables into archive and working stores and return control totals for the output.

    Each order stays in the same store as its invoices, credits and amendments, and the working tables
    produce identical ledgers and reports from ``first_open_year`` onwards. Every row is written unchanged
    to exactly one store. ``history/store=archive`` and ``history/store=working`` are each a folder of
    extracts. They are published together on completion, replacing any previous pair. When archiving the
    working tables again in a later year, use a different ``output_dir`` to preserve this archive.
    """
    tables = open_tables(spark, source)
    path = _folder(spark, output_dir)
    require_no_input_overlap(path, (tables[name] for name in HISTORY_TABLES))
    with replacing(spark, path, hide_first=True) as folder, scratch_scope(spark):
        for name, df in flag_finished_rows(tables, first_open_year).items():
            _write_to_both_stores(df, folder, name)

    def compute_table_totals(store: str, name: str) -> DataFrame:
        df = open_store(spark, output_dir, store)[name]
        id_sum = zero_if_null(F.sum(df[0].cast("decimal(28,0)"))).alias("id_sum")
        labels = lit(store).alias("store"), lit(name).alias("table_name")
        return df.select(*labels, count("*").alias("n_rows"), id_sum)

    return reduce(
        DataFrame.union,
        (compute_table_totals(*pair) for pair in product(STORES, HISTORY_TABLES)),
    )


def open_store(
    spark: SparkSession, output_dir: str, store: str, source: Source | None = None
) -> Tables:
    """Open a store as a source. Ledgers need only the store; reports read parties and the catalogue from ``source``."""
    if store not in STORES:
        raise ValueError(f"the stores are {' and '.join(STORES)}, not {store}")
    store_tables = Tables.from_folder(
        spark, escape_glob(f"{_folder(spark, output_dir)}/store={store}")
    )
    if source is None:
        return store_tables
    return open_tables(spark, source).replace(
        **{name: store_tables[name] for name in HISTORY_TABLES}
    )


def _write_to_both_stores(rows: DataFrame, folder: str, name: str) -> None:
    """Write a table partitioned by store in a single pass, then move each partition to its extract path."""
    spark = rows.sparkSession
    store_col = when(col("finished"), ARCHIVE).otherwise(WORKING)
    output_df = rows.withColumns({"store": store_col, "table": lit(name)}).drop(
        "finished"
    )
    output_df.write.mode("append").partitionBy("store", "table").parquet(folder)
    for store_folder in (f"{folder}/store={store}" for store in STORES):
        if list_entry_names(spark, f"{store_folder}/table={name}"):
            move_folder(
                spark, f"{store_folder}/table={name}", extract_path(store_folder, name)
            )
        else:
            write_parquet(
                rows.drop("finished").limit(0), extract_path(store_folder, name)
            )


def _folder(spark: SparkSession, output_dir: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/history"
