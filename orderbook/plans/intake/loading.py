"""Validate the billing system's extracts and load them into catalog tables."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderbook.functions.money import zero_if_null
from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import write_table
from orderbook.sources.tables import Source, Tables, open_tables
from orderbook.sources.validation import (
    check_file_columns,
    check_keys,
    check_schema,
    read_stored_schema,
)

MAX_PARALLEL_TABLES = 6


def source_load(
    spark: SparkSession, source: Source, *, output_dir: str, database: str = "billing"
) -> DataFrame:
    """Load all extracts into ``database`` and return control counts computed from the written tables.

    All files and keys are validated before any table is written; a failed check raises
    ``ExtractValidationError``. Duplicate rows and orphaned references are preserved because they
    affect the report. Each run overwrites the tables, so a failed run can safely be retried.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/extracts"

    def validate_extract(name: str) -> None:
        if tables.folder is None:
            check_schema(name, tables[name].schema)
        else:
            check_schema(name, read_stored_schema(spark, tables.folder, name))
            check_file_columns(spark, tables.folder, name)

    def write_extract(name: str) -> None:
        write_table(
            tables[name].select(*EXTRACTS[name].schema.names),
            f"{folder}/{name}",
            f"{database}.{name}",
        )

    _for_each_table(spark, validate_extract)
    check_keys(tables)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": folder},
    )
    _for_each_table(spark, write_extract)

    loaded_tables = Tables.from_catalog(spark, database)
    return reduce(
        DataFrame.unionByName,
        (_compute_control_counts(name, loaded_tables[name]) for name in EXTRACTS),
    )


def _for_each_table(spark: SparkSession, action: Callable[[str], None]) -> None:
    """Run ``action`` on the tables concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_TABLES) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in EXTRACTS
        ]:
            future.result()


def _compute_control_counts(name: str, df: DataFrame) -> DataFrame:
    """Count rows, null ids and duplicates. For a validated key, a duplicate key implies a duplicate row."""
    key_counts = df.groupBy(*(EXTRACTS[name].key or df.columns)).count()
    return key_counts.agg(
        lit(name).alias("table_name"),
        zero_if_null(F.sum("count")).alias("n_rows"),
        zero_if_null(F.sum(when(col(df.columns[0]).isNull(), col("count")))).alias(
            "n_null_ids"
        ),
        zero_if_null(F.sum(col("count") - 1)).alias("n_repeats"),
    )
