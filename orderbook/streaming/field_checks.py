"""Streaming validation of custom field entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from orderbook.operators.custom_fields import split_malformed
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import read_parquet
from orderbook.sources.tables import Source, open_tables
from orderbook.streaming.runner import build_append_writer, run_available_now


def stream_custom_field_checks(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Append new entries to ``field_checks/typed`` or ``field_checks/quarantine``, and return counts per field.

    Each table has its own streaming query and checkpoint, so they progress independently.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/field_checks"
    valid, malformed = split_malformed(tables.stream("custom_fields"), tables.codes)
    run_available_now(
        spark,
        build_append_writer(valid, folder, "typed"),
        build_append_writer(malformed, folder, "quarantine"),
    )

    typed = read_parquet(f"{folder}/typed", like=valid)
    quarantined = read_parquet(f"{folder}/quarantine", like=malformed)
    return (
        typed.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("field_id")
        .agg(
            count_if(col("value").isNotNull() & col("reason").isNull()).alias(
                "n_valid"
            ),
            count_if(col("value").isNull()).alias("n_null"),
            count("reason").alias("n_malformed"),
        )
    )
