"""Matching of instalments to invoice lines when both inputs are streams.

A stream-stream join would keep every row of both streams in state indefinitely and send all
instalments of a hot line to one task. Instead, lines are stored in a Parquet table, instalments that
arrive before their line are buffered in another, and each micro-batch runs a regular salted
join. Both tables are sorted by line ID, so a micro-batch reads only the ID ranges it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderbook.operators.joins import lookup
from orderbook.operators.schedule import is_unbilled
from orderbook.sources.schemas import ID, TIMESTAMP, MONEY, build_schema
from orderbook.sources.scratch import Staging, resolve_output_folder
from orderbook.sources.tables import Source, Tables, open_tables
from orderbook.sources.versioned import (
    DELETED_COLUMN,
    AppendOnlyTable,
    KeyedTable,
    build_id_filter,
)
from orderbook.streaming.runner import run_available_now

LINE_TYPES = {"invoice_line_id": ID, "invoice_id": ID, "line_amount": MONEY}
INSTALMENT_TYPES = {
    "instalment_id": ID,
    "invoice_line_id": ID,
    "due_ts": TIMESTAMP,
    "instalment_amount": MONEY,
}
MATCH_COLUMNS = (
    "instalment_id",
    "invoice_line_id",
    "invoice_id",
    "due_ts",
    "instalment_amount",
    "line_amount",
)


def stream_invoice_matching(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Append each instalment exactly once, as soon as its invoice line is available, and return all matches."""
    folder = f"{resolve_output_folder(spark, output_dir)}/invoice_matching"
    lines_table = KeyedTable(
        spark, f"{folder}/lines", build_schema(**LINE_TYPES), ["invoice_line_id"]
    )
    pending_table = pending_instalments_table(spark, output_dir)
    matches_table = AppendOnlyTable(
        spark, f"{folder}/matches", build_schema(**INSTALMENT_TYPES | LINE_TYPES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read all state as of the previous batch so that a retry produces the same changes.
        def read_state(
            table: KeyedTable, new_df: DataFrame, spread_by: str
        ) -> DataFrame:
            line_filter = (
                build_id_filter(new_df.select("invoice_line_id"), spread_by=spread_by)
                if batch_id
                else None
            )
            return table.read(batch_id - 1, line_filter)

        with Staging(spark) as staging:
            staged_batch = staging.keep(batch_df)
            is_line = col("instalment_id").isNull()
            new_lines = staged_batch.filter(is_line).select(*LINE_TYPES)
            new_instalments = staged_batch.filter(~is_line).select(*INSTALMENT_TYPES)
            resolved_instalments = read_state(
                pending_table, new_lines, "instalment_id"
            ).withColumn(DELETED_COLUMN, lit(True))
            instalments = resolved_instalments.unionByName(
                new_instalments.withColumn(DELETED_COLUMN, lit(False))
            )
            lines = new_lines.unionByName(
                read_state(lines_table, new_instalments, "version")
            ).withColumn("found", lit(True))
            joined = staging.keep(
                lookup(instalments, lines, "invoice_line_id", spread_by="instalment_id")
            )

            lines_table.commit_once(new_lines, batch_id)
            pending_table.commit_once(
                joined.filter(col(DELETED_COLUMN) | col("found").isNull()), batch_id
            )
            matches_table.append(joined.filter("found"), batch_id)

    writer = _union_input_streams(open_tables(spark, source)).writeStream.foreachBatch(
        process_batch
    )
    run_available_now(
        spark, writer.option("checkpointLocation", f"{folder}/checkpoint")
    )
    return matches_table.read().select(*MATCH_COLUMNS)


def pending_instalments_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table where ``stream_invoice_matching`` buffers instalments until their invoice line arrives."""
    folder = f"{resolve_output_folder(spark, output_dir)}/invoice_matching/waiting"
    # Compact frequently so that matched instalments are soon dropped from the files being read.
    return KeyedTable(
        spark,
        folder,
        build_schema(**INSTALMENT_TYPES),
        ["invoice_line_id", "instalment_id"],
        fan_in=2,
    )


def _union_input_streams(tables: Tables) -> DataFrame:
    """Union the instalment and line streams. Line rows have a null ``instalment_id``."""
    instalments = (
        tables.stream("instalments")
        .filter(~is_unbilled())
        .withColumnRenamed("amount", "instalment_amount")
    )
    lines = (
        tables.stream("billing_lines")
        .select("line_id", "doc_id", "amount")
        .toDF(*LINE_TYPES)
    )
    return instalments.select(*INSTALMENT_TYPES).unionByName(
        lines, allowMissingColumns=True
    )
