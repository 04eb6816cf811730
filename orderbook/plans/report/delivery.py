"""File delivery of the order report, partitioned by year and centre.

Rows are range-partitioned on the report's sort order, so a large centre is written by many tasks and
reading its files by name preserves the row order. A run overwrites only its own year's partition,
which gets a ``_SUCCESS`` marker on completion. With ``strict``, malformed custom-field text
fails the run before the previous output is modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, nullif

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.money import amount_sums, zero_if_null
from orderbook.operators.report import every_structure_report, report_order, report_rows
from orderbook.operators.restatement import changed_orders
from orderbook.plans.report.yearly import order_summary
from orderbook.sources.files import list_entry_names
from orderbook.sources.scratch import resolve_output_folder
from orderbook.sources.sinks import read_csv, read_parquet, write_csv, write_parquet
from orderbook.sources.tables import Source, open_tables


def order_report_every_structure(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write each centre's report to ``reports/report_year=<year>/structure_id=<id>`` and return the written rows."""
    folder = _reports_folder(spark, output_dir, year)
    report = every_structure_report(open_tables(spark, source), year, strict=strict)
    sorted_report = report.drop("report_year").orderBy("structure_id", *report_order())
    write_parquet(sorted_report, folder, "structure_id")
    stored_report = read_parquet(folder, like=sorted_report)
    return stored_report.withColumn("report_year", lit(str(year))).select(
        *report.columns
    )


def report_changes(
    spark: SparkSession, source: Source, *, output_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the orders that differ between each centre's current report and the one delivered to ``output_dir``.

    Run this before redelivering to notify centres of restatements, or after a year is closed to find
    late-arriving entries. Writes nothing, and raises ``ValueError`` if the year has no complete delivery.
    """
    folder = _reports_folder(spark, output_dir, year)
    if "_SUCCESS" not in list_entry_names(spark, folder):
        raise ValueError(
            f"{folder} holds no complete delivery to compare with: run order_report_every_structure"
        )
    current_report = every_structure_report(open_tables(spark, source), year).drop(
        "report_year"
    )
    return changed_orders(read_parquet(folder, like=current_report), current_report)


def order_report_export(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str,
    year: int = DEFAULT_YEAR,
    structure: int | None = None,
    user: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the report as CSV to ``export/year=<year>/structure=<code>`` and return the files' control totals.

    The files contain all report columns. Null and empty codes go to the same partition.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/export/year={year}"
    report = report_rows(
        open_tables(spark, source), year, structure, user, strict=strict
    )
    export_df = report.withColumn("structure", nullif("structure_code", lit("")))
    write_csv(
        export_df.orderBy("structure", *report_order()).drop("order_id"),
        folder,
        "structure",
    )
    return compute_control_totals(read_csv(folder, like=report.drop("order_id")))


def stored_order_summary(
    spark: SparkSession, source: Source, *, output_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the dashboard order summary to ``summary/year=<year>/structure_id=<id>`` and return the written rows."""
    folder = f"{resolve_output_folder(spark, output_dir)}/summary/year={year}"
    summary = order_summary(spark, source, year=year)
    write_parquet(summary.orderBy("structure_id", "order_id"), folder, "structure_id")
    return read_parquet(folder, like=summary)


def compute_control_totals(report: DataFrame) -> DataFrame:
    """Compute control totals per year and structure code to detect missing rows, truncation or precision loss."""
    code = nullif("structure_code", lit("")).alias("structure_code")
    return report.groupBy("report_year", code).agg(
        count("*").alias("n_rows"),
        F.sum(zero_if_null(length("subject"))).alias("subject_chars"),
        count_if(col("external_ref").isNull()).alias("n_null_external"),
        count_if(col("external_ref") == "").alias("n_empty_external"),
        *amount_sums(),
    )


def _reports_folder(spark: SparkSession, output_dir: str, year: int) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/reports/report_year={year}"
