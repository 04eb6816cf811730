"""Wrappers for running jobs that require a centre, user, date or output directory on the sample extracts.

The jobs have no defaults for these parameters. The wrappers supply the largest sample centre, a sample
user and the extraction date, and write to a temporary directory that is deleted when the application
exits. The SQL queries assume the same values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderbook.config import DEFAULT_YEAR
from orderbook.plans.analytics import receivables
from orderbook.plans.intake import loading, quarantine, splitting
from orderbook.plans.ledger import amounts, closing, storage
from orderbook.plans.listings import documents, instalments, invoices, parties
from orderbook.plans.report import delivery, parts, yearly
from orderbook.plans.upkeep import archiving, billing
from orderbook.sources.scratch import create_scratch_folder
from orderbook.sources.tables import Source
from orderbook.streaming import enrolments, field_checks, ledger, matching, schedules

SAMPLE_STRUCTURE = 28567
SAMPLE_USER = 501
SAMPLE_FIRST_YEAR = 2021
SAMPLE_DATE = date(2025, 6, 30)


def order_report_structure(spark: SparkSession, source: Source) -> DataFrame:
    return yearly.order_report_structure(spark, source, structure=SAMPLE_STRUCTURE)


def order_report_user(spark: SparkSession, source: Source) -> DataFrame:
    return yearly.order_report_user(spark, source, user=SAMPLE_USER)


def order_report_collated(spark: SparkSession, source: Source) -> DataFrame:
    return yearly.order_report_collated(spark, source, user=SAMPLE_USER)


def order_report_years(spark: SparkSession, source: Source) -> DataFrame:
    return yearly.order_report_years(
        spark, source, first_year=SAMPLE_FIRST_YEAR, user=SAMPLE_USER
    )


def scope_structures(spark: SparkSession, source: Source) -> DataFrame:
    return parts.scope_structures(spark, source, user=SAMPLE_USER)


def order_year_ledger_structure(spark: SparkSession, source: Source) -> DataFrame:
    return amounts.order_year_ledger_structure(
        spark, source, structure=SAMPLE_STRUCTURE
    )


def centre_schedule(spark: SparkSession, source: Source) -> DataFrame:
    return instalments.centre_schedule(spark, source, structure=SAMPLE_STRUCTURE)


def credit_notes(spark: SparkSession, source: Source) -> DataFrame:
    return documents.credit_notes(spark, source, structure=SAMPLE_STRUCTURE)


def visible_invoices(spark: SparkSession, source: Source) -> DataFrame:
    return invoices.visible_invoices(spark, source, user=SAMPLE_USER)


def user_centres(spark: SparkSession, source: Source) -> DataFrame:
    return parties.user_centres(spark, source, user=SAMPLE_USER)


def receivables_ageing(spark: SparkSession, source: Source) -> DataFrame:
    return receivables.receivables_ageing(spark, source, as_of=SAMPLE_DATE)


def unbilled_backlog(spark: SparkSession, source: Source) -> DataFrame:
    return receivables.unbilled_backlog(spark, source, as_of=SAMPLE_DATE)


def order_report_every_structure(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.order_report_every_structure(
        spark, source, output_dir=_create_output_dir(spark)
    )


def report_changes(spark: SparkSession, source: Source) -> DataFrame:
    output_dir = _create_output_dir(spark)
    delivery.order_report_every_structure(spark, source, output_dir=output_dir)
    return delivery.report_changes(spark, source, output_dir=output_dir)


def order_report_export(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.order_report_export(
        spark, source, output_dir=_create_output_dir(spark), user=SAMPLE_USER
    )


def stored_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.stored_order_summary(
        spark, source, output_dir=_create_output_dir(spark)
    )


def ledger_backfill(spark: SparkSession, source: Source) -> DataFrame:
    return storage.ledger_backfill(spark, source, output_dir=_create_output_dir(spark))


def merge_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return storage.merge_ledger(spark, source, output_dir=_create_output_dir(spark))


def year_end_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    return closing.year_end_cutoff(
        spark, source, output_dir=_create_output_dir(spark), year=DEFAULT_YEAR
    )


def source_load(spark: SparkSession, source: Source) -> DataFrame:
    return loading.source_load(
        spark, source, output_dir=_create_output_dir(spark), database="billing_trial"
    )


def custom_field_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    return quarantine.custom_field_quarantine(
        spark, source, output_dir=_create_output_dir(spark)
    )


def centre_extracts(spark: SparkSession, source: Source) -> DataFrame:
    return splitting.centre_extracts(
        spark, source, output_dir=_create_output_dir(spark)
    )


def billing_run(spark: SparkSession, source: Source) -> DataFrame:
    return billing.billing_run(
        spark, source, output_dir=_create_output_dir(spark), as_of=SAMPLE_DATE
    )


def history_archive(spark: SparkSession, source: Source) -> DataFrame:
    return archiving.history_archive(
        spark,
        source,
        output_dir=_create_output_dir(spark),
        first_open_year=DEFAULT_YEAR,
    )


def stream_enrolment_counts(spark: SparkSession, source: Source) -> DataFrame:
    return enrolments.stream_enrolment_counts(
        spark, source, output_dir=_create_output_dir(spark)
    )


def stream_custom_field_checks(spark: SparkSession, source: Source) -> DataFrame:
    return field_checks.stream_custom_field_checks(
        spark, source, output_dir=_create_output_dir(spark)
    )


def stream_order_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return ledger.stream_order_ledger(
        spark, source, output_dir=_create_output_dir(spark)
    )


def stream_invoice_matching(spark: SparkSession, source: Source) -> DataFrame:
    return matching.stream_invoice_matching(
        spark, source, output_dir=_create_output_dir(spark)
    )


def stream_monthly_schedule(spark: SparkSession, source: Source) -> DataFrame:
    return schedules.stream_monthly_schedule(
        spark, source, output_dir=_create_output_dir(spark)
    )


def stream_overscheduled_lines(spark: SparkSession, source: Source) -> DataFrame:
    return schedules.stream_overscheduled_lines(
        spark, source, output_dir=_create_output_dir(spark)
    )


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "output")
