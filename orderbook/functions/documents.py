"""Column expressions that classify document headers by type and status."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from orderbook.config import Codes


def is_live(codes: Codes) -> Column:
    """Check whether ``status_id`` is non-null and neither superseded nor abandoned. Never null."""
    status = col("status_id")
    return status.isNotNull() & ~status.isin(
        codes.superseded_status, codes.abandoned_status
    )


def is_enabled() -> Column:
    """Check whether ``disabled`` is exactly 0. Never null."""
    return col("disabled").eqNullSafe(0)


def is_billing_document(codes: Codes) -> Column:
    """Check whether ``doc_type`` can bill an instalment: invoice, credit note or null. Never returns null."""
    doc_type = col("doc_type")
    return doc_type.isNull() | doc_type.isin(codes.invoice_type, codes.credit_note_type)


def is_third_party_funded() -> Column:
    """Check whether the payer differs from the customer. False if either id is null."""
    return coalesce(col("payer_id") != col("customer_id"), lit(False))


def third_party_flag(codes: Codes) -> Column:
    """Map ``is_third_party_funded`` to the report's yes/no label."""
    return when(is_third_party_funded(), codes.third_party_yes).otherwise(
        codes.third_party_no
    )
