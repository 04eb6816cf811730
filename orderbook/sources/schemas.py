"""Schemas of the twelve billing system extracts.

Primary keys are assumed to be unique and non-null. All other columns are nullable, and referential
integrity is not guaranteed. Amounts include tax, and timestamps have no time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class ExtractSpec:
    """The schema and keys of one table.

    ``key`` is the primary key, or empty if duplicate rows are allowed. ``links`` are the join keys to
    tables that grow with business volume, where a hot key would cause join skew.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    links: tuple[str, ...] = ()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EXTRACTS = {
    # Headers of orders, invoices, credit notes and other documents.
    "billing_docs": ExtractSpec(
        build_schema(
            doc_id=ID,
            doc_type=ID,
            status_id=ID,
            structure_id=ID,
            paid_amount=MONEY,
            total_amount=MONEY,
            disabled=INT,
            product_id=ID,
            author_id=ID,
            customer_id=ID,
            payer_id=ID,
            ref=TEXT,
            version=INT,
            subject=TEXT,
            internal_ref=TEXT,
            external_ref=TEXT,
        ),
        key=("doc_id",),
        links=("author_id", "customer_id", "payer_id"),
    ),
    # Lines of all documents; source_line_id references the line being credited, corrected or amended.
    "billing_lines": ExtractSpec(
        build_schema(
            line_id=ID, doc_id=ID, amount=MONEY, source_line_id=ID, product_id=ID
        ),
        key=("line_id",),
        links=("doc_id", "source_line_id"),
    ),
    # Billing schedules: a many-to-many mapping between order lines and invoice lines.
    "instalments": ExtractSpec(
        build_schema(
            instalment_id=ID,
            order_line_id=ID,
            invoice_line_id=ID,
            amount=MONEY,
            start_ts=TIMESTAMP,
            due_ts=TIMESTAMP,
        ),
        key=("instalment_id",),
        links=("order_line_id", "invoice_line_id"),
    ),
    # Manually entered values attached to documents.
    "custom_fields": ExtractSpec(
        build_schema(entity_id=ID, field_id=ID, value=TEXT), links=("entity_id",)
    ),
    "action_links": ExtractSpec(
        build_schema(doc_id=ID, action_id=ID), links=("action_id", "doc_id")
    ),
    "enrolment_links": ExtractSpec(
        build_schema(doc_id=ID, enrolment_id=ID), links=("doc_id",)
    ),
    # Customers, funders and staff. Each is a company, a person or both.
    "parties": ExtractSpec(
        build_schema(
            party_id=ID,
            company_name=TEXT,
            registration_no=TEXT,
            category_id=ID,
            person_name=TEXT,
        ),
        key=("party_id",),
    ),
    # Course sessions; their status_id is the delivery mode.
    "training_actions": ExtractSpec(
        build_schema(action_id=ID, ref=TEXT, label=TEXT, status_id=ID, site_id=ID),
        key=("action_id",),
    ),
    "products": ExtractSpec(
        build_schema(product_id=ID, code=TEXT, theme_id=ID), key=("product_id",)
    ),
    "product_families": ExtractSpec(
        build_schema(product_id=ID, family_id=ID, is_main=INT)
    ),
    # Lookup table for constants, product families, sites and structures; kind is the discriminator.
    "code_lists": ExtractSpec(
        build_schema(
            entry_id=ID, kind=TEXT, code=TEXT, label=TEXT, text1=TEXT, parent_id=ID
        ),
        key=("entry_id", "kind"),
    ),
    # The structures (training centres) that each user can access.
    "user_structures": ExtractSpec(build_schema(user_id=ID, structure_id=ID)),
}
