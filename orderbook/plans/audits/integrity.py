"""Integrity checks on the extracts: mismatched totals, broken foreign keys and conflicting field values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
)

from orderbook.functions.money import TOTAL_TYPE, zero_if_null
from orderbook.operators.codes import code_list
from orderbook.operators.custom_fields import parse_custom_fields
from orderbook.operators.documents import (
    get_enabled_orders,
    get_live_orders,
    get_order_lines,
)
from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.tables import Source, Tables, open_tables

# Maps each referenced table or code-list type to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "billing_docs": (
        "billing_lines.doc_id",
        "custom_fields.entity_id",
        "action_links.doc_id",
        "enrolment_links.doc_id",
    ),
    "billing_lines": (
        "billing_lines.source_line_id",
        "instalments.order_line_id",
        "instalments.invoice_line_id",
    ),
    "parties": (
        "billing_docs.customer_id",
        "billing_docs.payer_id",
        "billing_docs.author_id",
    ),
    "products": ("billing_docs.product_id",),
    "training_actions": ("action_links.action_id",),
    "constant": (
        "billing_docs.status_id",
        "parties.category_id",
        "products.theme_id",
        "training_actions.status_id",
    ),
    "structure": ("billing_docs.structure_id",),
    "site": ("training_actions.site_id",),
    "family": ("product_families.family_id",),
}

FOREIGN_KEY_COUNTS_SQL = """struct(
    '{link}' AS reference_name,
    coalesce(sum({uses}), 0) AS n_rows,
    coalesce(sum({uses}) FILTER (WHERE id IS NULL), 0) AS n_null,
    coalesce(sum({uses}) FILTER (WHERE id IS NOT NULL AND NOT found), 0) AS n_dangling,
    count_if(id IS NOT NULL AND NOT found AND {uses} > 0) AS n_missing_ids
)"""


def amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find headers that differ from their line totals and live order lines that differ from their instalment totals."""
    tables = open_tables(spark, source)
    lines = get_order_lines(
        tables, get_live_orders(tables).select("order_id"), "amount"
    )
    documents = _find_total_mismatches(
        "document",
        tables.billing_docs,
        "total_amount",
        tables.billing_lines,
        on="doc_id",
    )
    schedules = _find_total_mismatches(
        "order_line", lines, "amount", tables.instalments, on="order_line_id"
    )
    return documents.unionByName(schedules)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling values in each foreign key column used by the report.

    Target ids and their references are unioned and aggregated, which avoids a join and skew from hot keys.
    """
    tables = open_tables(spark, source)
    return reduce(
        DataFrame.unionByName,
        (
            _count_references(tables, target, fks)
            for target, fks in FOREIGN_KEYS.items()
        ),
    )


def custom_field_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find custom fields with multiple raw values on live, enabled orders, which can fan out a report row.

    ``n_values`` counts the distinct parsed values. When it is 1, the parseable raw values differ
    only in formatting.
    """
    tables = open_tables(spark, source)
    parsed_value = coalesce(
        *(col(name).cast("string") for name in ("ts_value", "amount_value", "id_value"))
    )
    fields = parse_custom_fields(
        tables.custom_fields.distinct(), tables.codes
    ).withColumnRenamed("entity_id", "order_id")
    return (
        fields.groupBy("order_id", "field_id")
        .agg(
            count("*").alias("n_texts"), count_distinct(parsed_value).alias("n_values")
        )
        .filter(col("n_texts") > 1)
        .join(get_enabled_orders(tables), "order_id", "left_semi")
    )


def _find_total_mismatches(
    check_name: str, records: DataFrame, total_col: str, details: DataFrame, *, on: str
) -> DataFrame:
    """Return records whose ``total_col`` is null or differs from the sum of ``amount`` over their detail rows."""
    detail_totals = details.groupBy(on).agg(
        count("*").alias("n_details"), F.sum("amount").alias("detail_sum")
    )
    return (
        records.withColumnRenamed(total_col, "stated")
        .join(detail_totals, on, "left")
        .select(
            lit(check_name).alias("check_name"),
            col(on).alias("record_id"),
            "stated",
            zero_if_null("n_details").alias("n_details"),
            zero_if_null("detail_sum").cast(TOTAL_TYPE).alias("detail_sum"),
            (col("stated") - zero_if_null("detail_sum"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )
        .filter(~col("difference").eqNullSafe(0))
    )


def _count_references(
    tables: Tables, target: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Return one row of referential integrity counts per foreign key referencing ``target``."""
    target_df = tables[target] if target in EXTRACTS else code_list(tables, target)
    all_ids = target_df.select(target_df.columns[0], lit(None).cast("int")).toDF(
        "id", "link"
    )
    for i, fk in enumerate(foreign_keys):
        table, column = fk.split(".")
        all_ids = all_ids.union(tables[table].select(column, lit(i)))

    ref_counts = array(*(count_if(col("link") == i) for i in range(len(foreign_keys))))
    id_stats = all_ids.groupBy("id").agg(
        bool_or(col("link").isNull()).alias("found"), ref_counts.alias("uses")
    )
    count_exprs = (
        expr(FOREIGN_KEY_COUNTS_SQL.format(link=fk, uses=f"uses[{i}]"))
        for i, fk in enumerate(foreign_keys)
    )
    return id_stats.agg(array(*count_exprs).alias("per_link")).select(
        inline("per_link")
    )
