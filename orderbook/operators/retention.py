"""Identify finished records that can be archived from the working tables without affecting an open year.

Lines link documents to each other through amendments and credits, and instalments link orders to
invoices. Each connected component is a *group*, which is retained or archived as a whole.

The graph's vertices are *units*, which are far fewer than rows: a document with all its lines,
a line without a header, or an instalment that matches no line. Other instalments are only edges.
An instalment that is not due in a closed year adds no edge: it marks the units of both its lines as
*held*, which retains their groups without merging them. The graph carries only ids and flags. Full
rows are shuffled at most once, to be flagged, and most retained rows bypass that shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    when,
    year,
)

from orderbook.functions.documents import is_live
from orderbook.functions.money import zero_if_null
from orderbook.operators.custom_fields import parse_date_fields
from orderbook.operators.documents import get_header_join_key
from orderbook.operators.graph import connected_components
from orderbook.operators.joins import lookup, apply_bloom_filter, sparse_lookup
from orderbook.operators.schedule import get_instalment_join_key, is_unbilled
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Tables

# The kinds of id that identify a unit. Ids collide across tables and use all 64 bits, so unit ids need a wider type.
UNIT_KINDS = ("document", "line", "instalment")
# Child tables that are archived with their parent document, mapped to their foreign key.
DEPENDENT_TABLE_KEYS = {
    "custom_fields": "entity_id",
    "action_links": "doc_id",
    "enrolment_links": "doc_id",
}
HISTORY_TABLES = ("billing_docs", "billing_lines", "instalments", *DEPENDENT_TABLE_KEYS)


def flag_finished_rows(tables: Tables, first_open_year: int) -> dict[str, DataFrame]:
    """Return each of ``HISTORY_TABLES`` with a ``finished`` flag on every row, preserving duplicates.

    A group's dates are its instalments' due dates and its documents' start and end dates. It is
    finished if it has dates, all before ``first_open_year``, and nothing is pending: no instalment
    without a due date, no unbilled one on a live order, and no underpaid invoice. A child table row
    whose document is missing is never finished. The returned DataFrames read from staged tables.
    """
    lines = materialise(_assign_line_units(tables))
    instalments = materialise(_get_closed_instalments(tables, lines, first_open_year))
    components = connected_components(
        _build_unit_edges(tables, lines, instalments)
    ).toDF("unit", "group")
    units = _get_unit_states(tables, lines, instalments, first_open_year).join(
        components, "unit", "left"
    )
    is_finished = col("dated") & ~col("held")
    units = materialise(units.filter(col("group").isNotNull() | is_finished))

    connected_units = units.filter(col("group").isNotNull())
    isolated_units = units.filter(col("group").isNull())
    finished_groups = (
        _aggregate_flags(connected_units, "group", "dated", "held")
        .filter(is_finished)
        .select("group")
    )
    finished_units = lookup(
        connected_units.filter(~col("held")),
        finished_groups,
        "group",
        "left_semi",
        spread_by="unit",
    )
    finished_units = materialise(
        finished_units.unionByName(isolated_units).select("unit", "is_document")
    )

    def get_finished_ids(df: DataFrame, id_column: str) -> DataFrame:
        return materialise(
            sparse_lookup(
                df,
                finished_units.select("unit"),
                "unit",
                "left_semi",
                spread_by=id_column,
            ).select(id_column)
        )

    def flag_table(
        table_name: str, join_key: str, finished_ids: DataFrame
    ) -> DataFrame:
        df = tables[table_name]
        hot_keys = (
            tables.hot_keys(table_name, join_key)
            if table_name in DEPENDENT_TABLE_KEYS
            else None
        )
        flags = finished_ids.toDF(join_key).withColumn("finished", lit(True))
        flagged = sparse_lookup(df, flags, join_key, spread_by=df.columns, hot=hot_keys)
        return flagged.select(
            *df.columns, col("finished").isNotNull().alias("finished")
        )

    finished_doc_ids = finished_units.filter("is_document").select(
        (col("unit") / len(UNIT_KINDS)).cast("long")
    )
    eligible_instalments = instalments.filter(~col("held"))
    return {
        "billing_docs": flag_table("billing_docs", "doc_id", finished_doc_ids),
        "billing_lines": flag_table(
            "billing_lines", "line_id", get_finished_ids(lines, "line_id")
        ),
        "instalments": flag_table(
            "instalments",
            "instalment_id",
            get_finished_ids(eligible_instalments, "instalment_id"),
        ),
        **{
            name: flag_table(name, join_key, finished_doc_ids)
            for name, join_key in DEPENDENT_TABLE_KEYS.items()
        },
    }


def _encode_unit_id(kind: str, id_column: str) -> Column:
    return (
        col(id_column).cast("decimal(19,0)") * len(UNIT_KINDS) + UNIT_KINDS.index(kind)
    ).cast("decimal(20,0)")


def _assign_line_units(tables: Tables) -> DataFrame:
    is_live_order = col("doc_type").eqNullSafe(tables.codes.order_type) & is_live(
        tables.codes
    )
    headers = tables.billing_docs.select("doc_id", is_live_order.alias("on_live_order"))
    unit_id = when(
        col("on_live_order").isNull(), _encode_unit_id("line", "line_id")
    ).otherwise(_encode_unit_id("document", "doc_id"))
    lines = get_header_join_key(tables).lookup(tables.billing_lines, headers)
    return lines.select(
        "line_id", "source_line_id", unit_id.alias("unit"), "on_live_order"
    )


def _is_in_closed_year(timestamp_column: str, first_open_year: int) -> Column:
    return (year(timestamp_column) < first_open_year).eqNullSafe(True)


def _get_closed_instalments(
    tables: Tables, lines: DataFrame, first_open_year: int
) -> DataFrame:
    """Return the instalments due in closed years, with their unit ids and ``held`` flag.

    ``billing_unit`` is the invoice line's unit. ``unit`` is the order line's unit, falling back to
    ``billing_unit`` and then to the instalment's own.
    """
    closed_instalments = tables.instalments.filter(
        _is_in_closed_year("due_ts", first_open_year)
    )
    order_lines = lines.select(
        col("line_id").alias("order_line_id"), "unit", "on_live_order"
    )
    invoice_lines = lines.select("line_id", "unit").toDF(
        "invoice_line_id", "billing_unit"
    )
    order_lines = apply_bloom_filter(
        order_lines, "order_line_id", closed_instalments.select("order_line_id")
    )
    joined = get_instalment_join_key(tables, "order_line_id").lookup(
        closed_instalments, order_lines
    )
    joined = get_instalment_join_key(tables, "invoice_line_id").lookup(
        joined, invoice_lines
    )
    unit_id = coalesce(
        "unit", "billing_unit", _encode_unit_id("instalment", "instalment_id")
    )
    is_pending_billing = col("on_live_order").eqNullSafe(True) & is_unbilled()
    return joined.select(
        "instalment_id",
        unit_id.alias("unit"),
        "billing_unit",
        is_pending_billing.alias("held"),
    )


def _build_unit_edges(
    tables: Tables, lines: DataFrame, instalments: DataFrame
) -> DataFrame:
    derived_lines = lines.dropna(subset="source_line_id")
    hot_keys = tables.hot_keys("billing_lines", "source_line_id")
    source_lines = lines.select("line_id", "unit").toDF("source_line_id", "source_unit")
    source_lines = apply_bloom_filter(
        source_lines, "source_line_id", derived_lines.select("source_line_id")
    )
    derived_lines = lookup(
        derived_lines,
        source_lines,
        "source_line_id",
        "inner",
        spread_by="line_id",
        hot=hot_keys,
    )
    return (
        derived_lines.select("unit", "source_unit")
        .union(instalments.select("unit", "billing_unit"))
        .toDF("a", "b")
    )


def _get_unit_states(
    tables: Tables, lines: DataFrame, instalments: DataFrame, first_open_year: int
) -> DataFrame:
    """Compute each unit's flags: ``dated``, ``held`` (by an open year or a pending item) and ``is_document``."""
    open_instalments = tables.instalments.filter(
        ~_is_in_closed_year("due_ts", first_open_year)
    )
    open_line_ids = open_instalments.select(
        explode(array("order_line_id", "invoice_line_id")).alias("line_id")
    ).distinct()
    is_invoice = col("doc_type").eqNullSafe(tables.codes.invoice_type)
    is_underpaid = is_invoice & (
        zero_if_null("total_amount") > zero_if_null("paid_amount")
    )
    dates = parse_date_fields(tables).dropna(subset="moment")
    flag_columns = ("dated", "held", "is_document")

    def select_flags(
        df: DataFrame, unit_id: Column, **flag_values: Column | bool
    ) -> DataFrame:
        return df.select(
            unit_id.alias("unit"),
            *(lit(flag_values.get(flag, False)).alias(flag) for flag in flag_columns)
        )

    flag_dfs = [
        select_flags(instalments, col("unit"), dated=True, held=col("held")),
        select_flags(
            lines.join(open_line_ids, "line_id", "left_semi"), col("unit"), held=True
        ),
        select_flags(lines.filter(col("on_live_order").isNull()), col("unit")),
        select_flags(
            tables.billing_docs,
            _encode_unit_id("document", "doc_id"),
            held=is_underpaid,
            is_document=True,
        ),
        select_flags(
            dates,
            _encode_unit_id("document", "order_id"),
            dated=True,
            held=~_is_in_closed_year("moment", first_open_year),
        ),
    ]
    return _aggregate_flags(reduce(DataFrame.union, flag_dfs), "unit", *flag_columns)


def _aggregate_flags(df: DataFrame, group_key: str, *flag_columns: str) -> DataFrame:
    return df.groupBy(group_key).agg(
        *(bool_or(flag).alias(flag) for flag in flag_columns)
    )
