"""Filter orders to a report's scope: by structure or user, and by year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderbook.operators.custom_fields import period_overlaps_year, get_order_periods
from orderbook.operators.dimensions import with_party
from orderbook.operators.documents import get_enabled_orders, filter_by_structure
from orderbook.operators.joins import catalogue, apply_bloom_filter
from orderbook.sources.statistics import is_broadcastable
from orderbook.sources.tables import Tables


def get_granted_structures(tables: Tables, user_id: int) -> DataFrame:
    """Return the distinct ``structure_id`` values granted to a user."""
    grants = tables.user_structures.filter(
        (col("user_id") == user_id) & col("structure_id").isNotNull()
    )
    return grants.select("structure_id").distinct()


def filter_by_scope(
    tables: Tables, orders: DataFrame, structure_id: int | None, user_id: int | None
) -> DataFrame:
    """Filter orders to ``structure_id`` or, if it is ``None``, to the structures granted to ``user_id``.

    An explicit structure overrides the grants entirely, so this is a default view and not access control.
    """
    if structure_id is not None:
        return filter_by_structure(orders, structure_id)
    if user_id is None:
        raise ValueError("a structure or a user is required")
    return orders.join(
        catalogue(get_granted_structures(tables, user_id)), "structure_id", "left_semi"
    )


def prefilter_tables(tables: Tables, orders: DataFrame) -> Tables:
    """Bloom-filter large custom field and link tables to drop most rows of other orders before a shuffle.

    Instalments and lines are not filtered, because an order's share of an invoice line depends on all its orders.
    """
    foreign_keys = {
        "custom_fields": "entity_id",
        "action_links": "doc_id",
        "enrolment_links": "doc_id",
    }
    large_table_keys = {
        name: key
        for name, key in foreign_keys.items()
        if not is_broadcastable(tables[name])
    }
    return tables.subset(
        **{
            name: apply_bloom_filter(tables[name], key, orders.select("order_id"))
            for name, key in large_table_keys.items()
        }
    )


def filter_complete_orders(tables: Tables, orders: DataFrame) -> DataFrame:
    """Filter to orders whose product, customer and payer all exist, as the report requires."""
    complete_orders = orders.join(catalogue(tables.products), "product_id", "left_semi")
    for role in ("customer", "payer"):
        complete_orders = with_party(
            tables, complete_orders, role, tables.parties, "left_semi", key="order_id"
        )
    return complete_orders


def get_active_orders(tables: Tables, year: int | None) -> DataFrame:
    """Return one row per live, enabled order whose period overlaps ``year``, with ``start_ts`` and ``end_ts``."""
    return get_enabled_orders(tables).join(
        get_order_periods(tables).filter(period_overlaps_year(year)), "order_id"
    )
