"""Resolve each of an order's four custom fields to a single value, so joins do not duplicate the order.

``field_combinations`` keeps every entered value, which fans out an order's rows. This module takes
the mode of each field instead. Both aggregation steps use sums, minima and maxima that are partially
aggregated before the shuffle, so orders with many rows or values need no special skew handling.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    trim,
    try_multiply,
    when,
)

from orderbook.operators.codes import decode
from orderbook.operators.custom_fields import parse_custom_fields
from orderbook.sources.tables import Tables


def resolve_fields_by_mode(tables: Tables) -> DataFrame:
    """Return one row per id that has any of the four fields, with the most frequent value of each.

    Values are compared after parsing, and domains by name. Null, blank and malformed values and
    unnamed domains are ignored; a field with no valid values is null. Ties resolve to the earliest
    start, the latest end, the largest amount and the first domain by code point.

    ``disputed`` is a comma-separated list of the columns that had conflicting values.
    ``n_combinations`` is the order's row count in ``wide_fields``, or null on 64-bit overflow.
    """
    codes = tables.codes
    field_id = col("field_id")
    n_rows = col("n_rows")
    # Output column -> (field filter, source column, whether the highest value wins a tie).
    field_specs = {
        "start_ts": (field_id == codes.start_field, "ts_value", False),
        "end_ts": (field_id == codes.end_field, "ts_value", True),
        "contract_amount": (field_id == codes.contract_field, "amount_value", True),
        "activity_domain": (field_id == codes.domain_field, "domain", False),
    }
    modes, conflicts, row_counts = [], [], []
    for name, (field_filter, source_column, highest_wins) in field_specs.items():
        value = when(field_filter, col(source_column))
        modes.append(
            _weighted_mode(value, n_rows, highest_wins=highest_wins).alias(name)
        )
        conflicts.append(when(count(value) > 1, name))
        row_counts.append(coalesce(F.sum(when(field_filter, n_rows)), lit(1)))
    disputed = concat_ws(",", *conflicts)
    n_combinations = reduce(try_multiply, row_counts)
    votes_by_order = _count_votes(tables).groupBy("order_id")
    return votes_by_order.agg(
        *modes, disputed.alias("disputed"), n_combinations.alias("n_combinations")
    )


def _count_votes(tables: Tables) -> DataFrame:
    """Count rows per order, field and parsed value as ``n_rows``. Ignored values are grouped under null."""
    parsed = parse_custom_fields(
        tables.custom_fields.filter(col("entity_id").isNotNull()), tables.codes
    )
    parsed = decode(tables, parsed, "constant", "id_value", domain="text1")
    # Exclude blanks: they parse to a placeholder date that sorts first and would win every tie.
    is_non_blank = trim("value") != ""
    value_columns = (
        when(is_non_blank, col(name)).alias(name)
        for name in ("ts_value", "amount_value", "domain")
    )
    return parsed.groupBy(
        col("entity_id").alias("order_id"), "field_id", *value_columns
    ).agg(count("*").alias("n_rows"))


def _weighted_mode(value: Column, weight: Column, *, highest_wins: bool) -> Column:
    """Return an aggregate expression for the non-null value with the highest weight."""
    agg_func, sort_key = (F.max, weight) if highest_wins else (F.min, -weight)
    return agg_func(when(value.isNotNull(), struct(sort_key, value.alias("value"))))[
        "value"
    ]
