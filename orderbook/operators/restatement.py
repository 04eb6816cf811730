"""Detect the orders whose rows changed between two versions of a report.

Report rows have no primary key: an order can have any number of rows, including duplicates. Each
version is therefore aggregated map-side to one narrow summary per order, and only summaries are
shuffled. An order with millions of rows shuffles one row from each task that processes it.

A section's fingerprint is the exact mean of a 64-bit hash of its columns. A mean, unlike a sum,
is unchanged when every row is duplicated, so a second product family shows as a change in
``families`` and not in every section duplicated by the fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    isnull,
    struct,
    when,
    xxhash64,
)

from orderbook.functions.money import (
    ALLOCATED_TYPE,
    AMOUNT_COLUMNS,
    amount_sums,
    zero_if_null,
)
from orderbook.operators.dimensions import (
    ACTION_COLUMNS,
    FAMILY_COLUMNS,
    HEADER_COLUMNS,
    PARTY_COLUMNS,
    PRODUCT_COLUMNS,
)

ORDER_KEY = ["structure_id", "order_id"]
# All report columns except the year, grouped into the sections used to describe a change to readers.
SECTIONS = {
    "centre": ("structure_code",),
    "families": FAMILY_COLUMNS,
    "product": PRODUCT_COLUMNS,
    "action": ACTION_COLUMNS,
    "enrolments": ("enrolment_count",),
    "header": (*HEADER_COLUMNS, "total_amount"),
    "period": ("start_ts", "end_ts"),
    "parties": PARTY_COLUMNS,
    "contract": ("contract_amount", "activity_domain"),
    "amounts": AMOUNT_COLUMNS,
}


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per centre and order whose rows differ between two versions of a year's report.

    ``change`` is ``added``, ``removed`` or ``restated``; an order that moved to another centre is
    removed from one and added to the other. For a restated order, ``sections`` is a comma-separated list
    of the ``SECTIONS`` whose value distributions differ. It is empty if values were only swapped
    between the order's rows. The three ``*_change`` columns treat null as zero, and sum to the
    difference between the versions' totals. Ids must not be null, and other columns are ignored.
    """
    joined = _summarise_orders(before, "before").join(
        _summarise_orders(after, "after"), ORDER_KEY, "full"
    )
    old, new = col("before"), col("after")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("restated")
    )
    changed_sections = concat_ws(
        ",", *(when(old[name] != new[name], name) for name in SECTIONS)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *ORDER_KEY,
        change_type.alias("change"),
        when(change_type == "restated", changed_sections).alias("sections"),
        zero_if_null(old["n_rows"]).alias("rows_before"),
        zero_if_null(new["n_rows"]).alias("rows_after"),
        *(
            (zero_if_null(new[name]) - zero_if_null(old[name]))
            .cast(ALLOCATED_TYPE)
            .alias(f"{name}_change")
            for name in AMOUNT_COLUMNS
        ),
    )


def _summarise_orders(report: DataFrame, struct_name: str) -> DataFrame:
    """Aggregate fingerprints, row count and amounts per ``ORDER_KEY`` into the struct column ``struct_name``."""
    section_hashes = (
        _null_safe_hash(columns).alias(section) for section, columns in SECTIONS.items()
    )
    hashed = report.select(*ORDER_KEY, *AMOUNT_COLUMNS, *section_hashes).withColumn(
        "whole", xxhash64(*SECTIONS)
    )
    fingerprints = (
        avg(col(col_name).cast("decimal(28,0)")).alias(col_name)
        for col_name in (*SECTIONS, "whole")
    )
    return hashed.groupBy(ORDER_KEY).agg(
        struct(count("*").alias("n_rows"), *amount_sums(), *fingerprints).alias(
            struct_name
        )
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns`` together with their null flags.

    Spark's hash skips nulls, so without the flags it would miss a value that moves to the next column.
    """
    return xxhash64(*columns, *(isnull(name) for name in columns))
