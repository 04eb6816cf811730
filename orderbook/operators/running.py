"""Running totals and ranks within groups of any size.

A plain window would sort a whole group in one task, and a single training centre accounts for a large
share of the documents. Instead, rows are range-partitioned by the sort order. Each range is summed
independently and then offset by the total of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id, struct

from orderbook.functions.money import zero_if_null
from orderbook.sources.scratch import materialise
from orderbook.sources.statistics import get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sums of ``totals``, including the current row. Summing a literal 1 gives a rank.

    ``order_by`` must have no ties within a group, and ``totals`` must not be null. Null keys form their
    own group. The ranges are materialised so that both reads see the same partition boundaries.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    staged = materialise(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_everything": lit(True)}
        )
    )
    group_by = group_by or ["_everything"]
    partition_columns = [*group_by, "_range"]
    join_conditions = [
        col(name).eqNullSafe(col(f"_piece.{name}")) for name in partition_columns
    ]
    running_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (F.sum(value).over(running_window) + zero_if_null(f"_before.{name}")).alias(
            name
        )
        for name, value in totals.items()
    )
    return (
        staged.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .join(
            broadcast(_compute_range_offsets(staged, totals, group_by)),
            join_conditions,
            "left",
        )
        .select(*df.columns, *running_totals)
    )


def _compute_range_offsets(
    partitioned: DataFrame, totals: Mapping[str, Column], group_by: Sequence[str]
) -> DataFrame:
    """Compute each group's offset in a range, which is its total over the preceding ranges.

    Only one group can cross the start of a range, so there is at most one row per range.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    return (
        partitioned.groupBy(*group_by, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns(
            {"_before": offsets, "n_earlier": count("*").over(preceding_window)}
        )
        .filter(col("n_earlier") > 0)
        .select(struct(*group_by, "_range").alias("_piece"), "_before")
    )
